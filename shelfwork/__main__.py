from shelfwork.cli import main

main()
