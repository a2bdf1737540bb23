"""Multi-step jobs that read, validate and write entire catalogs."""
