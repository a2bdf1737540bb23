"""Parse product dump lines into records and catalog rows."""
