"""Readers and writers for Parquet tables, dump files, CSV files and feeds."""
