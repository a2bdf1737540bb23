"""Structured Streaming jobs that incrementally update tables from feeds and dump files."""
