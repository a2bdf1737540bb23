"""Shelfwork: load, validate and analyse product catalogs and reviews on Apache Spark."""

__version__ = "0.1.0"
