"""Numeric column expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, lit, try_divide


def mean_partials(column: str) -> list[Column]:
    """Return ``<column>_sum`` and ``<column>_count`` aggregates, which are additive unlike means."""
    return [
        F.sum(column).alias(f"{column}_sum"),
        count(column).alias(f"{column}_count"),
    ]


def mean_from_partials(column: str) -> Column:
    """Compute the mean from one row of ``mean_partials``, or null if there are no values."""
    return try_divide(f"{column}_sum", f"{column}_count")


def pooled_mean(column: str) -> Column:
    """Aggregate rows of ``mean_partials`` into an overall mean, or null if there are no values."""
    return try_divide(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
