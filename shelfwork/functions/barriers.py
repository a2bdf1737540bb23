"""Optimizer barriers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(*columns: Column | str) -> Column:
    """Project the columns through a generator to block predicate pushdown.

    Spark otherwise pushes a filter below the projection by inlining the column expressions, which
    re-parses the same text for every reference. It cannot push a filter through a generator.
    """
    return inline(array(struct(*columns)))
