"""Scalar aggregates collected to the driver for control flow."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def total(df: DataFrame, agg_sql: str) -> Any:
    """Evaluate a SQL aggregate over all rows and return its value."""
    return df.selectExpr(agg_sql).first()[0]


def min_time_literal(df: DataFrame, column: str) -> Column:
    """Return the earliest timestamp in ``column`` as a literal, so scans can skip older files."""
    return lit(total(df, f"string(min({column}))")).cast("timestamp_ntz")
