"""Top-k selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the ``rank`` column.

    Filtering directly on the row number lets Spark limit every group to ``k`` rows per task
    before the shuffle. Skewed groups are therefore not a problem, as long as ``k`` does not
    exceed ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank, row_number).filter(col(rank) <= k)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_cols``."""
    return top_k_per_group(df, key_cols, order_cols, 1, rank="_position").drop(
        "_position"
    )


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key; nulls sort lowest."""
    return first_per_key(df, key_cols, [desc(column) for column in order_cols])
