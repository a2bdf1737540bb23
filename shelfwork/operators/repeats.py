"""Count and flag rows with duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from shelfwork.storage.scratch import materialize


def count_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each distinct key with its row count in ``copies``."""
    return df.groupBy(*key_cols).agg(count("*").alias("copies"))


def flag_duplicates(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    among: Column | None = None,
) -> DataFrame:
    """Add ``is_repeat``, which is true if an earlier row has the same key.

    ``order_cols`` must order the rows without ties. Only rows that satisfy ``among`` and have no
    null in their key are considered. Duplicate keys are found by aggregation and joined back, so
    the rows of a hot key are never collected in one task. There are usually few duplicate keys,
    in which case ``df`` is not shuffled at all.
    """
    is_eligible = lit(True) if among is None else among
    sort_key = struct(*order_cols) if len(order_cols) > 1 else col(order_cols[0])
    duplicate_keys = materialize(
        df.filter(is_eligible)
        .groupBy(*key_cols)
        .agg(F.min(sort_key).alias("_first"), count("*").alias("_copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )
    is_duplicate = coalesce(is_eligible & (sort_key > col("_first")), lit(False))
    return df.join(duplicate_keys, list(key_cols), "left").select(
        *df.columns, is_duplicate.alias("is_repeat")
    )
