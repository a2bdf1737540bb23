"""Join and union helpers shared across the library."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, when

from shelfwork.session import get_shuffle_partitions

# A key with fewer rows than this is never worth splitting across tasks.
MIN_HOT_ROWS = 20_000

# Maximum number of keys to look up with an IN filter; larger key sets use a join.
MAX_FILTER_KEYS = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def filter_to_known_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Return the rows whose ``asin`` exists in ``products``."""
    return df.join(products.select("asin"), "asin", "left_semi")


def lookup_by_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` value is in the single-column DataFrame ``keys``.

    A small key set is collected eagerly and pushed down to the scan as a filter. Parquet then skips
    row groups and pages without a match, so ``df`` is neither shuffled nor fully scanned.
    """
    distinct_keys = keys.toDF(column).dropna().distinct()
    key_values = [row[0] for row in distinct_keys.take(MAX_FILTER_KEYS + 1)]
    if len(key_values) > MAX_FILTER_KEYS:
        return df.join(distinct_keys, column, "left_semi").select(df.columns)
    return df.filter(col(column).isin(key_values))


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other``, treating nulls as equal."""
    return _filter_by_keys(df, other, key, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, treating nulls as equal."""
    return _filter_by_keys(df, other, key, "left_anti")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    # Deduplicate the keys: AQE cannot split a skewed right side of a semi or anti join.
    keys = other.selectExpr(
        *(f"{column} AS _other_{column}" for column in key)
    ).distinct()
    return df.join(keys, [expr(f"{column} <=> _other_{column}") for column in key], how)


@dataclass(frozen=True)
class SaltedTable:
    """A table prepared for repeated joins on a potentially skewed key.

    AQE splits a skewed join only if both sides come directly from a shuffle, which is not the case
    when the other side is an aggregate on the same key. That happens at every step of an iterative
    job, so hot keys are salted instead.
    """

    rows: DataFrame
    key: str
    hot_keys: list

    def with_rows(self, rows: DataFrame) -> SaltedTable:
        """Return a copy for a subset of the rows, reusing the same hot keys."""
        return replace(self, rows=rows)

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner or left join with ``other``, which must have few rows per key."""
        if not self.hot_keys:
            return self.rows.join(other, self.key, how)
        is_hot = col(self.key).isin(self.hot_keys)
        num_salts = when(is_hot, get_shuffle_partitions(other.sparkSession)).otherwise(
            1
        )
        salted = self.rows.withColumn(
            "_salt", pmod(F.hash(*self.rows.columns), num_salts)
        )
        replicated = other.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        return salted.join(replicated, [self.key, "_salt"], how).drop("_salt")


def salt_hot_keys(
    rows: DataFrame, key: str, min_rows: int | None = None
) -> SaltedTable:
    """Build a ``SaltedTable`` that salts keys with more rows than an average shuffle partition.

    There are always fewer such keys than partitions. Keys with at most ``min_rows`` rows (default
    ``MIN_HOT_ROWS``) are not salted.
    """
    row_count = rows.count()
    threshold = max(
        min_rows or MIN_HOT_ROWS,
        row_count // get_shuffle_partitions(rows.sparkSession) + 1,
    )
    hot_keys = rows.groupBy(key).count().filter(f"count > {threshold}")
    return SaltedTable(
        rows,
        key,
        [row[key] for row in hot_keys.collect()] if row_count > threshold else [],
    )
