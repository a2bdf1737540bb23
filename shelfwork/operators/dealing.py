"""Run several transformations that share a grouping key with a single shuffle.

Spark reshuffles whenever a step groups by fewer columns than the previous one. Repartitioning by
the common key up front avoids this. Hot keys, which have too many rows for one task, skip the
repartition, and their rows are shuffled across the cluster at each step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    monotonically_increasing_id,
)

from shelfwork.operators.joins import MIN_HOT_ROWS
from shelfwork.session import get_shuffle_partitions
from shelfwork.storage.scratch import materialize

# Target partition size. Larger inputs get more partitions rather than larger ones.
ROWS_PER_TASK = 1_000_000

# The minimum support that Spark's freqItems accepts.
_MIN_SUPPORT = 1e-4

Transform = Callable[[DataFrame], DataFrame]


def estimate_num_partitions(spark: SparkSession, row_count: float) -> int:
    """Return enough partitions to keep the cores busy and average at most ``ROWS_PER_TASK``."""
    parallelism = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, ceil(row_count / ROWS_PER_TASK))


@dataclass(frozen=True)
class PartitionPlan:
    """A plan for partitioning rows by ``key``. It affects data placement but not results."""

    key: str
    tasks: int
    hot_keys: list

    def run(
        self, rows: DataFrame, steps: Transform, hot_steps: Transform | None = None
    ) -> DataFrame:
        """Apply ``steps`` to the rows. If given, ``hot_steps`` is used instead for hot keys."""
        if not self.hot_keys:
            return steps(rows.repartition(self.tasks, self.key))
        is_hot = col(self.key).isNotNull() & col(self.key).isin(self.hot_keys)
        partitioned = rows.filter(~is_hot).repartition(self.tasks, self.key)
        return steps(partitioned).unionByName((hot_steps or steps)(rows.filter(is_hot)))


def plan_partitioning(rows: DataFrame, key: str, fan_out: float = 1) -> PartitionPlan:
    """Build a partition plan for a table with about ``fan_out`` rows per input row.

    ``rows`` is scanned three times, but only the counts of its few frequent keys are shuffled.
    """
    spark, row_count = rows.sparkSession, rows.count()
    num_partitions = estimate_num_partitions(spark, row_count * fan_out)
    threshold = max(
        MIN_HOT_ROWS / max(fan_out, 1),
        row_count / max(num_partitions, get_shuffle_partitions(spark)),
    )
    if row_count <= threshold:
        return PartitionPlan(key, num_partitions, [])
    frequent_keys = rows.freqItems(
        [key], max(threshold / row_count / 2, _MIN_SUPPORT)
    ).first()[0]
    counts = rows.filter(col(key).isin(frequent_keys)).groupBy(key).count()
    return PartitionPlan(
        key,
        num_partitions,
        [value for value, count in counts.collect() if count > threshold],
    )


def with_group_sizes(
    rows: DataFrame,
    deal: PartitionPlan,
    size: str,
    *,
    within: Sequence[str] = (),
    of: str | None = None,
    number: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add the column ``size``: each group's row count, or its distinct count of the column ``of``.

    Rows are grouped by the partition key ``deal.key`` and the ``within`` columns, all of which must
    be non-null. ``number`` names an optional group id column, which is stable only once the result
    is materialized. If ``distinct`` is set, rows are deduplicated first.
    """
    group_cols = [deal.key, *within]
    output_cols = [
        *rows.columns,
        size,
        *([col("_number").alias(number)] if number else []),
    ]

    def count_with_window(partitioned: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_cols)
        group_size = (
            F.size(collect_set(of).over(window)) if of else F.count("*").over(window)
        )
        return (
            (partitioned.distinct() if distinct else partitioned)
            .withColumn("_row", monotonically_increasing_id())
            .withColumns(
                {size: group_size.cast("bigint"), "_number": F.min("_row").over(window)}
            )
            .select(output_cols)
        )

    def count_with_join(hot_rows: DataFrame) -> DataFrame:
        hot_rows = materialize(hot_rows.distinct() if distinct else hot_rows)
        counts = hot_rows.groupBy(group_cols).agg(
            (count_distinct(of) if of else F.count("*")).alias(size)
        )
        counts_with_ids = materialize(
            counts.withColumn("_number", -1 - monotonically_increasing_id())
        )
        return hot_rows.join(counts_with_ids, group_cols).select(output_cols)

    return deal.run(rows, count_with_window, count_with_join)
