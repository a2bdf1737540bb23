"""Running aggregates over groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from shelfwork.storage.scratch import materialize

# The target size of each independently windowed chunk is 2 ** RUN_BITS rows.
RUN_BITS = 14


def preceding_rows_window(
    partition_cols: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def aggregate_preceding(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    group: Sequence[str],
    order: Sequence[str],
    chunk: Sequence[Column],
    descending: bool = False,
) -> DataFrame:
    """Aggregate ``value`` over the group's preceding rows into ``output_col`` (null if none).

    A plain window would sort each group in a single task. Instead, groups are split by the
    ``chunk`` expressions, which must be non-decreasing in ``order``. Each chunk is windowed
    independently, starting from a seed row that aggregates all preceding chunks, so the
    group-wide window only sees one row per chunk. ``agg_func`` must be able to merge its own
    partial results, as ``F.sum``, ``F.min`` and ``F.max`` can. ``df`` is read twice.
    """
    direction = desc if descending else asc
    chunk_cols = {f"_chunk_{i}": column for i, column in enumerate(chunk)}
    partition_cols = [*group, *chunk_cols]
    chunked = df.withColumns({**chunk_cols, "_value": value, "_is_opening": lit(False)})

    group_window = preceding_rows_window(
        group, [direction(column) for column in chunk_cols]
    )
    seed_rows = (
        chunked.groupBy(*partition_cols)
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(group_window), "_is_opening": lit(True)}
        )
        .filter("_value IS NOT NULL")
    )
    chunk_window = preceding_rows_window(
        partition_cols, [desc("_is_opening"), *map(direction, order)]
    )
    return (
        chunked.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(chunk_window))
        .filter("NOT _is_opening")
        .select(*df.columns, output_col)
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    *,
    group: Sequence[str],
    order: Sequence[Column | str],
    chunk: Sequence[Column] | None = None,
) -> DataFrame:
    """Number each group's rows from 1 by ``order``, which must have no ties.

    Omit ``chunk`` if no expression is known to split groups evenly (see ``aggregate_preceding``).
    The rows are then range-sorted, materialized and chunked by their physical position.
    """
    rows = df
    if chunk is None:
        sorted_df = df.sort(*group, *order)
        rows = materialize(
            sorted_df.withColumn("_place", monotonically_increasing_id())
        )
        order = ["_place"]
        chunk = [shiftright("_place", RUN_BITS)]
    counted = aggregate_preceding(
        rows, output_col, F.sum, lit(1), group=group, order=order, chunk=chunk
    )
    return counted.selectExpr(
        *df.columns, f"coalesce({output_col}, 0) + 1 AS {output_col}"
    )
