"""Exact top-k set overlap search using branch and bound.

Joining on very frequent members would produce nearly a cross join. Instead, they are encoded as a
bitmask, and the candidate sets are sorted by mask into the leaves of a tree. Each node stores its
subtree's bitwise OR, smallest target and largest set. All queries descend the tree together, with
one join per level. The largest sets of the visited nodes give each query a pruning bound (``bar``),
and a node is pruned if even a set containing all of its bits could not meet that bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, last, lit, row_number, when

from shelfwork.operators.running import number_rows
from shelfwork.storage.scratch import materialize, tidies_scratch

MASK_BITS = 63

FAN_OUT = 8


def select_mask_members(members: DataFrame, member_col: str, weight_col: str) -> list:
    """Return the top ``MASK_BITS`` members by descending weight."""
    return [
        row[member_col]
        for row in members.sort(desc(weight_col), member_col).take(MASK_BITS)
    ]


def member_bit(member_col: str, masked: Sequence) -> Column:
    """Return a member's bit, or 0 if it is not in ``masked``. The first gets the highest bit."""
    bit = when(lit(False), 0)
    for position, value in enumerate(masked, 1):
        bit = bit.when(col(member_col) == value, 1 << (MASK_BITS - position))
    return bit.otherwise(0).cast("bigint")


@tidies_scratch
def best_matches(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each query's top matches in its pool: ``pool``, ``source``, ``target``, ``shared``.

    ``queries`` has a ``mask`` and a match limit ``wanted`` per distinct ``pool`` and ``source``.
    ``candidates`` has a ``mask`` per distinct ``pool`` and ``target``. All must be non-null.
    Candidates are ranked by most ``shared`` bits, then by smallest target. A single task ranks each
    query's unpruned nodes, so ``wanted`` should be small.
    """
    frontier = queries.selectExpr(
        "pool", "source", "mask", "wanted", "0L AS node", "NULL AS bar"
    )
    for level in reversed(_build_tree_levels(candidates)):
        frontier = _tighten_bounds_and_prune(_children_in_reach(frontier, level))
    return materialize(
        frontier.selectExpr("pool", "source", "sure.target", "-sure.score AS shared")
    )


def _build_tree_levels(candidates: DataFrame) -> list[DataFrame]:
    """Build each pool's tree, returning its levels from the leaves up to the root's children."""
    candidates = materialize(candidates.select("pool", "target", "mask"))
    leaves = number_rows(
        candidates, "slot", group=["pool"], order=["mask", "target"]
    ).selectExpr(
        "pool",
        "bigint(slot - 1) AS node",
        "mask AS bits",
        "target AS first",
        "struct(-bit_count(mask) AS score, target, mask) AS fullest",
    )
    levels = [materialize(leaves)]
    max_node_id = levels[0].agg(F.max("node")).first()[0] or 0
    while max_node_id := max_node_id // FAN_OUT:
        parents = levels[-1].groupBy("pool", expr(f"node DIV {FAN_OUT} AS node"))
        agg_exprs = (
            "bit_or(bits) AS bits",
            "min(first) AS first",
            "min(fullest) AS fullest",
        )
        levels.append(materialize(parents.agg(*map(expr, agg_exprs))))
    return levels


def _children_in_reach(frontier: DataFrame, level: DataFrame) -> DataFrame:
    """Expand the frontier to the child nodes that can still meet the pruning bound.

    Each child has a guaranteed match (``sure``) and an optimistic bound (``at_best``). Both are
    (negated shared bit count, target) pairs, so lower is better.
    """
    children = level.withColumn("parent", expr(f"node DIV {FAN_OUT}"))
    best_score = "greatest(-bit_count(mask & bits), fullest.score)"
    return (
        frontier.withColumnRenamed("node", "parent")
        .join(children, ["pool", "parent"])
        .selectExpr(
            *("pool", "source", "mask", "wanted", "node", "bar"),
            "struct(-bit_count(mask & fullest.mask) AS score, fullest.target AS target) AS sure",
            f"struct({best_score} AS score, first AS target) AS at_best",
        )
        .filter("bar IS NULL OR at_best <= bar")
    )


def _tighten_bounds_and_prune(nodes: DataFrame) -> DataFrame:
    """Set each query's bound to its k-th best guaranteed match; prune nodes that cannot meet it."""
    rank_window = Window.partitionBy("pool", "source").orderBy(
        "sure.score", "sure.target"
    )
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    kth_match = when(col("place") == col("wanted"), col("sure"))
    return (
        nodes.withColumn("place", row_number().over(rank_window))
        .withColumn("bar", last(kth_match, ignorenulls=True).over(running_window))
        .filter("bar IS NULL OR at_best <= bar")
    )
