"""Validation of the category closure table against its own parent-child links."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwork.graph.routes import double_reach
from shelfwork.operators.totals import total
from shelfwork.storage.scratch import discard_unreferenced, materialize, tidies_scratch


@tidies_scratch
def shortest_depths(links: DataFrame) -> DataFrame:
    """Compute the shortest path length from each ``ancestor_id`` to every other reachable category."""
    edges = links.filter("ancestor_id != descendant_id")
    paths = edges.selectExpr(
        "ancestor_id AS start", "descendant_id AS end", "1 AS length"
    )
    max_hops = 1
    while total(paths, "max(length)") == max_hops:
        paths = materialize(double_reach(paths, max_hops))
        discard_unreferenced(paths)
        max_hops *= 2
    return paths.toDF("ancestor_id", "descendant_id", "shortest_depth")


def closure_gaps(closure: DataFrame) -> DataFrame:
    """Find pairs implied by the closure's depth-1 rows that are missing or have the wrong depth."""
    stored = closure.selectExpr(
        "ancestor_id",
        "descendant_id",
        "depth AS stored_depth",
        "'other_depth' AS problem",
    )
    return (
        shortest_depths(closure.filter("depth = 1"))
        .join(stored, ["ancestor_id", "descendant_id"], "left")
        .filter("NOT shortest_depth <=> stored_depth")
        .fillna({"problem": "missing"})
        .select(
            "ancestor_id", "descendant_id", "problem", "shortest_depth", "stored_depth"
        )
    )
