"""Shortest-path tables whose reach (maximum path length) can be doubled in one job.

A route table has one row (``start``, ``end``, ``length``) per pair of distinct nodes at most
``reach`` hops apart. A graph's edges, each with length 1, form the table of reach 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfwork.operators.totals import total


def double_reach(routes: DataFrame, reach: int) -> DataFrame:
    """Double the table's reach by joining routes of length ``reach`` to all routes.

    Only the shortest route per node pair is kept, so cycles add no rows.
    """
    extended = (
        _longest_routes(routes, reach)
        .join(routes, "start")
        .filter("origin != end")
        .selectExpr("origin AS start", "end", f"length + {reach} AS length")
    )
    return (
        routes.unionByName(extended)
        .groupBy("start", "end")
        .agg(F.min("length").alias("length"))
    )


def doubling_cost(routes: DataFrame, reach: int) -> float:
    """Return the row count of the self-join in ``double_reach`` without running that join."""
    incoming = (
        _longest_routes(routes, reach)
        .groupBy("start")
        .agg(count("*").alias("arriving"))
    )
    outgoing = routes.groupBy("start").agg(count("*").alias("leaving"))
    return total(
        incoming.join(outgoing, "start"), "coalesce(sum(double(arriving) * leaving), 0)"
    )


def _longest_routes(routes: DataFrame, reach: int) -> DataFrame:
    return routes.filter(f"length = {reach}").selectExpr(
        "start AS origin", "end AS start"
    )
