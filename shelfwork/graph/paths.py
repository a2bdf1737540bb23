"""Iterative graph traversals of unbounded depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfwork.graph.numbered import ProductGraph
from shelfwork.graph.routes import double_reach, doubling_cost
from shelfwork.operators.joins import SaltedTable, salt_hot_keys, union_all
from shelfwork.operators.ranking import first_per_key
from shelfwork.operators.totals import total
from shelfwork.reports.dashboard import edges_to_better_sellers, filter_ranked_products
from shelfwork.storage.scratch import discard_unreferenced, materialize, tidies_scratch

STRIDES_PER_JOB = 4
JUMPS_PER_JOB = 3

# A depth of DEEP_SEARCH indicates long chains. From there, the search doubles its stride whenever
# the cost in rows is at most the graph's edge count or SMALL_ROUTE_TABLE, whichever is larger.
DEEP_SEARCH = 24
SMALL_ROUTE_TABLE = 1_000_000


@tidies_scratch
def hops_to_goals(graph: ProductGraph, goals: DataFrame) -> DataFrame:
    """Return each product's nearest asin in ``goals`` (smallest on ties) and the ``hops`` to it.

    Runs a multi-source breadth-first search from the goals over reversed edges. Each job advances
    several strides, using only routes that end at an unvisited product.
    """
    goal_nodes = graph.nodes.join(goals, "asin", "left_semi")
    visited = materialize(goal_nodes.selectExpr("node", "node AS goal", "0 AS hops"))
    reversed_edges = graph.edges.selectExpr(
        "target AS start", "node AS end", "1 AS length"
    )
    routes = salt_hot_keys(reversed_edges, "start")
    depth, stride = 0, 1
    while total(visited, "max(hops)") == depth:
        pruned_routes = routes.rows.join(
            visited.selectExpr("node AS end"), "end", "left_anti"
        )
        if depth >= DEEP_SEARCH and _can_double_reach(pruned_routes, stride, graph):
            pruned_routes = materialize(double_reach(pruned_routes, stride))
            routes = salt_hot_keys(pruned_routes, "start")
            stride = 2 * stride
        discovered = _expand_frontier(
            routes.with_rows(pruned_routes), visited, depth, stride
        )
        visited = materialize(visited.union(discovered))
        discard_unreferenced(visited, routes.rows)
        depth += STRIDES_PER_JOB * stride
    distances = visited.join(graph.asins("goal", "goal_asin"), "goal")
    return graph.nodes.join(distances, "node", "left").select(
        "asin", "hops", "goal_asin"
    )


def _can_double_reach(routes: DataFrame, reach: int, graph: ProductGraph) -> bool:
    return doubling_cost(routes, reach) <= max(SMALL_ROUTE_TABLE, graph.edges.count())


def _expand_frontier(
    routes: SaltedTable, visited: DataFrame, depth: int, stride: int
) -> DataFrame:
    """Advance the frontier at ``depth`` by several strides, keeping each node's minimum hops."""
    discovered, levels = visited, []
    for level in range(depth, depth + STRIDES_PER_JOB * stride, stride):
        frontier = discovered.filter(f"hops = {level}").selectExpr(
            "node AS start", "goal"
        )
        # The next join would add this null filter anyway. Adding it here lets both uses of a
        # level share a plan.
        discovered = (
            routes.join(frontier)
            .filter("end IS NOT NULL")
            .groupBy("end", "length")
            .agg(F.min("goal").alias("goal"))
            .selectExpr("end AS node", "goal", f"length + {level} AS hops")
        )
        levels.append(discovered)
    return (
        union_all(levels)
        .groupBy("node")
        .agg(expr("min_by(goal, hops) AS goal"), expr("min(hops) AS hops"))
    )


@tidies_scratch
def better_seller_chains(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Return the end of each ranked product's chain of better-selling similar products.

    Each hop goes to the best-selling similar product that outranks the current one. Pointer
    jumping multiplies the distance covered in each job, so the number of jobs is logarithmic in
    the length of the longest chain.
    """
    ranked_products = filter_ranked_products(products).select("asin", "sales_rank")
    successors = first_per_key(
        edges_to_better_sellers(edges, ranked_products),
        ["asin"],
        ["similar_rank", "similar_asin"],
    )
    pointers = materialize(
        successors.selectExpr(
            "asin",
            "similar_asin AS final_asin",
            "similar_rank AS final_rank",
            "1 AS hops",
        )
    )
    reach = 1
    while total(pointers, "max(hops)") == reach:
        extended = pointers
        for _ in range(JUMPS_PER_JOB):
            extended = _jump_pointers(extended, pointers)
        pointers = materialize(extended)
        discard_unreferenced(pointers)
        reach *= JUMPS_PER_JOB + 1
    zero_hop_exprs = (
        "asin",
        "asin AS final_asin",
        "sales_rank AS final_rank",
        "0 AS hops",
    )
    return _jump_pointers(ranked_products.selectExpr(*zero_hop_exprs), pointers)


def _jump_pointers(chains: DataFrame, pointers: DataFrame) -> DataFrame:
    """Extend each chain by the pointer at its end, if there is one."""
    next_pointers = pointers.toDF("final_asin", "next_asin", "next_rank", "more_hops")
    return chains.join(next_pointers, "final_asin", "left").selectExpr(
        "asin",
        "coalesce(next_asin, final_asin) AS final_asin",
        "coalesce(next_rank, final_rank) AS final_rank",
        "hops + coalesce(more_hops, 0) AS hops",
    )
