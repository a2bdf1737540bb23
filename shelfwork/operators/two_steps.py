"""Query two-hop paths without enumerating all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfwork.operators.joins import union_all
from shelfwork.operators.ranking import top_k_per_group
from shelfwork.storage.scratch import materialize

# Maximum number of positions that one task generates for a single input row.
_PAGE_SIZE = 1024

# A node with more neighbors than this is a hub. Its neighbors are never collected into an array.
MAX_COLLECTED_NEIGHBORS = 64


def find_two_hop_paths(
    pairs: DataFrame, first_hop: DataFrame, second_hop: DataFrame
) -> DataFrame:
    """Return the paths (source, target, via) that connect the distinct ``pairs`` (source, target).

    ``first_hop`` (source, via) and ``second_hop`` (via, target) hold distinct edges. Low-degree
    endpoints are compared by intersecting adjacency lists, which takes one row per pair. Other
    pairs are expanded from their lower-degree endpoint, so a hub at the other end adds no cost.
    """
    first_hop = first_hop.select("source", "via")
    second_hop = second_hop.select("via", "target")
    out_neighbors = _build_adjacency_lists(first_hop, "source", "outs")
    in_neighbors = _build_adjacency_lists(second_hop, "target", "ins")
    candidate_pairs = materialize(
        pairs.join(out_neighbors, "source")
        .join(in_neighbors, "target")
        .selectExpr(
            *("source", "target", "outs IS NULL AS from_hub", "ins IS NULL AS to_hub"),
            "coalesce(array_intersect(outs, ins), outs, ins) AS vias",
        )
        .filter("vias IS NULL OR size(vias) > 0")
    )
    candidate_paths = candidate_pairs.withColumn("via", explode("vias"))
    paths = [candidate_paths.filter("NOT from_hub AND NOT to_hub")]
    if not candidate_pairs.filter("from_hub OR to_hub").isEmpty():
        first_hop = _get_hub_edges(first_hop, out_neighbors)
        second_hop = _get_hub_edges(second_hop, in_neighbors)
        paths += [
            candidate_paths.filter("from_hub").join(
                first_hop, ["source", "via"], "left_semi"
            ),
            candidate_paths.filter("to_hub").join(
                second_hop, ["via", "target"], "left_semi"
            ),
            _find_paths_between_hubs(
                candidate_pairs.filter("from_hub AND to_hub"), first_hop, second_hop
            ),
        ]
    return union_all(df.select("source", "target", "via") for df in paths)


def _build_adjacency_lists(
    edges: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Return each node with the array of its ``via`` neighbors, or null if it is a hub."""
    capped_edges = top_k_per_group(
        edges, [node_col], ["via"], MAX_COLLECTED_NEIGHBORS + 1
    )
    neighbors = when(count("*") <= MAX_COLLECTED_NEIGHBORS, collect_list("via"))
    return materialize(capped_edges.groupBy(node_col).agg(neighbors.alias(output_col)))


def _get_hub_edges(edges: DataFrame, adjacency: DataFrame) -> DataFrame:
    node_col, neighbors_col = adjacency.columns
    return materialize(
        edges.join(
            materialize(adjacency.filter(isnull(neighbors_col)).select(node_col)),
            node_col,
        )
    )


def _find_paths_between_hubs(
    pairs: DataFrame, first_hop: DataFrame, second_hop: DataFrame
) -> DataFrame:
    oriented_pairs = materialize(
        pairs.join(
            materialize(first_hop.groupBy("source").agg(count("*").alias("outs"))),
            "source",
        )
        .join(
            materialize(second_hop.groupBy("target").agg(count("*").alias("ins"))),
            "target",
        )
        .selectExpr("source", "target", "outs <= ins AS is_forward")
    )
    forward = oriented_pairs.filter("is_forward").join(first_hop, "source")
    backward = oriented_pairs.filter("NOT is_forward").join(second_hop, "target")
    return (
        forward.join(second_hop, ["via", "target"], "left_semi")
        .unionByName(backward.join(first_hop, ["source", "via"], "left_semi"))
        .select("source", "target", "via")
    )


def compute_set_signatures(
    memberships: DataFrame, key_col: str, member_col: str
) -> DataFrame:
    """Compute a 128-bit ``signature`` of each key's distinct members without collecting them."""
    hashes = (bit_xor(xxhash64(lit(seed), member_col)) for seed in (1, 2))
    return memberships.groupBy(key_col).agg(struct(*hashes).alias("signature"))


def with_places(rows: DataFrame) -> DataFrame:
    """Explode each row into one row per ``place``, from 1 to its ``wanted`` value.

    An equi-join of ``place`` with a ranked list then matches only each row's top ``wanted`` entries.
    """
    return (
        rows.withColumn("first", expr(f"explode(sequence(1, wanted, {_PAGE_SIZE}))"))
        .repartition(*rows.columns, "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_PAGE_SIZE - 1}, wanted))) AS place",
        )
        .drop("first", "wanted")
    )
