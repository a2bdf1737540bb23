"""One- and two-hop neighborhood analysis of the product graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnull,
    when,
)

from shelfwork.graph.numbered import with_reverse_edges, to_undirected
from shelfwork.operators.joins import union_all
from shelfwork.operators.mask_search import (
    best_matches,
    member_bit,
    select_mask_members,
)
from shelfwork.operators.ranking import top_k_per_group
from shelfwork.operators.running import number_rows
from shelfwork.operators.two_steps import (
    find_two_hop_paths,
    compute_set_signatures,
    with_places,
)
from shelfwork.storage.scratch import materialize, tidies_scratch

# A product whose out-degree exceeds this threshold is a hub.
HUB_DEGREE = 64

# Switch to bitmasks when more hub sets than this would scan one hub's full adjacency list.
MAX_READERS = 256

# Products needing more candidates than this scan full adjacency lists, which parallelizes well.
MAX_WANTED_BY_MASK = 1024


@tidies_scratch
def two_hop_candidates(edges: DataFrame, k: int = 5) -> DataFrame:
    """Return each product's top ``k`` candidates by two-hop path count, excluding direct targets."""
    edges = materialize(edges)
    first_hop = edges.toDF("asin", "via")
    second_hop = edges.toDF("via", "candidate_asin")
    hubs = materialize(
        second_hop.groupBy("via").count().filter(f"count > {HUB_DEGREE}")
    )
    if hubs.isEmpty():
        paths = first_hop.join(second_hop, "via")
    else:
        paths = _pruned_two_hop_paths(edges, hubs, k)
    # Union in direct edges with a null ``via``, which marks their pairs for exclusion.
    candidates = (
        paths.unionByName(
            edges.toDF("asin", "candidate_asin"), allowMissingColumns=True
        )
        .filter("asin != candidate_asin")
        .groupBy("asin", "candidate_asin")
        .agg(count("*").alias("n_paths"), bool_or(isnull("via")).alias("is_direct"))
        .filter("NOT is_direct")
        .drop("is_direct")
    )
    return top_k_per_group(candidates, ["asin"], [desc("n_paths"), "candidate_asin"], k)


def _pruned_two_hop_paths(edges: DataFrame, hubs: DataFrame, k: int) -> DataFrame:
    """Return the two-hop paths that can affect a product's top ``k``.

    Joining a hub's incoming and outgoing edges is quadratic, so paths through hubs are computed
    only for candidates from non-hub paths and for the top candidates by hub paths alone.
    """
    first_hop = edges.toDF("source", "via")
    second_hop = edges.toDF("via", "target")
    to_hubs = materialize(first_hop.join(hubs, "via"))
    from_hubs = materialize(second_hop.join(hubs, "via", "left_semi"))
    non_hub_paths = first_hop.join(hubs, "via", "left_anti").join(second_hop, "via")

    # Over-fetch so that k candidates remain after excluding the product and its direct targets.
    candidate_limits = first_hop.groupBy("source").agg(
        (count("*") + k + 1).alias("wanted")
    )
    sources = materialize(
        compute_set_signatures(to_hubs, "source", "via").join(
            candidate_limits, "source"
        )
    )
    hub_candidates = with_places(sources).join(
        _top_targets_via_hubs(sources, to_hubs, from_hubs), ["signature", "place"]
    )
    candidates = union_all(
        df.select("source", "target") for df in (non_hub_paths, hub_candidates)
    )
    paths = non_hub_paths.unionByName(
        find_two_hop_paths(candidates.distinct(), to_hubs, from_hubs)
    )
    return paths.selectExpr("source AS asin", "via", "target AS candidate_asin")


def _top_targets_via_hubs(
    sources: DataFrame, to_hubs: DataFrame, from_hubs: DataFrame
) -> DataFrame:
    """Rank each hub set's targets (``place``), using one representative product per set.

    Targets reached only through the set's largest hub rank by ASIN, so its first few suffice.
    The other hubs' adjacency lists are scanned in full, or searched by bitmask if that is too costly.
    """
    representatives = materialize(
        sources.groupBy("signature").agg(
            F.min("source").alias("source"), F.max("wanted").alias("wanted")
        )
    )
    steps = materialize(to_hubs.join(representatives, "source"))
    to_largest_hub, to_other_hubs = _split_by_largest_hub(steps)
    candidate_dfs = []
    if masked := _hubs_to_mask(steps, to_other_hubs):
        hub_bit = when(
            col("wanted") <= MAX_WANTED_BY_MASK, member_bit("via", masked)
        ).otherwise(0)
        to_largest_hub, to_other_hubs = _split_by_largest_hub(
            steps.filter(hub_bit == 0)
        )
        candidate_dfs.append(
            _top_targets_by_hub_mask(
                steps.filter(hub_bit != 0), to_largest_hub, from_hubs, masked
            )
        )
    ranked_hub_edges = materialize(
        number_rows(from_hubs, "place", group=["via"], order=["target"])
    )
    candidate_dfs += [
        with_places(to_largest_hub).join(ranked_hub_edges, ["via", "place"]),
        to_other_hubs.join(from_hubs, "via"),
    ]
    candidates = union_all(df.select("source", "target") for df in candidate_dfs)
    paths = find_two_hop_paths(candidates.distinct(), steps, from_hubs)
    path_counts = materialize(paths.groupBy("source", "target").count())
    ranked = number_rows(
        path_counts, "place", group=["source"], order=[desc("count"), "target"]
    )
    return materialize(
        ranked.join(representatives, "source").select("signature", "place", "target")
    )


def _split_by_largest_hub(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each source's edges into the edge to its largest hub and the remaining edges."""
    to_largest_hub = materialize(
        steps.groupBy("source", "wanted").agg(
            expr("max(struct(count, via)).via AS via")
        )
    )
    return to_largest_hub, steps.join(to_largest_hub, ["source", "via"], "left_anti")


def _hubs_to_mask(steps: DataFrame, to_other_hubs: DataFrame) -> list:
    """Select the hubs with the most paths, if any hub would exceed ``MAX_READERS`` full scans."""
    scan_count = count("*").alias("readers")
    exceeds_scan_limit = col("readers") > MAX_READERS
    if (
        to_other_hubs.groupBy("via")
        .agg(scan_count)
        .filter(exceeds_scan_limit)
        .isEmpty()
    ):
        return []
    hot_hubs = steps.groupBy("via", "count").agg(scan_count).filter(exceeds_scan_limit)
    return select_mask_members(
        hot_hubs.selectExpr("via", "double(count) * readers AS paths"), "via", "paths"
    )


def _top_targets_by_hub_mask(
    steps: DataFrame, to_largest_hub: DataFrame, from_hubs: DataFrame, masked: list
) -> DataFrame:
    """Find each source's top targets by bitmask overlap, overall and in its largest unmasked hub."""
    mask = bit_or(member_bit("via", masked)).alias("mask")
    sources = materialize(steps.groupBy("source", "wanted").agg(mask))
    targets = materialize(
        from_hubs.filter(col("via").isin(masked)).groupBy("target").agg(mask)
    )
    hub_sources = sources.join(to_largest_hub.select("source", "via"), "source")
    hubs = hub_sources.select("via").distinct()
    hub_targets = from_hubs.join(hubs, "via", "left_semi").join(targets, "target")
    pool = array_compact(array("via"))
    return best_matches(
        hub_sources.unionByName(sources, allowMissingColumns=True).withColumn(
            "pool", pool
        ),
        hub_targets.unionByName(targets, allowMissingColumns=True).withColumn(
            "pool", pool
        ),
    )


def edge_affinity(edges: DataFrame, products: DataFrame, links: DataFrame) -> DataFrame:
    """Compute reciprocity, product group match and category overlap for each edge."""
    link_counts = links.groupBy("asin").agg(
        count_distinct("category_id").alias("n_links")
    )
    endpoints = materialize(
        products.select("asin", "product_group")
        .join(link_counts, "asin", "left")
        .fillna(0)
    )
    # Evaluate both directions together, probing from the endpoint with fewer category links.
    pairs = materialize(
        edges.selectExpr(
            "least(asin, similar_asin) AS low",
            "greatest(asin, similar_asin) AS high",
            "asin < similar_asin AS up",
        )
        .groupBy("low", "high")
        .agg(expr("bool_or(up) AS up"), expr("bool_or(NOT up) AS down"))
        .join(endpoints.toDF("low", "low_group", "low_links"), "low")
        .join(endpoints.toDF("high", "high_group", "high_links"), "high")
    )
    shared_category_counts = (
        pairs.selectExpr(
            "low", "high", "IF(low_links <= high_links, low, high) AS asin"
        )
        .join(links, "asin")
        .withColumn("asin", expr("IF(asin = low, high, low)"))
        .join(links, ["asin", "category_id"], "left_semi")
        .groupBy("low", "high")
        .agg(count_distinct("category_id").alias("shared"))
    )
    return (
        pairs.join(shared_category_counts, ["low", "high"], "left")
        .fillna(0, ["shared"])
        .selectExpr(
            "stack(2, low, high, up, high, low, down) AS (asin, similar_asin, is_edge)",
            "up AND down AS reciprocal",
            "low_group = high_group AS same_group",
            "shared AS shared_categories",
            "try_divide(shared, low_links + high_links - shared) AS category_jaccard",
        )
        .filter("is_edge")
        .drop("is_edge")
    )


def clustering(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's degree, triangle count and local clustering coefficient.

    Each edge is oriented toward its higher-degree endpoint. This bounds every out-degree by the
    square root of twice the edge count, regardless of in-degree, and each triangle is found once,
    as a common target of two adjacent nodes.
    """
    undirected_edges = materialize(to_undirected(edges.toDF("node", "target")))
    degrees = materialize(
        with_reverse_edges(undirected_edges)
        .groupBy("node")
        .agg(count("*").alias("degree"))
    )
    adjacency_lists = materialize(
        undirected_edges.join(degrees, "node")
        .join(degrees.toDF("target", "target_degree"), "target")
        .groupBy(expr("IF(degree <= target_degree, node, target) AS low"))
        .agg(
            expr("collect_list(IF(degree <= target_degree, target, node)) AS above_low")
        )
    )
    triangles = (
        adjacency_lists.withColumn("middle", explode("above_low"))
        .join(adjacency_lists.toDF("middle", "above_middle"), "middle")
        .withColumn("high", explode(array_intersect("above_low", "above_middle")))
        .selectExpr("stack(3, low, middle, high) AS asin")
        .groupBy("asin")
        .agg(count("*").alias("triangles"))
    )
    return (
        products.select("asin")
        .join(degrees.toDF("asin", "degree"), "asin", "left")
        .join(triangles, "asin", "left")
        .withColumn(
            "clustering", expr("try_divide(2 * triangles / degree, degree - 1)")
        )
        .fillna(0)
    )
