"""Co-reviewed products and review ring detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, log

from shelfwork.graph.groups import connected_components
from shelfwork.operators.dealing import plan_partitioning, with_group_sizes
from shelfwork.operators.dictionaries import Dictionary, build_dictionary
from shelfwork.operators.overlap import find_top_overlaps
from shelfwork.operators.totals import total
from shelfwork.reports.customers import filter_identified_reviews
from shelfwork.storage.scratch import materialize, tidies_scratch

# Number of rating buckets (low, neutral, high). ``slot`` encodes a review's half-window and bucket.
_STANCES = 3


def indexed_product_reviewers(
    reviews: DataFrame, asin_dictionary: Dictionary
) -> DataFrame:
    """Pair each product in the dictionary (``item``) with its identified reviewers (``member``).

    Both are integer IDs. Each row also has the ``customer_id`` and ``member_degree``, the number
    of these products that the customer reviewed.
    """
    identified = filter_identified_reviews(reviews).selectExpr(
        "asin AS item", "customer_id"
    )
    pairs = asin_dictionary.encode(identified, "item", how="inner")
    partitioning = plan_partitioning(identified, "customer_id")
    pairs_with_degree = with_group_sizes(
        pairs, partitioning, "member_degree", number="member", distinct=True
    )
    return materialize(pairs_with_degree)


@tidies_scratch
def co_reviewed(
    reviews: DataFrame, products: DataFrame, similar_raw: DataFrame, k: int = 5
) -> DataFrame:
    """Return each product's top ``k`` other products by shared customer count (minimum two).

    ``listed`` indicates whether the product already lists the other one as similar.
    """
    listed_edges = similar_raw.selectExpr(
        "asin", "similar_asin AS other_asin"
    ).distinct()
    asin_dictionary = build_dictionary(products.select("asin"))
    top_overlaps = find_top_overlaps(
        indexed_product_reviewers(reviews, asin_dictionary).select("item", "member"), k
    )
    return (
        asin_dictionary.decode(top_overlaps, "other_item", "item")
        .selectExpr(
            "item AS asin",
            "other_item AS other_asin",
            "rank",
            "shared AS shared_customers",
            "shared / (size + other_size - shared) AS jaccard",
        )
        .join(
            listed_edges.withColumn("listed", lit(True)), ["asin", "other_asin"], "left"
        )
        .fillna(False)
    )


@tidies_scratch
def review_rings(
    reviews: DataFrame, days: int = 7, min_share: float = 0.5
) -> DataFrame:
    """Detect groups of customers who rate the same products similarly within days of each other.

    A *wave* is the set of low (1-2), neutral (3) or high (4-5) ratings of one product in one
    sliding window. Windows span ``2 * days`` and slide by ``days``, so reviews at most ``days``
    apart always share one. Customers are in *lockstep* if they share two waves of different
    products. Very active customers can match by chance, so a customer must be in lockstep on at
    least ``min_share`` of their products. A ring is a connected component of such customers. Pairs
    are generated from a ring's customers or its waves, whichever are fewer, to avoid quadratic
    cost in either.

    Returns one row per member. ``ring`` is the ring's smallest customer ID. ``ring_score`` is the
    log-likelihood ratio of its members' waves for a group of that size versus chance. Large waves
    are weak evidence, so customers who only overlap on the peak days of best sellers score about
    zero.
    """
    ratings = filter_identified_reviews(reviews).filter(
        "asin IS NOT NULL AND review_date IS NOT NULL AND rating BETWEEN 1 AND 5"
    )
    ratings = ratings.selectExpr(
        "customer_id",
        "asin",
        f"floor(unix_date(review_date) / {days}) * {_STANCES} + int(sign(rating - 3)) AS slot",
    )
    partitioning = plan_partitioning(ratings, "customer_id")
    ratings = materialize(
        with_group_sizes(
            ratings, partitioning, "n_products", of="asin", number="member"
        )
    )
    n_customers = max(total(ratings, "count(DISTINCT member)"), 1)
    edges = _with_degrees(_candidate_wave_members(ratings, min_share))
    lockstep = materialize(_find_lockstep_customers(edges))
    customer_lookup = (
        ratings.filter("n_products > 1")
        .select("member", "customer_id")
        .dropDuplicates(["member"])
    )
    candidates = materialize(
        edges.groupBy("member", "product")
        .agg(
            F.max("n_products").alias("n_products"),
            least(F.max("crowd") / n_customers, lit(1)).alias("chance"),
        )
        .join(lockstep.select("member", "product").distinct(), ["member", "product"])
        .groupBy("member", "n_products")
        .agg(
            count("*").alias("products_in_step"),
            (math.log(n_customers) + F.sum(log("chance"))).alias("log_expected"),
        )
        .withColumn("share_in_step", expr("products_in_step / n_products"))
        .filter(col("share_in_step") >= min_share)
        .join(customer_lookup, "member")
        .withColumn("node", col("member"))
    )
    return _group_into_rings(
        lockstep.join(candidates, "member").select("pair", "node").distinct(),
        candidates,
    )


@tidies_scratch
def _candidate_wave_members(ratings: DataFrame, min_share: float) -> DataFrame:
    """Return each ``wave`` with its customers (``member``) who could belong to a ring.

    A single-review wave cannot show lockstep, which prunes most customers before pair generation.
    ``crowd`` is the wave's review count before pruning.
    """
    waves = ratings.selectExpr(
        "member", "n_products", "asin", f"stack(2, slot - {_STANCES}, slot) AS slot"
    )
    product_partitioning = plan_partitioning(ratings, "asin", fan_out=2)
    waves = with_group_sizes(
        waves, product_partitioning, "crowd", within=["slot"], number="wave"
    )
    shared_waves = materialize(
        waves.filter("crowd > 1 AND n_products > 1").drop("slot")
    )
    member_partitioning = plan_partitioning(shared_waves, "member")
    return materialize(
        with_group_sizes(
            shared_waves, member_partitioning, "n_shared", of="asin", distinct=True
        )
        .filter(f"n_shared >= greatest(2, {min_share} * n_products)")
        .drop("n_shared")
    )


def _with_degrees(waves: DataFrame) -> DataFrame:
    """Add ``wave_size`` and ``n_waves``, and identify each ``product`` by its minimum wave ID."""
    wave_degrees = materialize(
        waves.groupBy("asin", "wave")
        .agg(count("*").alias("wave_size"))
        .withColumn("product", F.min("wave").over(Window.partitionBy("asin")))
        .drop("asin")
    )
    customer_degrees = materialize(
        waves.groupBy("member").agg(count("*").alias("n_waves"))
    )
    return materialize(
        waves.drop("asin").join(customer_degrees, "member").join(wave_degrees, "wave")
    )


def _find_lockstep_customers(edges: DataFrame) -> DataFrame:
    """Return each ``member`` and ``product`` in lockstep, with the ID of the supporting ``pair``.

    Two customers and two waves form a 4-cycle. Each cycle is found from its highest-degree node,
    as two paths to the opposite node; those two nodes are the pair. This bounds the cost of an
    edge by the smaller degree of its endpoints.
    """
    to_waves = edges.selectExpr(
        *("member AS middle", "member AS via", "wave AS corner", "product AS name"),
        *("wave_size AS degree", "n_waves AS onward", "wave_size >= n_waves AS rises"),
    )
    to_customers = edges.selectExpr(
        *("wave AS middle", "product AS via", "member AS corner", "member AS name"),
        *("n_waves AS degree", "wave_size AS onward", "n_waves > wave_size AS rises"),
    )
    # Pair IDs are assigned per side, so map them to even and odd numbers to avoid collisions.
    wave_pairs = _find_four_cycles(to_waves).selectExpr(
        "2 * pair AS pair", "via AS member", "side AS product"
    )
    return wave_pairs.union(
        _find_four_cycles(to_customers).selectExpr("2 * pair + 1", "side", "via")
    )


def _find_four_cycles(edges: DataFrame) -> DataFrame:
    """Find each node ``pair`` linked by multiple ``via`` values, one row per path and endpoint."""
    oriented_edges = edges.filter("rises")
    opposite_edges = edges.selectExpr(
        "middle", "corner AS opposite", "name AS other_name", "degree AS other_degree"
    )
    paths = (
        oriented_edges.join(opposite_edges, "middle")
        .filter("other_degree < degree OR other_degree = degree AND opposite < corner")
        .filter("other_name != name")
        .select("corner", "name", "via", "opposite", "other_name")
    )
    partitioning = plan_partitioning(
        oriented_edges, "corner", fan_out=total(oriented_edges, "avg(onward)") or 1
    )
    paths = with_group_sizes(
        paths, partitioning, "n_via", within=["opposite"], of="via", number="pair"
    )
    return paths.filter("n_via > 1").selectExpr(
        "pair", "via", "stack(2, name, other_name) AS side"
    )


def _group_into_rings(lockstep: DataFrame, candidates: DataFrame) -> DataFrame:
    """Link each pair's customers to a representative, then score the connected components."""
    representatives = materialize(
        lockstep.groupBy("pair").agg(F.min("node").alias("target"))
    )
    edges = (
        lockstep.join(representatives, "pair")
        .filter("node != target")
        .select("node", "target")
    )
    members = candidates.join(
        connected_components(materialize(edges.distinct())), "node"
    )
    # Poisson likelihood ratio of observed members to the customers expected in their waves.
    log_lift = "(ln(count(*)) - avg(log_expected))"
    rings = materialize(
        members.groupBy("label").agg(
            F.min("customer_id").alias("ring"),
            count("*").alias("ring_size"),
            expr(
                f"IF({log_lift} > 0, count(*) * ({log_lift} - 1 + exp(-{log_lift})), 0) AS ring_score"
            ),
        )
    )
    return members.join(rings, "label").select(
        "ring",
        "customer_id",
        "ring_size",
        "ring_score",
        "products_in_step",
        "share_in_step",
    )
