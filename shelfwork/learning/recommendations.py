"""Product recommendations based on popularity within clusters of similar customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shelfwork.graph.co_reviews import indexed_product_reviewers
from shelfwork.learning.shortlists import top_candidates, top_k_with_fallback
from shelfwork.operators.dealing import PartitionPlan, plan_partitioning
from shelfwork.operators.dictionaries import build_dictionary
from shelfwork.storage.scratch import materialize, tidies_scratch

# Label propagation rounds. Each reassigns products, then customers, to their best cluster.
ITERATIONS = 2

# Smoothing pseudo-count: extra reviews per cluster, distributed by global popularity.
PRIOR_REVIEWS = 100


@tidies_scratch
def recommend(
    reviews: DataFrame, products: DataFrame, k: int = 10, min_history: int = 3
) -> DataFrame:
    """Recommend ``k`` new products to each customer who has reviewed at least ``min_history``.

    A product's score is its reviewer count in the customer's cluster, smoothed towards its global
    popularity. All reviews are used, and the cost is linear in the number of reviews.
    """
    asins = build_dictionary(products.select("asin"))
    history = indexed_product_reviewers(reviews, asins)
    multi_item_history = history.filter("member_degree > 1").select(
        "item", "member", "member_degree"
    )
    clusters = taste_clusters(multi_item_history)

    popularity = history.groupBy(col("item").alias("asin")).agg(
        (count("*") * PRIOR_REVIEWS / history.count()).alias("score")
    )
    encoded_products = asins.encode(products.select("asin"), "asin")
    priors = materialize(
        encoded_products.join(popularity, "asin", "left").fillna(0, ["score"])
    )
    scores = materialize(
        multi_item_history.join(clusters, "member")
        .groupBy("cluster", col("item").alias("asin"))
        .count()
        .join(priors, "asin")
        .selectExpr("cluster", "asin", "count + score AS score")
    )

    active = history.filter(col("member_degree") >= min_history)
    subjects = materialize(
        active.selectExpr(
            "member", "customer_id AS subject", f"member_degree + {k} AS wanted"
        )
        .dropDuplicates(["member"])
        .join(clusters, "member")
        .drop("member")
    )
    reviewed = active.selectExpr("customer_id AS subject", "item AS asin")
    top_k = top_k_with_fallback(
        top_candidates(subjects, scores, by=["cluster"]), reviewed, priors, k
    )
    return asins.decode(top_k, "asin").withColumnRenamed("subject", "customer_id")


@tidies_scratch
def taste_clusters(history: DataFrame) -> DataFrame:
    """Assign each ``member`` a ``cluster`` by label propagation optimizing bipartite modularity.

    ``history`` holds distinct (``item``, ``member``) pairs with their ``member_degree``. Each
    customer's initial label is the reviewed product whose degree is nearest to the square root of
    the edge count: popular enough to learn from, but not so popular that it is uninformative.
    """
    n_edges = history.count()
    item_degrees = materialize(
        history.groupBy("item").agg(count("*").alias("item_degree"))
    )
    edges = materialize(history.join(item_degrees, "item"))
    plans = {side: plan_partitioning(edges, side) for side in ("item", "member")}

    seeds = edges.selectExpr("*", "item AS cluster", "item_degree AS volume")
    clusters = _assign_clusters(
        seeds, plans["member"], f"-abs(ln(volume / sqrt({n_edges})))"
    )
    for side, other_side in [("item", "member"), ("member", "item")] * ITERATIONS:
        # Join cluster volumes first, so they are looked up once per node rather than per edge.
        volumes = materialize(
            clusters.groupBy("cluster").agg(F.sum("degree").alias("volume"))
        )
        votes = edges.join(clusters.drop("degree").join(volumes, "cluster"), other_side)
        clusters = _assign_clusters(
            votes, plans[side], f"count - degree * (volume / {n_edges})"
        )
    return clusters.drop("degree")


def _assign_clusters(
    votes: DataFrame, plan: PartitionPlan, score_expr: str
) -> DataFrame:
    """Return each partition key's ``degree`` and the ``cluster`` that maximizes ``score_expr``."""
    side = plan.key

    def select_best_cluster(df: DataFrame) -> DataFrame:
        best_cluster = expr(
            f"max(struct({score_expr} AS merit, cluster)).cluster AS cluster"
        )
        return df.groupBy(df.columns).count().groupBy(side, "degree").agg(best_cluster)

    node_votes = votes.selectExpr(side, f"{side}_degree AS degree", "cluster", "volume")
    return materialize(plan.run(node_votes, select_best_cluster))
