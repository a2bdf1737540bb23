"""Rankings computed for all products or product groups at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from shelfwork.functions.measures import mean_from_partials, mean_partials, pooled_mean
from shelfwork.operators.joins import union_all
from shelfwork.operators.ranking import top_k_per_group
from shelfwork.operators.running import number_rows
from shelfwork.reports.dashboard import (
    best_review_order,
    edges_to_better_sellers,
    filter_ranked_products,
    with_product_group,
    worst_review_order,
)
from shelfwork.storage.scratch import materialize


def review_highlights(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` best and ``k`` worst reviews per product. A review may appear in both."""
    reviews = reviews.filter("asin IS NOT NULL")
    return union_all(
        top_k_per_group(reviews, ["asin"], sort_keys, k, rank="position").select(
            "asin",
            lit(side).alias("side"),
            "position",
            "review_id",
            "rating",
            "helpful",
        )
        for side, sort_keys in (
            ("best", best_review_order("helpful")),
            ("worst", worst_review_order("helpful")),
        )
    )


def rank_better_sellers(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Rank each product's better-selling similar products, best seller first."""
    better_sellers = edges_to_better_sellers(edges, products)
    sort_keys = ["similar_rank", "similar_asin"]
    numbered = number_rows(better_sellers, "position", group=["asin"], order=sort_keys)
    return numbered.withColumn("position", col("position").cast("int"))


def rank_products_by_sales(products: DataFrame) -> DataFrame:
    """Rank products by sales rank within each group, excluding unranked products."""
    ranked = filter_ranked_products(products).select(
        "product_group", "asin", "sales_rank"
    )
    return number_rows(
        ranked, "rank", group=["product_group"], order=["sales_rank", "asin"]
    )


def top_rated_by_group(
    reviews: DataFrame, products: DataFrame, k: int = 10, prior_weight: int = 10
) -> DataFrame:
    """Return the top ``k`` products per group by Bayesian average rating.

    The score is a product's average rating after adding ``prior_weight`` pseudo-ratings at the
    group average, so that a single five-star review does not top the list.
    """
    per_product = (
        reviews.filter("rating IS NOT NULL")
        .groupBy("asin")
        .agg(*mean_partials("rating"))
    )
    rated = materialize(with_product_group(per_product, products))
    group_means = rated.groupBy(col("product_group").alias("group")).agg(
        pooled_mean("rating").alias("group_mean")
    )
    score_expr = (
        f"(rating_sum + {prior_weight} * group_mean) / (rating_count + {prior_weight})"
    )
    scored = rated.join(group_means, expr("product_group <=> group")).withColumn(
        "score", expr(score_expr)
    )
    return top_k_per_group(
        scored, ["product_group"], [desc("score"), "asin"], k
    ).select(
        "product_group",
        "asin",
        "rank",
        col("rating_count").alias("n_ratings"),
        mean_from_partials("rating").alias("avg_rating"),
        "score",
    )
