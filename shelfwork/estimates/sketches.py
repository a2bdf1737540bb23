"""Distinct counts, quantiles and frequent keys from mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from shelfwork.model import Catalog
from shelfwork.reports.categories import expand_to_ancestors
from shelfwork.reports.customers import filter_identified_reviews
from shelfwork.reports.dashboard import filter_ranked_products, with_product_group
from shelfwork.storage.scratch import materialize

# Sketches have 2 ** bits entries, for standard errors of about 1.2% (HLL) and 0.8% (theta).
HLL_BITS = 13
THETA_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_customers_by_category(catalog: Catalog) -> DataFrame:
    """Estimate the distinct customer count per reviewed category, including its descendants.

    Builds one HLL sketch per directly linked category, then rolls up only the sketches.
    """
    # Hash the IDs first to reduce the join size, and because a sketch would skip an empty ID.
    customers = catalog.reviews.filter("customer_id IS NOT NULL").select(
        "asin", xxhash64("customer_id").alias("customer")
    )
    sketches = (
        customers.join(catalog.product_categories, "asin")
        .groupBy("category_id")
        .agg(hll_sketch_agg("customer", HLL_BITS).alias("sketch"))
    )
    return (
        expand_to_ancestors(sketches, catalog)
        .groupBy("category_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"))
    )


def estimate_customer_overlap(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the customer union and intersection sizes for each pair of product groups.

    There are only a few groups, so the self-join runs on their sketches instead of customer rows.
    """
    sketch = theta_sketch_agg(xxhash64("customer_id"), THETA_BITS)
    group_sketches = materialize(
        with_product_group(
            filter_identified_reviews(reviews),
            products.filter("product_group IS NOT NULL"),
        )
        .groupBy("product_group")
        .agg(sketch.alias("sketch"))
        .withColumn("number", row_number().over(Window.orderBy("product_group")))
    )
    other_sketches = group_sketches.filter("number > 1").selectExpr(
        "product_group AS group_b",
        "sketch AS other",
        "explode(sequence(1, number - 1)) AS number",
    )
    union_sketch = theta_union("sketch", "other", THETA_BITS)
    intersection_sketch = theta_intersection("sketch", "other")
    return group_sketches.join(other_sketches, "number").select(
        col("product_group").alias("group_a"),
        "group_b",
        theta_sketch_estimate(union_sketch).alias("approx_either"),
        theta_sketch_estimate(intersection_sketch).alias("approx_both"),
    )


def estimate_group_quantiles(
    products: DataFrame, reviews: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of sales rank, votes and helpful votes per product group."""

    def aggregate_quantiles(df: DataFrame, *measures: str) -> DataFrame:
        fractions = [percentile / 100 for percentile in percentiles]
        summaries = (
            struct(
                lit(measure).alias("measure"),
                count(measure).alias("n"),
                percentile_approx(measure, fractions, QUANTILE_ACCURACY).alias(
                    "quantiles"
                ),
            )
            for measure in measures
        )
        return df.groupBy("product_group").agg(inline(array(*summaries)))

    return (
        aggregate_quantiles(filter_ranked_products(products), "sales_rank")
        .union(
            aggregate_quantiles(
                with_product_group(reviews, products), "votes", "helpful"
            )
        )
        .select("*", posexplode("quantiles").alias("position", "approx_value"))
        .withColumn("percentile", get(lit(list(percentiles)), "position"))
        .select("product_group", "measure", "percentile", "n", "approx_value")
    )


def frequent_keys(reviews: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find customers and products with at least ``min_share`` of reviews, ignoring null keys.

    The first pass finds at most ``2 / min_share`` heavy-hitter candidates per key type in constant
    memory, and the second counts only those. The long tail of keys is never shuffled.
    """
    frequent_items = reviews.stat.freqItems(["customer_id", "asin"], min_share / 2)
    candidates = _unpivot_by_kind(frequent_items, "codes").selectExpr(
        "kind", "explode(codes) AS code", "true AS found"
    )
    counts = (
        _unpivot_by_kind(reviews.select("customer_id", "asin"), "code")
        .filter("code IS NOT NULL")
        .join(broadcast(candidates), ["kind", "code"], "left")
        .groupBy("kind", expr("IF(found, code, NULL) AS code"))
        .agg(count("*").alias("approx_count"))
        .withColumn("total", F.sum("approx_count").over(Window.partitionBy("kind")))
    )
    return counts.filter(f"code IS NOT NULL AND approx_count >= {min_share} * total")


def _unpivot_by_kind(customers_and_products: DataFrame, value_column: str) -> DataFrame:
    kinds = ["customer", "product"]
    return customers_and_products.toDF(*kinds).unpivot([], kinds, "kind", value_column)
