"""Reports that roll products up the category hierarchy.

A product belongs to the categories it is linked to and to their ancestors as the stored closure
lists them. It belongs to each once, however many of its links lead there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfwork.functions.measures import mean_partials, pooled_mean
from shelfwork.model import Catalog
from shelfwork.operators.ranking import top_k_per_group
from shelfwork.reports.dashboard import filter_ranked_products
from shelfwork.storage.scratch import materialize


def expand_to_ancestors(linked: DataFrame, catalog: Catalog) -> DataFrame:
    """Repeat each row for every known category at or above its ``category_id``."""
    known = catalog.categories.selectExpr("category_id AS ancestor_id")
    ancestry = materialize(
        catalog.category_closure.filter("ancestor_id != descendant_id")
        .join(known, "ancestor_id", "left_semi")
        .selectExpr("ancestor_id", "descendant_id AS category_id")
        .union(known.selectExpr("ancestor_id", "ancestor_id AS category_id"))
    )
    return (
        linked.join(ancestry, "category_id")
        .drop("category_id")
        .withColumnRenamed("ancestor_id", "category_id")
    )


def category_rollup(catalog: Catalog) -> DataFrame:
    """Products, reviews, mean rating and mean helpfulness of every category and all below it."""
    per_product = catalog.reviews.groupBy("asin").agg(
        count("*").alias("n_reviews"),
        *mean_partials("rating"),
        *mean_partials("helpful"),
    )
    linked = (
        catalog.products.select("asin")
        .join(per_product, "asin", "left")
        .join(catalog.product_categories, "asin")
    )
    # With a product's links in one task, a small hierarchy lets the copies be dropped in place.
    totals = (
        expand_to_ancestors(linked.repartition("asin"), catalog)
        .distinct()
        .groupBy("category_id")
        .agg(
            count("*").alias("n_products"),
            F.sum("n_reviews").alias("n_reviews"),
            pooled_mean("rating").alias("avg_rating"),
            pooled_mean("helpful").alias("avg_helpfulness"),
        )
    )
    every_category = catalog.categories.join(totals, "category_id", "left")
    return every_category.fillna(0, ["n_products", "n_reviews"])


def top_sellers_by_category(catalog: Catalog, k: int = 10) -> DataFrame:
    """The best-selling ranked products of every category and all below it.

    A top seller of a category is also one of the category it is linked to, so only those are
    passed up the hierarchy.
    """

    def best(rows: DataFrame) -> DataFrame:
        return top_k_per_group(rows, ["category_id"], ["sales_rank", "asin"], k)

    ranks = filter_ranked_products(catalog.products).select("asin", "sales_rank")
    contenders = best(catalog.product_categories.join(ranks, "asin").distinct()).drop(
        "rank"
    )
    winners = best(expand_to_ancestors(contenders, catalog).distinct())
    return winners.select("category_id", "rank", "asin", "sales_rank")
