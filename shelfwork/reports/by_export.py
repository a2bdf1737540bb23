"""Compute the eight dashboard reports for multiple catalogs at once, grouped by export.

All exports share the same few Spark jobs, regardless of the number of exports.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc, row_number

from shelfwork.functions.measures import mean_from_partials, mean_partials, pooled_mean
from shelfwork.model import Catalog
from shelfwork.operators.ranking import first_per_key, top_k_per_group
from shelfwork.reports import dashboard
from shelfwork.storage.scratch import materialize

_EXPORT_KEY = ["export_name"]
_PRODUCT_KEY = ["export_name", "asin"]
_GROUP_KEY = ["export_name", "product_group"]


def build_reports_by_export(
    catalog: Catalog,
    asin: str | None = None,
    metric: dashboard.Metric = "helpful",
    lengths: Mapping[str, int] | None = None,
) -> dict[str, DataFrame]:
    """Build the dashboard reports, with each row's ``export_name`` and ``position`` in that export.

    Input tables must have an ``export_name`` column and satisfy their primary and foreign key
    constraints within each export, as loaded tables do. If ``asin`` is omitted, the first four
    reports use each export's most reviewed product.
    """
    limits = {**dashboard.LIST_LENGTHS, **(lengths or {})}
    products = catalog.products
    reviews = catalog.reviews
    review_stats = materialize(
        reviews.groupBy(_PRODUCT_KEY).agg(count("*").alias("n"), *mean_partials(metric))
    )
    if asin is None:
        products_with_counts = products.join(review_stats, _PRODUCT_KEY, "left")
        selected_products = first_per_key(
            products_with_counts, _EXPORT_KEY, [desc("n"), "asin"]
        )
    else:
        selected_products = products.filter(col("asin") == asin)
    selected_products = materialize(
        selected_products.select(*_PRODUCT_KEY, "sales_rank")
    )

    selected_reviews = reviews.join(selected_products, _PRODUCT_KEY, "left_semi")
    scores = selected_reviews.select(
        *_EXPORT_KEY, "review_id", col(metric).alias("helpfulness"), "rating"
    )
    daily_ratings = selected_reviews.groupBy(*_EXPORT_KEY, "review_date").agg(
        avg("rating").alias("avg_rating")
    )
    similar_ranks = products.selectExpr(
        *_EXPORT_KEY, "asin AS similar_asin", "sales_rank AS similar_rank"
    )
    better_sellers = (
        materialize(catalog.similar_products.join(selected_products, _PRODUCT_KEY))
        .join(similar_ranks, [*_EXPORT_KEY, "similar_asin"])
        .filter("similar_rank < sales_rank")
        .select(*_PRODUCT_KEY, "similar_asin")
    )
    product_helpfulness = products.join(review_stats, _PRODUCT_KEY).select(
        *_PRODUCT_KEY, "title", mean_from_partials(metric).alias("avg_helpfulness")
    )
    category_helpfulness = catalog.categories.join(
        review_stats.join(catalog.product_categories, _PRODUCT_KEY)
        .groupBy(*_EXPORT_KEY, "category_id")
        .agg(pooled_mean(metric).alias("avg_helpfulness")),
        [*_EXPORT_KEY, "category_id"],
    )
    ranked_products = dashboard.filter_ranked_products(products).select(
        *_GROUP_KEY, "asin", "title", "sales_rank"
    )
    reviewers = (
        reviews.join(products, _PRODUCT_KEY)
        .groupBy(*_GROUP_KEY, "customer_id")
        .agg(count("*").alias("review_count"))
    )

    def build_top_k_report(
        name: str, df: DataFrame, order: Sequence[Column]
    ) -> dict[str, DataFrame]:
        return {name: top_k_per_group(df, _EXPORT_KEY, order, limits[name], "position")}

    def build_group_report(
        name: str, df: DataFrame, order: Sequence[Column | str]
    ) -> dict[str, DataFrame]:
        top_rows = top_k_per_group(df, _GROUP_KEY, order, limits[name])
        return {name: _with_position(top_rows, "product_group", "rank")}

    return {
        **build_top_k_report(
            "best_reviews", scores, dashboard.best_review_order("helpfulness")
        ),
        **build_top_k_report(
            "worst_reviews", scores, dashboard.worst_review_order("helpfulness")
        ),
        "better_selling_similar": _with_position(better_sellers, "similar_asin"),
        "daily_rating": _with_position(daily_ratings, "review_date"),
        **build_group_report(
            "top_sellers_by_group", ranked_products, ["sales_rank", "asin"]
        ),
        **build_top_k_report(
            "most_helpful_products",
            product_helpfulness,
            dashboard.helpfulness_order("asin"),
        ),
        **build_top_k_report(
            "most_helpful_categories",
            category_helpfulness,
            dashboard.helpfulness_order("category_id"),
        ),
        **build_group_report(
            "top_reviewers_by_group", reviewers, dashboard.activity_order()
        ),
    }


def _with_position(report: DataFrame, *order: str) -> DataFrame:
    window = Window.partitionBy(*_EXPORT_KEY).orderBy(*map(asc_nulls_last, order))
    return report.withColumn("position", row_number().over(window))
