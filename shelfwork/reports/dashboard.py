"""The eight dashboard reports.

Every ranking uses a unique key as its final tiebreaker, so results are deterministic, and nulls
sort last in both directions. ``metric`` selects the column that measures review helpfulness:
``helpful`` (helpful votes) or ``votes`` (total votes).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
)

from shelfwork.functions.measures import mean_partials, pooled_mean
from shelfwork.model import Catalog
from shelfwork.operators.joins import (
    lookup_by_keys,
    filter_to_known_products,
    union_all,
)
from shelfwork.operators.ranking import top_k_per_group

Metric = Literal["helpful", "votes"]

# Default row limit for each ranking, applied per group for grouped rankings.
LIST_LENGTHS = {
    "best_reviews": 5,
    "worst_reviews": 5,
    "top_sellers_by_group": 10,
    "most_helpful_products": 10,
    "most_helpful_categories": 5,
    "top_reviewers_by_group": 10,
}

# Maps each report to the source columns for the overview's item and measure.
_ITEM_AND_MEASURE = {
    "best_reviews": ("review_id", "helpfulness"),
    "worst_reviews": ("review_id", "helpfulness"),
    "better_selling_similar": ("similar_asin", "NULL"),
    "daily_rating": ("review_date", "avg_rating"),
    "top_sellers_by_group": ("asin", "sales_rank"),
    "most_helpful_products": ("asin", "avg_helpfulness"),
    "most_helpful_categories": ("category_id", "avg_helpfulness"),
    "top_reviewers_by_group": ("customer_id", "review_count"),
}


def best_review_order(helpfulness_col: str) -> list[Column]:
    """Return sort keys for reviews: highest rating first, then most helpful."""
    return [
        desc_nulls_last("rating"),
        desc_nulls_last(helpfulness_col),
        asc("review_id"),
    ]


def worst_review_order(helpfulness_col: str) -> list[Column]:
    """Return sort keys for reviews: lowest rating first, then most helpful."""
    return [
        asc_nulls_last("rating"),
        desc_nulls_last(helpfulness_col),
        asc("review_id"),
    ]


def helpfulness_order(key_col: str) -> list[Column]:
    """Return sort keys for products or categories: highest average helpfulness first."""
    return [desc_nulls_last("avg_helpfulness"), asc(key_col)]


def activity_order() -> list[Column]:
    """Return sort keys for customers: highest review count first."""
    return [desc("review_count"), asc_nulls_last("customer_id")]


def filter_reviews_by_asin(reviews: DataFrame, asin: str) -> DataFrame:
    return reviews.filter(col("asin") == asin)


def review_scores(reviews: DataFrame, metric: Metric = "helpful") -> DataFrame:
    return reviews.select("review_id", col(metric).alias("helpfulness"), "rating")


def filter_ranked_products(products: DataFrame) -> DataFrame:
    """Filter to products with a sales rank. Zero or negative values mean unranked."""
    return products.filter("sales_rank > 0")


def with_product_group(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_group`` to each row, dropping rows with no matching product."""
    return reviews.join(products.select("asin", "product_group"), "asin")


def best_reviews(
    reviews: DataFrame, asin: str, k: int = 5, metric: Metric = "helpful"
) -> DataFrame:
    """Return a product's ``k`` highest-rated reviews, most helpful first on ties."""
    return (
        review_scores(filter_reviews_by_asin(reviews, asin), metric)
        .sort(best_review_order("helpfulness"))
        .limit(k)
    )


def worst_reviews(
    reviews: DataFrame, asin: str, k: int = 5, metric: Metric = "helpful"
) -> DataFrame:
    """Return a product's ``k`` lowest-rated reviews, most helpful first on ties."""
    scores = review_scores(filter_reviews_by_asin(reviews, asin), metric)
    return scores.sort(worst_review_order("helpfulness")).limit(k)


def edges_with_ranks(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Return distinct edges between known products, with source and target sales ranks."""
    targets = products.selectExpr("asin AS similar_asin", "sales_rank AS similar_rank")
    return (
        edges.distinct()
        .join(products.select("asin", "sales_rank"), "asin")
        .join(targets, "similar_asin")
        .select("asin", "similar_asin", "sales_rank", "similar_rank")
    )


def edges_to_better_sellers(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Return edges whose target has a strictly smaller sales rank, including ranks <= 0."""
    return edges_with_ranks(edges, products).filter("similar_rank < sales_rank")


def better_selling_similar(
    edges: DataFrame, products: DataFrame, asin: str
) -> DataFrame:
    """Return the products that ``asin`` lists as similar and that outsell it.

    Filters are pushed down to both scans: ``edges`` is filtered by ``asin``, and ``products`` by
    the similar ASINs found at runtime.
    """
    matches_asin = col("asin") == asin
    source_rank = products.filter(matches_asin).select("sales_rank").limit(1).scalar()
    similar = lookup_by_keys(
        products, "asin", edges.filter(matches_asin).select("similar_asin")
    )
    better_sellers = similar.filter(col("sales_rank") < source_rank)
    return better_sellers.select(
        lit(asin).alias("asin"), col("asin").alias("similar_asin")
    )


def daily_rating(reviews: DataFrame, products: DataFrame, asin: str) -> DataFrame:
    """Return a product's average rating per review date, sorted by date."""
    daily = (
        filter_reviews_by_asin(reviews, asin)
        .groupBy("asin", "review_date")
        .agg(avg("rating").alias("avg_rating"))
    )
    return (
        filter_to_known_products(daily, products)
        .drop("asin")
        .sort(asc_nulls_last("review_date"))
    )


def top_sellers_by_group(products: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` best sellers per product group, excluding unranked products."""
    top_sellers = top_k_per_group(
        filter_ranked_products(products), ["product_group"], ["sales_rank", "asin"], k
    )
    return top_sellers.selectExpr(
        "product_group", "asin", "title", "sales_rank", "bigint(rank) AS rank"
    ).sort(asc_nulls_last("product_group"), "rank")


def product_helpfulness(
    reviews: DataFrame, products: DataFrame, metric: Metric = "helpful"
) -> DataFrame:
    """Compute average helpfulness per reviewed product, regardless of review count or rating."""
    averages = reviews.groupBy("asin").agg(avg(metric).alias("avg_helpfulness"))
    return products.select("asin", "title").join(averages, "asin")


def most_helpful_products(
    reviews: DataFrame, products: DataFrame, k: int = 10, metric: Metric = "helpful"
) -> DataFrame:
    """Return the top ``k`` products by average review helpfulness."""
    return (
        product_helpfulness(reviews, products, metric)
        .sort(helpfulness_order("asin"))
        .limit(k)
    )


def category_helpfulness(catalog: Catalog, metric: Metric = "helpful") -> DataFrame:
    """Compute average review helpfulness per category, over its directly linked products.

    All reviews are weighted equally. They are pre-aggregated per product, so the category join
    fans out product rows rather than review rows.
    """
    per_product = catalog.reviews.groupBy("asin").agg(*mean_partials(metric))
    averages = (
        filter_to_known_products(per_product, catalog.products)
        .join(catalog.product_categories, "asin")
        .distinct()
        .groupBy("category_id")
        .agg(pooled_mean(metric).alias("avg_helpfulness"))
    )
    return catalog.categories.join(averages, "category_id")


def most_helpful_categories(
    catalog: Catalog, k: int = 5, metric: Metric = "helpful"
) -> DataFrame:
    """Return the top ``k`` categories by average review helpfulness."""
    return (
        category_helpfulness(catalog, metric)
        .sort(helpfulness_order("category_id"))
        .limit(k)
    )


def count_reviews_by_group_and_customer(
    reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Count reviews per product group and customer, keeping nulls in either grouping key."""
    return _count_reviews(with_product_group(reviews, products))


def _count_reviews(product_reviews: DataFrame) -> DataFrame:
    by_customer = product_reviews.groupBy("product_group", "customer_id")
    return by_customer.agg(count("*").alias("review_count"))


def most_active_customers(review_counts: DataFrame, k: int) -> DataFrame:
    """Rank customers by review count and keep the top ``k`` per product group."""
    return top_k_per_group(review_counts, ["product_group"], activity_order(), k)


def top_reviewers_by_group(
    reviews: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` customers with the most reviews in each product group."""
    return top_reviewers(with_product_group(reviews, products), k)


def top_reviewers(product_reviews: DataFrame, k: int = 10) -> DataFrame:
    """Like ``top_reviewers_by_group``, for reviews that already have a ``product_group`` column."""
    ranked = most_active_customers(_count_reviews(product_reviews), k)
    return ranked.sort(asc_nulls_last("product_group"), "rank").drop("rank")


def build_all_reports(
    catalog: Catalog,
    asin: str,
    metric: Metric = "helpful",
    limits: Mapping[str, int] | None = None,
    product_reviews: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build all eight reports, keyed by name. The first four are specific to ``asin``.

    ``limits`` overrides entries in ``LIST_LENGTHS``. Pass a warehouse's pre-joined
    ``product_reviews`` to avoid the shuffle from joining the catalog's reviews to its products.
    """
    products = catalog.products
    reviews = catalog.reviews
    k = {**LIST_LENGTHS, **(limits or {})}
    if product_reviews is None:
        product_reviews = with_product_group(reviews, products)
    better_sellers = better_selling_similar(catalog.similar_products, products, asin)
    reports = _build_metric_reports(catalog, asin, metric, k) | {
        "better_selling_similar": better_sellers.sort("similar_asin"),
        "daily_rating": daily_rating(reviews, products, asin),
        "top_sellers_by_group": top_sellers_by_group(
            products, k["top_sellers_by_group"]
        ),
        "top_reviewers_by_group": top_reviewers(
            product_reviews, k["top_reviewers_by_group"]
        ),
    }
    return {name: reports[name] for name in _ITEM_AND_MEASURE}


def _build_metric_reports(
    catalog: Catalog, asin: str, metric: Metric, k: Mapping[str, int]
) -> dict[str, DataFrame]:
    reviews = catalog.reviews
    builders = {
        "best_reviews": partial(best_reviews, reviews, asin),
        "worst_reviews": partial(worst_reviews, reviews, asin),
        "most_helpful_products": partial(
            most_helpful_products, reviews, catalog.products
        ),
        "most_helpful_categories": partial(most_helpful_categories, catalog),
    }
    return {name: build(k[name], metric) for name, build in builders.items()}


def build_overview_by_export(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Like ``build_overview``, but keep each row's ``export_name`` and ``position``."""
    overview = union_all(
        _to_overview_rows(
            name, df, col("export_name"), col("position"), _product_group_column(df)
        )
        for name, df in reports.items()
    )
    return overview.select("export_name", *overview.drop("export_name").columns)


def build_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports into a common schema: report, product group, item and measure."""
    return union_all(
        _to_overview_rows(name, df, _product_group_column(df))
        for name, df in reports.items()
    )


def helpfulness_rankings(catalog: Catalog, asin: str, metric: Metric) -> DataFrame:
    """Union the four reports that depend on ``metric``, adding each row's position."""
    sort_keys = {
        "best_reviews": best_review_order("helpfulness"),
        "worst_reviews": worst_review_order("helpfulness"),
        "most_helpful_products": helpfulness_order("asin"),
        "most_helpful_categories": helpfulness_order("category_id"),
    }
    reports = _build_metric_reports(catalog, asin, metric, LIST_LENGTHS)
    return union_all(
        _to_overview_rows(name, reports[name], _position(sort_keys[name]))
        for name in sort_keys
    )


def _position(sort_keys: list[Column]) -> Column:
    """Number the rows of a top-k report, which is small enough for an unpartitioned window."""
    return row_number().over(Window.orderBy(*sort_keys)).alias("position")


def _product_group_column(df: DataFrame) -> Column:
    has_group = "product_group" in df.columns
    return expr("product_group" if has_group else "string(NULL) AS product_group")


def _to_overview_rows(
    report_name: str, df: DataFrame, *extra_cols: Column
) -> DataFrame:
    item, measure = _ITEM_AND_MEASURE[report_name]
    return df.select(
        lit(report_name).alias("report"),
        *extra_cols,
        expr(f"string({item}) AS item"),
        expr(f"double({measure}) AS measure"),
    )
