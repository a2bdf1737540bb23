"""Entry points that run reports on the catalog stored in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.graph.edges import known_edges
from shelfwork.model import EXAMPLE_PRODUCT
from shelfwork.reports import (
    categories,
    customers,
    dashboard,
    history,
    products,
    trends,
    views,
)
from shelfwork.sources.tables import read_catalog, read_table, read_tables
from shelfwork.storage.datasets import publish_datasets
from shelfwork.storage.scratch import create_scratch_folder


def best_reviews(
    spark: SparkSession, data_dir: str, asin: str = EXAMPLE_PRODUCT
) -> DataFrame:
    """Return a product's five highest-rated reviews, most helpful first on ties."""
    return dashboard.best_reviews(read_table(spark, data_dir, "reviews"), asin)


def worst_reviews(
    spark: SparkSession, data_dir: str, asin: str = EXAMPLE_PRODUCT
) -> DataFrame:
    """Return a product's five lowest-rated reviews, most helpful first on ties."""
    return dashboard.worst_reviews(read_table(spark, data_dir, "reviews"), asin)


def better_selling_similar(
    spark: SparkSession, data_dir: str, asin: str = EXAMPLE_PRODUCT
) -> DataFrame:
    """Return the similar products that outsell the given product."""
    tables = read_tables(spark, data_dir, "similar_raw", "products")
    return dashboard.better_selling_similar(*tables, asin)


def daily_rating(
    spark: SparkSession, data_dir: str, asin: str = EXAMPLE_PRODUCT
) -> DataFrame:
    """Return a product's average rating per review date."""
    return dashboard.daily_rating(
        *read_tables(spark, data_dir, "reviews", "products"), asin
    )


def top_sellers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best sellers per product group."""
    return dashboard.top_sellers_by_group(read_table(spark, data_dir, "products"))


def most_helpful_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by average helpful votes per review."""
    return dashboard.most_helpful_products(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def most_helpful_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by average helpful votes per review."""
    return dashboard.most_helpful_categories(read_catalog(spark, data_dir))


def top_reviewers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the most reviews in each product group."""
    return dashboard.top_reviewers_by_group(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def reports_by_votes(
    spark: SparkSession, data_dir: str, asin: str = EXAMPLE_PRODUCT
) -> DataFrame:
    """Build the four helpfulness reports using total votes instead of helpful votes."""
    return dashboard.helpfulness_rankings(read_catalog(spark, data_dir), asin, "votes")


def similar_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's similar products that exist in the catalog."""
    edges = known_edges(*read_tables(spark, data_dir, "similar_raw", "products"))
    return views.SIMILAR_COUNT.over(edges)


def category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories directly linked to each product."""
    return views.CATEGORY_COUNT.over(read_table(spark, data_dir, "product_categories"))


def rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's review count and average rating from the reviews table."""
    return views.RATING_COUNT.over(read_table(spark, data_dir, "reviews"))


def sales_places_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full sales ranking for each product group."""
    return products.rank_products_by_sales(read_table(spark, data_dir, "products"))


def customer_places_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by review count within each product group."""
    return customers.rank_customers_by_activity(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def helpfulness_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average helpful votes per review for each reviewed product."""
    return dashboard.product_helpfulness(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def helpfulness_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average helpful votes per review for each category with reviewed products."""
    return dashboard.category_helpfulness(read_catalog(spark, data_dir))


def catalog_daily_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily average rating of all reviews, as a baseline for individual products."""
    return trends.overall_daily_rating(read_table(spark, data_dir, "reviews"))


def similar_rank_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similar-product edges with their source and target sales ranks."""
    return dashboard.edges_with_ranks(
        *read_tables(spark, data_dir, "similar_raw", "products")
    )


def review_highlights_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best and five worst reviews per product, for use on product pages."""
    return products.review_highlights(read_table(spark, data_dir, "reviews"))


def better_selling_similar_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's better-selling similar products, best seller first."""
    tables = read_tables(spark, data_dir, "similar_raw", "products")
    return products.rank_better_sellers(*tables)


def top_rated_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated products per group, smoothing scores based on few reviews."""
    return products.top_rated_by_group(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up products, reviews, ratings and helpfulness per category, including subcategories."""
    return categories.category_rollup(read_catalog(spark, data_dir))


def top_sellers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best sellers per category, including subcategories."""
    return categories.top_sellers_by_category(read_catalog(spark, data_dir))


def rating_history_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's daily, rolling 30-day and cumulative average ratings."""
    return trends.rating_history(read_table(spark, data_dir, "reviews"))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a product's review count spikes relative to the previous four weeks."""
    return trends.review_bursts(read_table(spark, data_dir, "reviews"))


def group_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews by product group and month, with group subtotals and a grand total."""
    return trends.group_month_summary(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a customer table from the reviews, since the catalog does not have one."""
    return customers.customer_profiles(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly cohort who review again in later months."""
    return customers.cohort_retention(read_table(spark, data_dir, "reviews"))


def product_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each product's versions with their validity periods and return the written table."""
    versions = history.build_product_versions(
        *read_tables(spark, data_dir, "products", "product_feed")
    )
    target = target or create_scratch_folder(spark, "history")
    return publish_datasets(spark, target, "history", versions=versions)["versions"]


def rank_at_review_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review event with its product's sales rank as of the event's timestamp."""
    tables = read_tables(spark, data_dir, "review_feed", "product_feed", "products")
    return history.rank_at_review_time(*tables)
