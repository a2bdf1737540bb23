"""Approximate queries and sampling over the catalog stored in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.estimates import sketches
from shelfwork.estimates.sampling import sample_products
from shelfwork.plans.publishing import summarize_products
from shelfwork.sources.tables import read_catalog, read_table, read_tables
from shelfwork.storage.scratch import create_scratch_folder
from shelfwork.storage.warehouse import Warehouse


def approx_reviewers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per category, including subcategories."""
    return sketches.estimate_customers_by_category(read_catalog(spark, data_dir))


def approx_reviewer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of product groups."""
    return sketches.estimate_customer_overlap(
        *read_tables(spark, data_dir, "reviews", "products")
    )


def approx_group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sales rank and votes per product group."""
    return sketches.estimate_group_quantiles(
        *read_tables(spark, data_dir, "products", "reviews")
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that account for at least 0.2% of reviews."""
    return sketches.frequent_keys(read_table(spark, data_dir, "reviews"))


def sample_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a deterministic 10% product sample to a warehouse and count child rows per product."""
    warehouse = Warehouse(spark, target or create_scratch_folder(spark, "sample"))
    warehouse.load(sample_products(read_catalog(spark, data_dir)))
    return summarize_products(warehouse).selectExpr(
        "asin",
        "product_group",
        "total_reviews AS n_reviews",
        "total_category AS n_links",
        "total_similar AS n_edges",
    )
