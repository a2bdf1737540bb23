"""Train models on the catalog tables in a data directory and apply them to held-out rows.

Reviews are held out by date, and products by their id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shelfwork.graph.edges import proper_edges
from shelfwork.learning import (
    effects,
    links,
    recommendations,
    sales_rank,
    segments,
    titles,
)
from shelfwork.sources.tables import read_table, read_tables

CUTOFF = date(2024, 1, 1)

_IS_HELD_OUT = "id % 5 = 0"


def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual ratings for reviews on or after the cutoff."""
    return effects.predict_holdout_ratings(
        read_table(spark, data_dir, "reviews"), cutoff
    )


def predict_review_helpfulness(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual helpful-vote shares for reviews on or after the cutoff."""
    tables = read_tables(spark, data_dir, "reviews", "products")
    return effects.predict_holdout_helpfulness(*tables, cutoff)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten products per active customer, excluding any they reviewed before the cutoff."""
    reviews, products = read_tables(spark, data_dir, "reviews", "products")
    return recommendations.recommend(
        reviews.filter(col("review_date") < cutoff), products
    )


def classify_product_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the product group from the title for held-out and unlabeled products."""
    products = read_table(spark, data_dir, "products").filter("title IS NOT NULL")
    to_predict = expr(f"{_IS_HELD_OUT} OR product_group IS NULL")
    predictions = titles.predict_groups(
        products.filter(~to_predict), products.filter(to_predict)
    )
    return predictions.select("asin", "product_group", "predicted_group")


def fit_sales_rank_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log sales rank on log review count and mean rating for each product group."""
    return sales_rank.fit_sales_rank_regressions(
        *read_tables(spark, data_dir, "products", "reviews")
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight segments by review count, mean rating and mean votes."""
    return segments.customer_segments(read_table(spark, data_dir, "reviews"))


def suggest_similar_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five similar products per held-out product without using its outgoing edges."""
    similar_raw, products, category_links = read_tables(
        spark, data_dir, "similar_raw", "products", "product_categories"
    )
    held_out = products.filter(_IS_HELD_OUT)
    edges = proper_edges(similar_raw, products).join(held_out, "asin", "left_anti")
    return links.suggest_links(edges, products, category_links, held_out)
