"""Referential integrity checks for similar-product edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from shelfwork.operators.joins import filter_to_known_products


def edges_to_products(
    edges: DataFrame, products: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Filter to edges whose target is a product with the same ``scope`` column values."""
    targets = products.selectExpr(*scope, "asin AS similar_asin")
    return edges.join(targets, [*scope, "similar_asin"], "left_semi").select(
        edges.columns
    )


def missing_targets(similar_raw: DataFrame, products: DataFrame) -> DataFrame:
    """Return unknown target ASINs with the count and best sales rank of products listing them."""
    return (
        similar_raw.dropna()
        .distinct()
        .join(products.selectExpr("asin AS similar_asin"), "similar_asin", "left_anti")
        .join(products, "asin")
        .groupBy("similar_asin")
        .agg(
            count("*").alias("listed_by"),
            expr("min(sales_rank) FILTER (WHERE sales_rank > 0) AS best_lister_rank"),
        )
    )


def known_edges(similar_raw: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct staged edges between known products, including self-loops."""
    edges = filter_to_known_products(
        similar_raw.select("asin", "similar_asin").distinct(), products
    )
    return edges_to_products(edges, products)


def proper_edges(similar_raw: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct staged edges between known products, excluding self-loops."""
    return known_edges(similar_raw.filter("asin != similar_asin"), products)
