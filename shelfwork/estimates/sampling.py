"""Catalog sampling that preserves referential integrity, for development and experiments."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from shelfwork.graph.edges import known_edges
from shelfwork.model import Catalog
from shelfwork.operators.joins import filter_to_known_products


def sample_products(catalog: Catalog, fraction: float = 0.1, seed: int = 0) -> Catalog:
    """Sample each product with probability ``fraction``, along with its child rows.

    The sample includes their reviews, category links and the edges between sampled products.
    Sampling uses a hash of the ASIN, so it is deterministic and each child table can be filtered
    independently before any join. The category tables are not sampled.
    """

    def sample_by_hash(df: DataFrame, column: str = "asin") -> DataFrame:
        normalized_hash = xxhash64(col(column), lit(seed)) / 2.0**64 + 0.5
        return df.filter(normalized_hash < fraction)

    products = sample_by_hash(catalog.products)
    edges = sample_by_hash(sample_by_hash(catalog.similar_products), "similar_asin")
    return replace(
        catalog,
        products=products,
        product_categories=filter_to_known_products(
            sample_by_hash(catalog.product_categories), products
        ),
        reviews=filter_to_known_products(sample_by_hash(catalog.reviews), products),
        similar_products=known_edges(edges, products),
    )
