"""Graph queries over the catalog tables in a data directory.

The similar-product graph has one edge per distinct staged product pair, excluding self-loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.graph import (
    co_reviews,
    editions,
    groups,
    hierarchy,
    neighborhoods,
    paths,
)
from shelfwork.graph.edges import edges_to_products, missing_targets, proper_edges
from shelfwork.graph.numbered import ProductGraph, build_product_graph
from shelfwork.graph.pagerank import pagerank
from shelfwork.reports.dashboard import top_sellers_by_group
from shelfwork.sources.tables import read_table, read_tables


def edges_with_known_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged edges whose target exists in the products table."""
    return edges_to_products(*read_tables(spark, data_dir, "similar_raw", "products"))


def products_to_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown asins listed as similar products, with metrics to prioritize crawling."""
    return missing_targets(*read_tables(spark, data_dir, "similar_raw", "products"))


def two_hop_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five suggestions per product from its two-hop neighbors."""
    edges = proper_edges(*read_tables(spark, data_dir, "similar_raw", "products"))
    return neighborhoods.two_hop_candidates(edges)


def similar_edge_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reciprocity, product group match and category overlap for each edge."""
    similar_raw, products, category_links = read_tables(
        spark, data_dir, "similar_raw", "products", "product_categories"
    )
    return neighborhoods.edge_affinity(
        proper_edges(similar_raw, products), products, category_links
    )


def similar_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's local clustering in the similar-product graph."""
    similar_raw, products = read_tables(spark, data_dir, "similar_raw", "products")
    return neighborhoods.clustering(proper_edges(similar_raw, products), products)


def similar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the similar-product graph."""
    return groups.product_components(_load_graph(spark, data_dir))


def similar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect product communities with ten iterations of label propagation."""
    return groups.product_communities(_load_graph(spark, data_dir))


def similar_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank with twenty iterations."""
    return pagerank(_load_graph(spark, data_dir))


def hops_to_top_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count from each product to a top-ten seller of any group."""
    top_sellers = top_sellers_by_group(read_table(spark, data_dir, "products"))
    hops = paths.hops_to_goals(_load_graph(spark, data_dir), top_sellers)
    return hops.withColumnRenamed("goal_asin", "top_seller")


def better_seller_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end of each ranked product's chain of better-selling similar products."""
    return paths.better_seller_chains(
        *read_tables(spark, data_dir, "similar_raw", "products")
    )


def category_closure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ancestor pairs implied by parent-child links but missing or wrong in the closure."""
    return hierarchy.closure_gaps(read_table(spark, data_dir, "category_closure"))


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the five products most often reviewed by the same customers."""
    tables = read_tables(spark, data_dir, "reviews", "products", "similar_raw")
    return co_reviews.co_reviewed(*tables)


def detect_review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers suspected of coordinating reviews, for manual investigation."""
    return co_reviews.review_rings(read_table(spark, data_dir, "reviews"))


def held_review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected review rings among unpublished reviews awaiting moderation."""
    return co_reviews.review_rings(read_table(spark, data_dir, "held_reviews"))


def group_product_editions(
    spark: SparkSession, data_dir: str, min_similarity: float = editions.MIN_SIMILARITY
) -> DataFrame:
    """Group products that are editions of the same work and pool their reviews."""
    products, reviews = read_tables(spark, data_dir, "products", "reviews")
    return editions.pooled_reviews(
        editions.product_works(products, min_similarity), reviews
    )


def _load_graph(spark: SparkSession, data_dir: str) -> ProductGraph:
    return build_product_graph(*read_tables(spark, data_dir, "similar_raw", "products"))
