"""The similar-product graph with integer node IDs, for iterative algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from shelfwork.storage.scratch import materialize


@dataclass(frozen=True)
class ProductGraph:
    """A directed graph of ``nodes`` (node, asin) and ``edges`` (node, target) without self-loops.

    Node IDs are integers, which are much cheaper to shuffle and aggregate than strings. They are
    assigned in ASIN order, so the smallest node ID in a set also has the smallest ASIN.
    """

    nodes: DataFrame
    edges: DataFrame

    def asins(self, node_column: str, asin_column: str) -> DataFrame:
        """Return a lookup table from node ID (``node_column``) to ASIN (``asin_column``)."""
        return self.nodes.selectExpr(f"node AS {node_column}", f"asin AS {asin_column}")


def build_product_graph(similar_raw: DataFrame, products: DataFrame) -> ProductGraph:
    """Assign node IDs to products and keep the distinct staged edges between different products."""
    sorted_asins = products.select("asin").sort("asin")
    nodes = materialize(sorted_asins.withColumn("node", monotonically_increasing_id()))
    edges = materialize(
        similar_raw.filter("asin != similar_asin")
        .join(nodes, "asin")
        .join(
            nodes.selectExpr("asin AS similar_asin", "node AS target"), "similar_asin"
        )
        .select("node", "target")
        .distinct()
    )
    return ProductGraph(nodes, edges)


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge together with its reverse."""
    return edges.selectExpr("stack(2, node, target, target, node) AS (node, target)")


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges with the smaller node first, dropping self-loops."""
    ordered = edges.selectExpr(
        "least(node, target) AS node", "greatest(node, target) AS target"
    )
    return ordered.filter("node != target").distinct()
