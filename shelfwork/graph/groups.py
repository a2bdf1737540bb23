"""Connected components and community detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shelfwork.graph.numbered import ProductGraph, with_reverse_edges, to_undirected
from shelfwork.operators.joins import SaltedTable, salt_hot_keys
from shelfwork.session import get_shuffle_partitions
from shelfwork.storage.scratch import materialize, tidies_scratch

# Number of hops a label propagates before the graph is contracted.
STEPS_PER_CONTRACTION = 4

# Iterations within one job share a single shuffle of the edges.
LABEL_ITERATIONS_PER_JOB = 5


@tidies_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each node in ``edges`` (node, target) its component's representative as ``label``.

    Each pass merges every node into the nearby node with the minimum hash, then continues on the
    contracted graph. This shrinks any graph by a constant factor on average, so even a long chain
    takes only a logarithmic number of passes, each cheaper than the last. Contraction creates
    hubs even if the input has none, so every join is salted.
    """
    edges = edges.select("node", "target")
    contractions: list[DataFrame] = []
    while not contractions or not edges.isEmpty():
        neighbors = _salt_hubs(with_reverse_edges(edges), "node")
        contractions.append(
            materialize(_local_representatives(neighbors, seed=len(contractions)))
        )
        edges = materialize(
            _contract_edges(neighbors.with_rows(edges), contractions[-1])
        )

    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.selectExpr("node AS label", "label AS final_label")
        joined = _salt_hubs(contraction, "label").join(final_labels, "left")
        labels = joined.selectExpr("node", "coalesce(final_label, label) AS label")
    return labels


def _salt_hubs(df: DataFrame, key: str) -> SaltedTable:
    """Salt keys with enough rows to justify replicating their label to every partition."""
    return salt_hot_keys(df, key, min_rows=get_shuffle_partitions(df.sparkSession))


def _contract_edges(edges: SaltedTable, representatives: DataFrame) -> DataFrame:
    """Replace both endpoints with their representatives, dropping duplicates and self-loops."""
    # Keep the original endpoint as salt input, as a hub's neighbors may all share a representative.
    reversed_edges = edges.join(representatives).selectExpr(
        "target AS node", "label AS target", "node AS first"
    )
    return to_undirected(
        edges.with_rows(reversed_edges)
        .join(representatives)
        .selectExpr("label AS node", "target")
    )


def _local_representatives(neighbors: SaltedTable, seed: int) -> DataFrame:
    """Label each node with the minimum-hash node within ``STEPS_PER_CONTRACTION`` hops."""
    messages = neighbors.rows.withColumn("label", col("node"))
    for _ in range(STEPS_PER_CONTRACTION):
        labels = (
            messages.selectExpr("stack(2, node, target) AS node", "label")
            .groupBy("node")
            .agg(expr(f"min_by(label, xxhash64(label, {seed})) AS label"))
        )
        messages = neighbors.join(labels)
    return labels


@tidies_scratch
def product_components(graph: ProductGraph) -> DataFrame:
    """Assign each product to a connected component, identified by its smallest ASIN."""
    labels = connected_components(graph.edges)
    labeled_nodes = graph.nodes.join(labels, "node", "left")
    members = materialize(
        labeled_nodes.selectExpr("asin", "coalesce(label, node) AS label")
    )
    components = materialize(
        members.groupBy("label").agg(
            F.min("asin").alias("component"), count("*").alias("component_size")
        )
    )
    return members.join(components, "label").drop("label")


@tidies_scratch
def product_communities(graph: ProductGraph, iterations: int = 10) -> DataFrame:
    """Assign each product to a community using synchronous label propagation.

    In each iteration, every product takes the most frequent label among itself and its
    neighbors. Ties go to the smallest label.
    """
    self_loops = graph.nodes.selectExpr("node", "node AS target")
    edges = materialize(
        with_reverse_edges(to_undirected(graph.edges)).union(self_loops)
    )
    salted_edges = salt_hot_keys(edges, "node")
    labels = graph.nodes.selectExpr("node", "node AS label")
    for iteration in range(1, iterations + 1):
        labels = (
            salted_edges.join(labels)
            .groupBy("target", "label")
            .count()
            .groupBy(expr("target AS node"))
            .agg(expr("min_by(label, struct(-count, label)) AS label"))
        )
        if iteration % LABEL_ITERATIONS_PER_JOB == 0 or iteration == iterations:
            labels = materialize(labels)
    communities = materialize(
        labels.groupBy("label")
        .agg(count("*").alias("community_size"))
        .join(graph.asins("label", "community"), "label")
    )
    members = graph.nodes.join(labels, "node").join(communities, "label")
    return members.select("asin", "community", "community_size")
