"""PageRank over the similar-product graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from shelfwork.graph.numbered import ProductGraph
from shelfwork.operators.joins import salt_hot_keys, union_all
from shelfwork.storage.scratch import materialize, tidies_scratch

# Steps within one job share a single shuffle of the edges.
STEPS_PER_JOB = 4


def pagerank(
    graph: ProductGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each product's in-degree and PageRank score after exactly ``iterations`` steps.

    At each step, any mass not propagated along an edge teleports uniformly to all products.
    Collecting that total would take one job per step. Since scores are linear in the teleported
    mass, a single uniform distribution is propagated instead, several steps per job, and the
    scores are computed as a weighted sum of the per-step results.
    """
    uniform_mass = 1 / max(graph.nodes.count(), 1)
    initial_mass = graph.nodes.select("node", lit(uniform_mass).alias("mass"))
    step_masses = _propagate_mass(initial_mass, graph.edges, iterations, damping)
    step_totals = dict(step_masses.groupBy("step").sum("mass").collect())
    remaining_mass = [step_totals.get(step, 0.0) for step in range(iterations + 1)]

    # teleport[t] is the mass teleported at iteration t: 1 minus what remains of earlier teleports.
    teleport = [1.0]
    for t in range(1, iterations + 1):
        teleport.append(
            1.0 - sum(teleport[i] * remaining_mass[t - i] for i in range(t))
        )

    weight = get(lit(teleport[::-1]), "step")
    inflow = step_masses.groupBy("node").agg(
        F.sum(weight * col("mass")).alias("inflow")
    )
    in_degrees = graph.edges.groupBy(expr("target AS node")).agg(
        count("*").alias("in_degree")
    )
    return (
        graph.nodes.join(inflow, "node", "left")
        .join(in_degrees, "node", "left")
        .fillna(0)
        .select(
            "asin",
            (col("inflow") + teleport[-1] * uniform_mass).alias("score"),
            "in_degree",
        )
    )


@tidies_scratch
def _propagate_mass(
    mass: DataFrame, edges: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Propagate the initial ``mass`` along the edges and return it per node and ``step``."""
    weights = materialize(
        edges.groupBy("node").agg((damping / count("*")).alias("share"))
    )
    # The explicit null filter gives a step the same plan wherever it is used, so Spark
    # computes it once for both the materialized table and the next step.
    weighted_edges = materialize(edges.join(weights, "node")).filter(
        "target IS NOT NULL"
    )
    salted_edges = salt_hot_keys(weighted_edges, "node")
    materialized, pending = [], []
    for step in range(1, steps + 1):
        mass = (
            salted_edges.join(mass)
            .groupBy(expr("target AS node"))
            .agg(expr("sum(mass * share) AS mass"))
        )
        pending.append(mass.withColumn("step", lit(step)))
        if len(pending) == STEPS_PER_JOB or step == steps:
            materialized.append(materialize(union_all(pending)))
            mass = materialized[-1].filter(f"step = {step}")
            pending = []
    return union_all(materialized)
