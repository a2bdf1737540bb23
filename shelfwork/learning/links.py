"""Link prediction for products that have no similar-product list.

Each query product (``subject``) belongs to neighborhoods that supply candidates. A candidate's
score in a neighborhood is its share of the smoothed in-degree there, weighted by how well that kind
of neighborhood predicts known edges. Its final score is the maximum across neighborhoods.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, pmod

from shelfwork.learning.shortlists import top_k_with_fallback
from shelfwork.operators.dealing import plan_partitioning
from shelfwork.operators.dictionaries import build_dictionary
from shelfwork.operators.joins import filter_to_known_products, union_all
from shelfwork.operators.ranking import top_k_per_group
from shelfwork.operators.two_steps import find_two_hop_paths
from shelfwork.storage.scratch import materialize, tidies_scratch

# A neighborhood is encoded as one integer ID; the ID modulo this value gives its kind.
_NEIGHBORHOOD_KINDS = 4


@tidies_scratch
def suggest_links(
    edges: DataFrame,
    products: DataFrame,
    links: DataFrame,
    query_products: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Suggest ``k`` links per asin in ``query_products``, training on other products' ``edges``.

    All edges and category links are used. If there are too few candidates, falls back to the
    products with the highest in-degree.
    """
    edges = materialize(edges.toDF("source", "target"))
    products = products.select("asin")
    query_products = query_products.select("asin")
    endpoints = edges.selectExpr("stack(2, source, target) AS asin")
    asins = build_dictionary(union_all([products, query_products, endpoints]))
    categories = build_dictionary(links.select("category_id"))
    edges = materialize(asins.encode(edges, "source", "target"))
    links = filter_to_known_products(categories.encode(links, "category_id"), products)
    subjects = materialize(
        asins.encode(query_products, "asin").toDF("source").distinct()
    )

    target_counts = edges.groupBy(col("target").alias("asin")).count()
    in_degrees = asins.encode(products, "asin").join(target_counts, "asin", "left")
    in_degrees = materialize(in_degrees.fillna(0, ["count"]))
    memberships, candidates = _candidate_neighborhoods(
        edges, asins.encode(links, "asin")
    )
    held_out = materialize(memberships.join(subjects, "source").toDF("subject", "via"))

    weights = _fit_weights(
        edges.join(subjects, "source", "left_anti"), memberships, held_out, candidates
    )
    weight = get(lit(weights), pmod("via", lit(_NEIGHBORHOOD_KINDS)).cast("int"))
    popularity = in_degrees.selectExpr("asin", "count + 1 AS appeal")
    popularity = materialize(candidates.toDF("asin", "via").join(popularity, "asin"))
    totals = popularity.groupBy("via").agg(F.sum("appeal").alias("total"))

    # Only a neighborhood's top k can be suggested. Keep k + 1, as one may be the subject itself.
    top_candidates = materialize(
        top_k_per_group(
            popularity, ["via"], [(weight * col("appeal")).desc(), "asin"], k + 1
        )
        .join(held_out.select("via").distinct(), "via")
        .join(totals, "via")
    )
    self_links = subjects.selectExpr("source AS subject", "source AS asin")
    suggestions = top_k_with_fallback(
        scores=held_out.join(top_candidates, "via").withColumn(
            "score", weight * expr("appeal / total")
        ),
        excluded=self_links,
        priors=in_degrees.selectExpr(
            "asin", f"count / {max(edges.count(), 1)} AS score"
        ),
        k=k,
        deal=plan_partitioning(
            held_out.select("subject").union(subjects), "subject", fan_out=k + 1
        ),
    )
    return asins.decode(suggestions, "subject", "asin").toDF(
        "asin", "rank", "suggested_asin"
    )


def _candidate_neighborhoods(edges: DataFrame, links: DataFrame) -> list[DataFrame]:
    """Return neighborhood memberships (``source``, ``via``) and candidates (``target``, ``via``).

    No neighborhood relies on the subject's own outgoing edges.
    """
    edges = materialize(edges.distinct())
    links = materialize(links.distinct())
    in_edges = edges.toDF("name", "source")
    self_pairs = materialize(in_edges.select("name").distinct()).withColumn(
        "target", col("name")
    )
    kinds = {
        "lists_it": (in_edges, self_pairs),
        "listed_beside_it": (in_edges, edges.toDF("name", "target")),
        "lists_its_lister": (in_edges, edges.toDF("target", "name")),
        "shares_a_category": (
            links.toDF("source", "name"),
            links.toDF("target", "name"),
        ),
    }
    return [
        union_all(
            sides[side].selectExpr(
                column, f"coalesce(name, -1) * {_NEIGHBORHOOD_KINDS} + {kind} AS via"
            )
            for kind, sides in enumerate(kinds.values())
        )
        for side, column in enumerate(["source", "target"])
    ]


def _fit_weights(
    edges: DataFrame, memberships: DataFrame, held_out: DataFrame, candidates: DataFrame
) -> list[float]:
    """Return the mean number of known edges recovered per membership, by neighborhood kind.

    ``held_out`` contains the memberships of products whose outgoing edges are not in ``edges``.
    """
    hits = _count_kinds(find_two_hop_paths(edges, memberships, candidates))
    trials = _count_kinds(memberships) - _count_kinds(held_out)
    return [hits[kind] / max(trials[kind], 1) for kind in range(_NEIGHBORHOOD_KINDS)]


def _count_kinds(rows: DataFrame) -> Counter[int]:
    return Counter(
        dict(rows.groupBy(pmod("via", lit(_NEIGHBORHOOD_KINDS))).count().collect())
    )
