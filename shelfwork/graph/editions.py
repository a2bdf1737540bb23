"""Clustering of product editions into works by near-duplicate titles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
)

from shelfwork.functions.measures import mean_partials, zero_if_null, pooled_mean
from shelfwork.graph.groups import connected_components
from shelfwork.operators.similarity import similar_set_links
from shelfwork.storage.scratch import materialize, tidies_scratch

MIN_SIMILARITY = 0.8


def title_words(title: Column | str) -> Column:
    """Tokenize a title into a sorted array of distinct, lowercase alphanumeric words."""
    words = regexp_extract_all(title, lit(r"[\p{L}\p{N}]+"), 0)
    return sort_array(array_distinct(transform(words, lambda word: lower(word))))


@tidies_scratch
def product_works(
    products: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Map each product to ``work_asin``, the ASIN of its best-selling edition.

    Two products in the same group match if the Jaccard similarity of their title tokens is at least
    ``min_similarity``. A work is a connected component of matches; a product with no match or no
    tokens forms its own. Unranked products sort last, and ties go to the smaller ASIN. Identical
    token sets are deduplicated before comparison.
    """
    fingerprint_expr = "IF(size(members) > 0, unhex(md5(to_json(struct(family, members)))), NULL) AS wording"
    tokenized = materialize(
        products.select(
            "asin",
            expr("IF(sales_rank > 0, sales_rank, NULL) AS rank"),
            col("product_group").alias("family"),
            title_words("title").alias("members"),
        ).selectExpr("*", fingerprint_expr)
    )
    token_sets = materialize(
        tokenized.filter("wording IS NOT NULL")
        .groupBy("wording", "family", "members")
        .agg(F.min("asin").alias("node"))
    )
    edges = similar_set_links(token_sets, Fraction(min_similarity).limit_denominator())
    labels = token_sets.join(connected_components(edges), "node", "left")
    labels = materialize(labels.selectExpr("wording", "coalesce(label, node) AS label"))

    editions = materialize(
        tokenized.join(labels, "wording", "left").selectExpr(
            "asin", "rank", "coalesce(label, asin) AS label"
        )
    )
    best_seller = expr("min(struct(isnull(rank), rank, asin)).asin AS work_asin")
    works = materialize(editions.groupBy("label").agg(best_seller))
    return editions.join(works, "label").select("asin", "work_asin")


@tidies_scratch
def pooled_reviews(works: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each work's edition count, review count and mean rating to ``product_works`` output."""
    editions = materialize(works)
    product_stats = reviews.groupBy("asin").agg(
        count("*").alias("n"), *mean_partials("rating")
    )
    work_stats = (
        editions.join(product_stats, "asin", "left")
        .groupBy("work_asin")
        .agg(
            count("*").alias("n_editions"),
            zero_if_null(F.sum("n")).alias("work_reviews"),
            pooled_mean("rating").alias("work_avg_rating"),
        )
    )
    return editions.join(materialize(work_stats), "work_asin").select(
        "asin", *work_stats.columns
    )
