"""Match the categories in a newer dump to stored categories, even if their ids have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, posexplode

from shelfwork.storage.scratch import discard_unreferenced, materialize, tidies_scratch


def extract_crawled_categories(paths: DataFrame) -> DataFrame:
    """Return each category in ``distinct_paths`` with its first-seen title and ``parent``."""
    attrs_sql = "struct(node.title, get(nodes, i - 1).category_id AS parent)"
    return (
        paths.select("*", posexplode("nodes").alias("i", "node"))
        .groupBy("node.category_id")
        .agg(expr(f"min_by({attrs_sql}, struct(first_seen, i))").alias("first"))
        .select("category_id", "first.*")
    )


@tidies_scratch
def match_categories(
    paths: DataFrame, categories: DataFrame, closure: DataFrame
) -> DataFrame:
    """Return each category in a dump's ``distinct_paths`` with ``stored_id`` and ``matched_by``.

    Categories are matched first by ``id``; then by a ``title`` that is unique among the unmatched
    categories on each side; then, level by level, by an equal title under a matched ``parent``, if
    the match is one-to-one. The rest have ``matched_by`` set to ``none``. Each stored category is
    matched at most once.
    """
    crawled = materialize(extract_crawled_categories(paths))
    stored = categories.selectExpr("category_id AS stored_id", "title")
    parents = closure.filter("depth = 1").selectExpr(
        "descendant_id AS stored_id", "ancestor_id AS stored_parent"
    )

    id_matches = crawled.join(categories, "category_id", "left_semi")
    matches = materialize(
        id_matches.selectExpr(
            "category_id", "category_id AS stored_id", "'id' AS matched_by"
        )
    )
    stage = "title"
    while True:
        unmatched_crawled = crawled.join(matches, "category_id", "left_anti")
        unmatched_stored = stored.join(matches, "stored_id", "left_anti")
        join_keys = ["title"]
        if stage == "parent":
            parent_mapping = matches.selectExpr(
                "category_id AS parent", "stored_id AS stored_parent"
            )
            unmatched_crawled = unmatched_crawled.join(parent_mapping, "parent")
            unmatched_stored = unmatched_stored.join(parents.distinct(), "stored_id")
            join_keys = ["title", "stored_parent"]
        new_matches = materialize(
            _find_unique_matches(
                unmatched_crawled, unmatched_stored, join_keys
            ).withColumn("matched_by", lit(stage))
        )
        if stage == "parent" and new_matches.isEmpty():
            break
        matches = materialize(matches.unionByName(new_matches))
        stage = "parent"
        discard_unreferenced(crawled, matches)
    return (
        crawled.drop("parent")
        .join(matches, "category_id", "left")
        .fillna("none", ["matched_by"])
    )


def _find_unique_matches(
    crawled: DataFrame, stored: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the one-to-one matches on ``join_keys``.

    Both sides are counted by key first, so a common title does not cause join fan-out.
    """
    crawled_counts = crawled.groupBy(join_keys).agg(
        count("*").alias("claims"), F.min("category_id").alias("first")
    )
    stored_counts = stored.groupBy(join_keys).agg(count("*").alias("offers"))
    return (
        stored.join(crawled_counts.join(stored_counts, join_keys), join_keys)
        .groupBy("stored_id")
        .agg(F.min("first").alias("category_id"), expr("sum(claims * offers) AS ways"))
        .filter("ways = 1")
        .drop("ways")
    )
