"""Incrementally update stored reviews and their per-product summary from the review feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from shelfwork.functions.measures import mean_from_partials, mean_partials
from shelfwork.model import REVIEWS
from shelfwork.operators.joins import union_all
from shelfwork.storage.batched import KeyedTable
from shelfwork.storage.merging import (
    EVENT_COLUMNS,
    upsert_latest,
    upsert_latest_with_changelog,
    merge_sums,
)
from shelfwork.storage.scratch import materialize

RATING_SUMS_SCHEMA = "n_reviews bigint, rating_sum bigint, rating_count bigint"


def get_review_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of reviews with their last applied event (null for unchanged seed rows)."""
    return KeyedTable(spark, path, f"{REVIEWS.schema}, {EVENT_COLUMNS}", REVIEWS.key)


def get_rating_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of per-product partial aggregates for review count and mean rating."""
    return KeyedTable(spark, path, f"asin string, {RATING_SUMS_SCHEMA}", ["asin"])


def compute_rating_deltas(changelog: DataFrame, *key: str) -> DataFrame:
    """Aggregate a review changelog from ``build_changelog`` into rating sum deltas per key."""
    return changelog.groupBy(*key).agg(
        expr("sum(sign) AS n_reviews"),
        expr("sum(sign * bigint(rating)) AS rating_sum"),
        expr("sum(IF(rating IS NULL, 0, sign)) AS rating_count"),
    )


def upsert_reviews(
    reviews: DataFrame, batches: Iterable[DataFrame], path: str
) -> DataFrame:
    """Upsert batches of events into the table at ``path``, seeded with ``reviews``.

    An older event never overwrites a newer one, so the upsert is idempotent and independent of
    batch boundaries. In the returned DataFrame, ``action`` indicates whether a row was kept,
    updated or inserted.
    """
    table = get_review_table(reviews.sparkSession, path)
    table.seed(reviews)
    for batch_id, events in enumerate(batches, table.next_batch()):
        upsert_latest(table, batch_id, events)
    merged = table.read()
    seeded = table.read(before=0).selectExpr("review_id", "'updated' AS action")
    unchanged = merged.filter("event_id IS NULL").selectExpr(
        *REVIEWS.columns, "'kept' AS action"
    )
    changed = (
        merged.filter("event_id IS NOT NULL")
        .join(seeded, "review_id", "left")
        .selectExpr(*REVIEWS.columns, "coalesce(action, 'inserted') AS action")
    )
    return unchanged.union(changed)


def refresh_rating_summary(
    reviews: DataFrame, events: DataFrame, path: str
) -> DataFrame:
    """Apply events to the summary under ``path``; return affected products' old and new metrics.

    The first call stores ``reviews`` and their summary as the baseline for the old metrics. A
    changed review is subtracted from its old product's sums and added to its new product's, so no
    product is fully recomputed. Each review's latest event is stored alongside the summary, so
    later calls can safely pass new, duplicate or out-of-order events.
    """
    spark = reviews.sparkSession
    review_table = get_review_table(spark, f"{path}/reviews")
    summary_table = get_rating_summary_table(spark, f"{path}/summary")
    review_table.seed(reviews)
    summary_table.seed(
        review_table.read(before=0)
        .filter("asin IS NOT NULL")
        .groupBy("asin")
        .agg(count("*").alias("n_reviews"), *mean_partials("rating"))
    )
    # If a previous call stopped between the two table writes, complete its batch first.
    for batch_id in range(summary_table.next_batch(), review_table.next_batch() + 1):
        changelog = upsert_latest_with_changelog(review_table, batch_id, events).filter(
            "asin IS NOT NULL"
        )
        merge_sums(
            summary_table,
            batch_id,
            compute_rating_deltas(changelog, "asin"),
            count="n_reviews",
        )

    next_batch_id = summary_table.next_batch()
    snapshots = union_all(
        review_table.read(before, events.select("review_id"))
        for before in (0, next_batch_id)
    )
    affected_asins = materialize(snapshots.select("asin").dropna().distinct())

    def read_metrics(prefix: str, before: int) -> DataFrame:
        return summary_table.read(before, affected_asins).select(
            "asin",
            col("n_reviews").alias(f"{prefix}_reviews"),
            mean_from_partials("rating").alias(f"{prefix}_avg_rating"),
        )

    return (
        affected_asins.join(read_metrics("old", 0), "asin", "left")
        .join(read_metrics("new", next_batch_id), "asin", "left")
        .select(
            "asin", "old_reviews", "new_reviews", "old_avg_rating", "new_avg_rating"
        )
        .fillna(0, ["old_reviews", "new_reviews"])
    )
