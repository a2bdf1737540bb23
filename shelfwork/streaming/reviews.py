"""Streaming jobs that ingest review events or aggregate the latest state of each review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from shelfwork.functions.measures import mean_from_partials
from shelfwork.functions.values import too_long
from shelfwork.operators.joins import null_safe_semi_join, null_safe_anti_join
from shelfwork.plans.review_updates import (
    RATING_SUMS_SCHEMA,
    compute_rating_deltas,
    get_review_table,
)
from shelfwork.reports.dashboard import most_active_customers
from shelfwork.sources.tables import SCHEMAS
from shelfwork.storage.batched import AppendTable, KeyedTable
from shelfwork.storage.merging import (
    EVENT_COLUMNS,
    upsert_latest_with_changelog,
    merge_sums,
)
from shelfwork.storage.scratch import materialize, scratch_scope
from shelfwork.streaming.job import StreamJob, deduplicate_events


class ReviewIngest(StreamJob):
    """Append each review event exactly once to either the accepted or the quarantine table."""

    def __init__(self, products: DataFrame, folder: str):
        super().__init__(folder)
        spark = products.sparkSession
        schema = SCHEMAS["review_feed"]
        self._known = products.selectExpr("asin", "true AS is_known")
        self.accepted = AppendTable(spark, f"{folder}/accepted", schema)
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{schema}, reason string"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        rejection_reason = when(too_long("customer_id"), "too_long").when(
            expr("asin IS NOT NULL AND is_known IS NULL"), "unknown_product"
        )
        with scratch_scope():
            classified_events = materialize(
                deduplicate_events(batch_df, batch_id, self.accepted, self.quarantine)
                .join(self._known, "asin", "left")
                .select(*batch_df.columns, rejection_reason.alias("reason"))
            )
            self.accepted.append(
                batch_id, classified_events.filter("reason IS NULL").drop("reason")
            )
            self.quarantine.append(
                batch_id, classified_events.filter("reason IS NOT NULL")
            )

    def result(self) -> DataFrame:
        """Return every event with its outcome and whether it took over an hour to arrive."""
        events = self.accepted.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return events.selectExpr(
            "event_id",
            "review_id",
            "asin",
            "coalesce(reason, 'accepted') AS outcome",
            "received_at > seen_at + INTERVAL 1 HOUR AS is_late",
        )


class DailyRatings(StreamJob):
    """Track daily review counts and mean ratings per product. Corrections retract prior values."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        schema = f"asin string, review_date date, {RATING_SUMS_SCHEMA}"
        self._reviews = get_review_table(spark, f"{folder}/reviews")
        self._days = KeyedTable(
            spark, f"{folder}/days", schema, ["asin", "review_date"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = upsert_latest_with_changelog(self._reviews, batch_id, batch_df)
        deltas = compute_rating_deltas(
            changes.dropna(subset=self._days.key), *self._days.key
        )
        merge_sums(self._days, batch_id, deltas, count="n_reviews")

    def result(self) -> DataFrame:
        avg_rating = mean_from_partials("rating").alias("avg_rating")
        return self._days.read().select(*self._days.key, "n_reviews", avg_rating)


class MostActiveCustomers(StreamJob):
    """Track the top ``k`` customers by review count per product group, using current review state."""

    def __init__(self, products: DataFrame, folder: str, k: int = 10):
        super().__init__(folder)
        spark = products.sparkSession
        key = ["product_group", "customer_id"]
        key_schema = "product_group string, customer_id string"
        review_schema = (
            f"review_id bigint, {key_schema}, is_known boolean, {EVENT_COLUMNS}"
        )
        count_schema = f"{key_schema}, review_count bigint"
        self._k = k
        self._groups = products.selectExpr("asin", "product_group", "true AS is_known")
        self._reviews = KeyedTable(
            spark, f"{folder}/reviews", review_schema, ["review_id"]
        )
        self._counts = KeyedTable(spark, f"{folder}/counts", count_schema, key)
        self._top = KeyedTable(spark, f"{folder}/top", f"{count_schema}, rank int", key)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Store the product group with each review so that a retraction applies to the group it was
        # counted in, even if the product has since changed groups.
        enriched = batch_df.join(self._groups, "asin", "left")
        changes = upsert_latest_with_changelog(
            self._reviews, batch_id, enriched
        ).filter("is_known")
        deltas = changes.groupBy(self._counts.key).agg(
            F.sum("sign").alias("review_count")
        )
        with scratch_scope():
            deltas = materialize(deltas)
            merge_sums(self._counts, batch_id, deltas, count="review_count")
            candidates = self._contenders(deltas, batch_id)
            self._top.replace(batch_id, most_active_customers(candidates, self._k))

    def _contenders(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        """Return the counts to rank: the previous top k and the customers changed in this batch.

        If a top-k customer's count decreased, include every customer in that product group.
        """
        key = self._counts.key
        previous_top_k = self._top.read(before=batch_id).select(key)
        candidates = self._counts.read(
            batch_id + 1, matching=previous_top_k.union(deltas.select(key))
        )
        top_k_decreases = null_safe_semi_join(
            deltas.filter("review_count < 0"), previous_top_k, key
        )
        if top_k_decreases.isEmpty():
            return candidates
        groups_to_rescan = materialize(top_k_decreases.select("product_group"))
        other_candidates = null_safe_anti_join(
            candidates, groups_to_rescan, groups_to_rescan.columns
        )
        return other_candidates.union(
            self._counts.read(batch_id + 1, matching=groups_to_rescan)
        )

    def result(self) -> DataFrame:
        return self._top.read().select(
            "product_group", "rank", "customer_id", "review_count"
        )
