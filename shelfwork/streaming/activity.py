"""Event-time streaming jobs on the review feed: sliding windows and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    when,
    window,
)

from shelfwork.functions.measures import mean_from_partials, mean_partials
from shelfwork.operators.ranking import top_k_per_group
from shelfwork.operators.totals import min_time_literal
from shelfwork.reports.customers import filter_identified_reviews
from shelfwork.storage.batched import AppendTable, KeyedTable
from shelfwork.storage.merging import replace_rows, merge_sums
from shelfwork.storage.scratch import materialize, scratch_scope
from shelfwork.streaming.job import StreamJob, deduplicate_events

_EVENT_SCHEMA = (
    "event_id bigint, seen_at timestamp_ntz, received_at timestamp_ntz, asin string"
)


class TrendingProducts(StreamJob):
    """Track the top ``k`` products by review event count in 24-hour windows sliding every 6 hours.

    Events received more than 24 hours after ``seen_at`` are dropped as late. Lateness comes from
    the event's own timestamps, so it does not depend on micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 10):
        super().__init__(folder)
        self._k = k
        self._events = AppendTable(
            spark, f"{folder}/events", f"{_EVENT_SCHEMA}, rating int"
        )
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "window_start timestamp_ntz, asin string,"
            " n_events bigint, rating_sum bigint, rating_count bigint",
            ["window_start", "asin"],
        )
        self._rankings = KeyedTable(
            spark,
            f"{folder}/rankings",
            "window_start timestamp_ntz, rank int, asin string, n_events bigint, avg_rating double",
            ["window_start", "rank"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time = batch_df.filter(
            "asin IS NOT NULL AND received_at <= seen_at + INTERVAL 24 HOURS"
        )
        self._events.append(
            batch_id, deduplicate_events(on_time, batch_id, self._events)
        )
        deltas = (
            self._events.read_batch(batch_id)
            .groupBy(
                window("seen_at", "24 hours", "6 hours").start.alias("window_start"),
                "asin",
            )
            .agg(count("*").alias("n_events"), *mean_partials("rating"))
        )
        merge_sums(self._counts, batch_id, deltas, count="n_events")

        # Counts only increase, so only a window's previous top k and updated products need ranking.
        updated = self._counts.changed_in(batch_id).withColumn(
            "avg_rating", mean_from_partials("rating")
        )
        windows = updated.select("window_start").distinct()
        previous_top_k = self._rankings.read(before=batch_id, matching=windows)
        candidates = previous_top_k.join(
            updated, self._counts.key, "left_anti"
        ).unionByName(updated, allowMissingColumns=True)
        order = [desc("n_events"), "asin"]
        self._rankings.commit(
            batch_id, top_k_per_group(candidates, ["window_start"], order, self._k)
        )

    def result(self) -> DataFrame:
        return self._rankings.read()


class ReviewSessions(StreamJob):
    """Sessionize each customer's review events using an inactivity gap of ``gap_minutes``.

    A late event may extend a session or merge two, so each batch reopens a customer's sessions
    from their earliest event in that batch onward and rebuilds them from the event log.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(folder)
        self._gap_minutes = gap_minutes
        self._events = AppendTable(
            spark, f"{folder}/events", f"{_EVENT_SCHEMA}, customer_id string"
        )
        self._sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz,"
            " n_events bigint, n_products bigint",
            ["customer_id", "session_start"],
            bucket_by=["customer_id"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.append(
            batch_id,
            deduplicate_events(
                filter_identified_reviews(batch_df), batch_id, self._events
            ),
        )
        cutoff_expr = expr(
            f"min(seen_at) - INTERVAL {self._gap_minutes} MINUTES AS since"
        )
        with scratch_scope():
            cutoffs = materialize(
                self._events.read_batch(batch_id)
                .groupBy("customer_id")
                .agg(cutoff_expr)
            )
            reopened = materialize(
                self._sessions.read(
                    before=batch_id, matching=cutoffs.select("customer_id")
                )
                .join(cutoffs, "customer_id")
                .filter("session_end >= since")
            )
            start_times = cutoffs.union(reopened.select("customer_id", "session_start"))
            rebuilt = sessionize(
                self._logged_since(start_times, batch_id), self._gap_minutes
            )
            replace_rows(self._sessions, batch_id, reopened, rebuilt)

    def _logged_since(self, start_times: DataFrame, batch_id: int) -> DataFrame:
        """Read each customer's events from their earliest ``since`` onward, skipping older files."""
        cutoffs = materialize(
            start_times.groupBy("customer_id").agg(F.min("since").alias("since"))
        )
        return materialize(
            self._events.read(before=batch_id + 1)
            .filter(col("seen_at") >= min_time_literal(cutoffs, "since"))
            .join(cutoffs, "customer_id")
            .filter("seen_at >= since")
            .select("customer_id", "seen_at", "asin")
        )

    def result(self) -> DataFrame:
        return self._sessions.read()


def sessionize(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Group deduplicated events into sessions per customer.

    Events in the same ``gap_minutes``-long time slot always share a session, so the single task
    that handles a customer only has to sort their slots rather than all of their events.
    """
    slot_key = ["customer_id", "slot"]
    slotted_events = events.withColumn(
        "slot", window("seen_at", f"{gap_minutes} minutes").start
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    gap = expr(f"INTERVAL {gap_minutes} MINUTES")
    continues_session = col("first") <= lag("last").over(customer_window) + gap
    slot_sessions = (
        slotted_events.groupBy(slot_key)
        .agg(F.min("seen_at").alias("first"), F.max("seen_at").alias("last"))
        .withColumn("opens_at", when(continues_session, None).otherwise(col("first")))
        .select(
            *slot_key, F.max("opens_at").over(customer_window).alias("session_start")
        )
    )
    return (
        slotted_events.join(slot_sessions, slot_key)
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("seen_at").alias("session_end"),
            count("*").alias("n_events"),
            count_distinct("asin").alias("n_products"),
        )
    )
