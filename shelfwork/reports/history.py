"""Point-in-time product history, built from the stored catalog and its feed.

Timelines are processed in hourly buckets to limit skew: a frequently updated or reviewed product
is spread across tasks by the hours in which it has events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, struct, to_date

from shelfwork.model import PRODUCT_ATTRIBUTES
from shelfwork.operators.ranking import last_per_key
from shelfwork.operators.running import aggregate_preceding
from shelfwork.storage.scratch import materialize


def build_product_versions(products: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per product version and its validity period.

    The stored row, if any, is the first version and has a null ``valid_from``. An event creates a
    new version only if it changes an attribute.
    """
    state = struct(*PRODUCT_ATTRIBUTES).alias("state")
    snapshot = products.select(
        "asin", lit(None).cast("timestamp_ntz").alias("seen_at"), state
    )
    feed_asins = product_feed.select("asin").distinct()
    states = materialize(
        snapshot.join(feed_asins, "asin", "left_semi").unionByName(
            _deduplicate_product_events(product_feed).select("asin", "seen_at", state)
        )
    )
    changes = materialize(
        _with_running_aggregate(states, "previous", F.max, struct("seen_at", "state"))
        .filter("NOT state <=> previous.state")
        .drop("previous")
    )
    numbered = _with_running_aggregate(changes, "earlier_versions", F.sum, lit(1))
    versions = _with_running_aggregate(
        numbered, "valid_to", F.min, col("seen_at"), descending=True
    )
    snapshot_only = snapshot.join(feed_asins, "asin", "left_anti")
    return versions.unionByName(snapshot_only, allowMissingColumns=True).selectExpr(
        "asin",
        "int(coalesce(earlier_versions, 0) + 1) AS version",
        "state.*",
        "seen_at AS valid_from",
        "valid_to",
    )


def rank_at_review_time(
    review_feed: DataFrame, product_feed: DataFrame, products: DataFrame
) -> DataFrame:
    """As-of join each review event to its product's sales rank at ``seen_at``.

    Both feeds are unioned into one timeline and the latest rank is forward-filled, so an event
    never matches more than one rank. Reviews before a product's first event fall back to the
    rank in the stored catalog.
    """
    rank_events = _deduplicate_product_events(product_feed).selectExpr(
        "asin", "seen_at", "struct(seen_at, sales_rank) AS rank"
    )
    review_events = review_feed.select("asin", "seen_at", "event_id").distinct()
    # Rank rows have a null event_id, so they sort before review events with the same timestamp.
    timeline = aggregate_preceding(
        rank_events.unionByName(review_events, allowMissingColumns=True),
        "latest",
        F.max,
        col("rank"),
        group=["asin"],
        order=["seen_at", "event_id"],
        chunk=_hour_bucket(),
    )
    catalog_ranks = products.selectExpr(
        "asin", "sales_rank AS stored_rank", "'catalog' AS source"
    )
    return (
        timeline.filter("event_id IS NOT NULL")
        .join(catalog_ranks, "asin", "left")
        .selectExpr(
            "event_id",
            "asin",
            "IF(latest IS NULL, stored_rank, latest.sales_rank) AS sales_rank",
            "latest.seen_at AS rank_seen_at",
            "IF(latest IS NULL, coalesce(source, 'none'), 'feed') AS rank_source",
        )
    )


def _deduplicate_product_events(product_feed: DataFrame) -> DataFrame:
    """Keep the event with the highest ``event_id`` per product and timestamp."""
    return last_per_key(
        product_feed.filter("asin IS NOT NULL"), ["asin", "seen_at"], ["event_id"]
    )


def _hour_bucket() -> list[Column]:
    return [to_date("seen_at"), hour("seen_at")]


def _with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    descending: bool = False,
) -> DataFrame:
    return aggregate_preceding(
        df,
        output_col,
        agg_func,
        value,
        group=["asin"],
        order=["seen_at"],
        chunk=_hour_bucket(),
        descending=descending,
    )
