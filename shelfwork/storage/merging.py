"""Idempotent strategies for merging a batch into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfwork.operators.joins import null_safe_anti_join
from shelfwork.operators.ranking import last_per_key
from shelfwork.storage.batched import KeyedTable

# Ordering columns for events with the same key; greater values are newer.
EVENT_ORDER = ("seen_at", "event_id")
EVENT_COLUMNS = "seen_at timestamp_ntz, event_id bigint"


def upsert_latest(table: KeyedTable, batch_id: int, events: DataFrame) -> None:
    """Upsert the latest event per key, unless the table already has that event or a newer one.

    Any event overwrites a row with no ``event_id``, so files containing only such rows are skipped.
    """
    existing_df = (
        table.read(before=batch_id, matching=events.select(table.key))
        .filter("event_id IS NOT NULL")
        .selectExpr(*table.key, *EVENT_ORDER, "true AS is_stored")
    )
    candidates = events.select(table.columns).unionByName(
        existing_df, allowMissingColumns=True
    )
    latest_df = last_per_key(candidates, table.key, [*EVENT_ORDER, "is_stored"])
    table.commit(batch_id, latest_df.filter("is_stored IS NULL"))


def build_changelog(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Build an additive changelog with ``sign`` set to -1 for old rows and +1 for new rows."""
    return old_rows.withColumn("sign", lit(-1)).unionByName(
        new_rows.withColumn("sign", lit(1))
    )


def upsert_latest_with_changelog(
    table: KeyedTable, batch_id: int, events: DataFrame
) -> DataFrame:
    """Run ``upsert_latest`` and return its changes in ``build_changelog`` format."""
    upsert_latest(table, batch_id, events)
    new_rows = table.changed_in(batch_id)
    return build_changelog(
        table.read(before=batch_id, matching=new_rows.select(table.key)), new_rows
    )


def merge_sums(
    table: KeyedTable, batch_id: int, increments: DataFrame, count: str
) -> None:
    """Add ``increments`` to the stored totals and delete keys whose ``count`` column reaches zero."""
    sum_exprs = [
        F.sum(column).alias(column)
        for column in table.columns
        if column not in table.key
    ]
    existing_df = table.read(before=batch_id, matching=increments.select(table.key))
    totals = (
        existing_df.unionByName(increments.select(table.columns))
        .groupBy(table.key)
        .agg(*sum_exprs)
    )
    table.commit(batch_id, totals.withColumn("removed", col(count) == 0))


def replace_rows(
    table: KeyedTable, batch_id: int, old_rows: DataFrame, new_rows: DataFrame
) -> None:
    """Upsert ``new_rows`` and delete the keys that appear only in ``old_rows``."""
    deleted_rows = null_safe_anti_join(
        old_rows.select(table.columns), new_rows, table.key
    )
    table.commit(
        batch_id,
        deleted_rows.withColumn("removed", lit(True)).unionByName(
            new_rows.select(*table.columns, lit(False).alias("removed"))
        ),
    )
