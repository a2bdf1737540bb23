"""Base class and shared helpers for streaming jobs.

Events may be duplicated, out of order or days late, and the jobs must still count each one
exactly once. A watermark would drop late events, and a state store without a watermark would
hold the full history on the executors. State is therefore stored in batched Parquet tables
alongside the results, and each micro-batch reads and writes only the keys it affects.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelfwork.operators.joins import union_all
from shelfwork.operators.totals import min_time_literal
from shelfwork.storage.batched import AppendTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and results under one folder.

    The job may be stopped or fail at any point. Restarting it on the same folder neither loses
    nor duplicates input.
    """

    def __init__(self, folder: str):
        self._checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str = "1 minute"
    ) -> StreamingQuery:
        """Start processing the stream in the background with a processing-time trigger."""
        return self._start(stream, processingTime=trigger_interval)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(stream, availableNow=True).awaitTermination()

    def _start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process).trigger(**trigger)
        return writer.start(checkpointLocation=self._checkpoint)


def deduplicate_events(
    events: DataFrame, batch_id: int, *logs: AppendTable
) -> DataFrame:
    """Return the batch's distinct events, excluding those written to ``logs`` by earlier batches.

    Duplicates of an event share the same ``received_at``, so older log data can be skipped.
    """
    logged = union_all(
        log.read(before=batch_id).select("event_id", "received_at") for log in logs
    )
    recent = logged.filter(
        col("received_at") >= min_time_literal(events, "received_at")
    )
    return events.distinct().join(recent, "event_id", "left_anti")
