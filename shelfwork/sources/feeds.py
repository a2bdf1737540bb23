"""Feeds of review and product events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor

from shelfwork.sources.tables import SCHEMAS


def stream_feed(
    spark: SparkSession, name: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``review_feed`` or ``product_feed`` from Parquet files arriving in ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def split_by_arrival_time(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a stored feed into ``n_batches`` batches covering equal arrival time intervals."""
    arrival_ts = expr(
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', received_at)"
    )
    min_ts, max_ts = (
        bound or 0 for bound in feed.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    )
    batch_index = floor((arrival_ts - min_ts) * n_batches / (max_ts - min_ts + 1))
    return [feed.filter(batch_index == i) for i in range(n_batches)]
