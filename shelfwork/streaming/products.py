"""Streaming jobs that maintain product tables from a change feed or a folder of dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from shelfwork.dump.framing import RECORD_KEY
from shelfwork.dump.records import dump_records, record_faults, well_formed
from shelfwork.model import PRODUCT_ATTRIBUTES, PRODUCTS
from shelfwork.sources.dump_files import decode_dump_text
from shelfwork.sources.tables import SCHEMAS
from shelfwork.storage.batched import AppendTable, KeyedTable
from shelfwork.storage.merging import EVENT_COLUMNS, upsert_latest
from shelfwork.storage.scratch import materialize, scratch_scope
from shelfwork.streaming.job import StreamJob, deduplicate_events


class ProductUpserts(StreamJob):
    """Maintain a copy of ``products`` by upserting the latest feed event for each ASIN."""

    def __init__(self, products: DataFrame, folder: str):
        super().__init__(folder)
        spark = products.sparkSession
        schema = f"{PRODUCTS.schema}, {EVENT_COLUMNS}"
        self.products = KeyedTable(spark, f"{folder}/products", schema, PRODUCTS.key)
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", SCHEMAS["product_feed"]
        )
        self.products.seed(products)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        null_key_events = deduplicate_events(
            batch_df.filter("asin IS NULL"), batch_id, self.quarantine
        )
        self.quarantine.append(batch_id, null_key_events)
        upsert_latest(self.products, batch_id, batch_df.filter("asin IS NOT NULL"))

    def result(self) -> DataFrame:
        current = self.products.read()
        return current.selectExpr(
            "asin", "id", *PRODUCT_ATTRIBUTES, "seen_at AS updated_at"
        )


class NewestDumpRecords(StreamJob):
    """Track each product's latest well-formed record, in dump order, from ``stream_dump_files``.

    Dumps may arrive in any order, but each must be placed in the folder atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        record_key_schema = "file_name string, record_no bigint"
        schema = f"{record_key_schema}, {PRODUCTS.schema}, n_reviews bigint, times_seen bigint"
        self.products = KeyedTable(spark, f"{folder}/products", schema, PRODUCTS.key)
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            f"{record_key_schema}, error string, asin string",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            records = materialize(dump_records(decode_dump_text(batch_df)))
            self.quarantine.append(batch_id, record_faults(records))
            self._merge(well_formed(records), batch_id)

    def _merge(self, records: DataFrame, batch_id: int) -> None:
        updates = records.selectExpr(
            "*",
            "bigint(coalesce(downloaded, 0)) AS n_reviews",
            "bigint(1) AS times_seen",
        )
        state = struct(*RECORD_KEY, "id", *PRODUCT_ATTRIBUTES, "n_reviews")
        merged = (
            self.products.read(before=batch_id, matching=records.select("asin"))
            .union(updates.select(self.products.columns))
            .groupBy("asin")
            .agg(F.max(state).alias("last"), F.sum("times_seen").alias("times_seen"))
        )
        self.products.commit(batch_id, merged.select("asin", "last.*", "times_seen"))

    def result(self) -> DataFrame:
        metadata_columns = ("file_name", "n_reviews", "times_seen")
        return self.products.read().select(
            "asin", "id", *PRODUCT_ATTRIBUTES, *metadata_columns
        )
