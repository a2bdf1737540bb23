"""Exact deduplication as a stateful streaming query, using only DataFrame functions.

The state is a streaming aggregate without a watermark, so it never expires, and RocksDB stores it
on disk. It holds no text. For each digest it stores the document count, plus the id and *locator*
(file and row) of the first document seen (``witness``) and of the one to retain (``keeper``). To
detect hash collisions, a document that matches a known digest is compared byte for byte with the
first document's text, which is fetched by its locator.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    translate,
    when,
)

from shelfwork.llm.screening import bitmap_prefilter
from shelfwork.llm.settings import temporary_settings
from shelfwork.operators.ranking import last_per_key
from shelfwork.storage.folders import NumberedFolders
from shelfwork.storage.scratch import materialize, create_scratch_folder, scratch_scope

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Close each store after its task, so memory scales with cores rather than partitions.
    f"{_STATE_STORE}.unloadOnCommit": "true",
    # Otherwise every state partition preallocates megabytes of disk, regardless of its size.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_SCHEMA = "struct<file: string, row: bigint>"
_ENTRY_SCHEMA = f"struct<doc_id: bigint, locator: {_LOCATOR_SCHEMA}>"
_LOG_SCHEMAS = {
    "updates": f"digest string, arrival {_ENTRY_SCHEMA}, witness {_ENTRY_SCHEMA}, keeper {_ENTRY_SCHEMA}, size bigint",
    "collisions": f"digest string, arrival {_ENTRY_SCHEMA}, variant string",
}


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only. Null becomes an empty string."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return coalesce(when(is_ascii, lower(text)).otherwise(translated), lit(""))


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class StreamingDeduplicator:
    """Groups documents from incoming Parquet files by their normalized text.

    State and logs are stored under ``folder``. Processing is exactly-once: after a failure at any
    point, rerunning on the same folder neither loses nor double-counts a document. Input files
    must stay in place once they are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        normalize: Callable[[Column], Column] = fold_case,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        self._batches = NumberedFolders(spark, f"{folder}/log", "batch")
        self._normalize = normalize
        self._digest = digest

    def catch_up(self, path: str, files_per_batch: int | None = None) -> None:
        """Ingest all new data at ``path``, a Parquet file or directory, then stop."""
        reader = self._spark.readStream.schema(_DOCUMENT_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source accepts a single file only as a glob pattern.
        parent, slash, name = _escape_glob(path.rstrip("/")).rpartition("/")
        updates = self._updates(reader.parquet(f"{parent}{slash}{{{name}}}"))
        writer = updates.writeStream.outputMode("update").foreachBatch(self._log_batch)
        with temporary_settings(self._spark, _ROCKSDB_STATE_CONF):
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=self._checkpoint
            )
        query.awaitTermination()

    def decisions(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept, digest and locator for each ingested document.

        Each duplicate group retains the row with the largest id, with null ids sorting lowest.
        Exactly one row per group is ``kept``, even if its id is duplicated. Null and empty texts
        are treated as equal.
        """
        updates = self._read_log("updates")
        collisions = self._read_log("collisions")
        arrivals = updates.filter("arrival IS NOT NULL").select("digest", "arrival")
        members = arrivals.join(collisions, ["digest", "arrival"], "left").withColumn(
            "group", struct("digest", "variant")
        )

        latest_states = last_per_key(
            updates.filter("size IS NOT NULL"), ["digest"], ["size"]
        )
        colliding_digests = collisions.select("digest").distinct()
        collision_free = latest_states.join(
            colliding_digests, "digest", "left_anti"
        ).selectExpr(
            "struct(digest, string(NULL) AS variant) AS group", "keeper", "size"
        )
        reaggregated = (
            members.join(colliding_digests, "digest", "left_semi")
            .groupBy("group")
            .agg(*_figures())
        )
        groups = materialize(collision_free.unionByName(reaggregated))
        return members.join(groups, "group").selectExpr(
            "arrival.doc_id",
            "keeper.doc_id AS keep_id",
            "size AS group_size",
            "arrival.locator = keeper.locator AS kept",
            "digest",
            "arrival.locator",
        )

    def _updates(self, documents: DataFrame) -> DataFrame:
        """Return a stream of incoming documents and the updated state of each of their digests."""
        arrivals = documents.select(
            self._digest(self._normalize(col("text"))).alias("digest"),
            struct("doc_id", _locator()).alias("arrival"),
        )
        first_seen = F.min(struct("batch_time", "arrival"))["arrival"].alias("witness")
        states = (
            arrivals.withColumn("batch_time", current_timestamp())
            .groupBy("digest")
            .agg(first_seen, *_figures())
        )
        return arrivals.unionByName(states, allowMissingColumns=True)

    def _log_batch(self, updates: DataFrame, batch_id: int) -> None:
        if batch_id in self._batches.numbers():
            # A replayed batch is already logged, but must still run to commit its state.
            updates.write.format("noop").mode("append").save()
            return
        with self._batches.publishing(batch_id) as staging_dir, scratch_scope():
            updates.write.parquet(f"{staging_dir}/updates")
            logged = self._spark.read.schema(_LOG_SCHEMAS["updates"]).parquet(
                f"{staging_dir}/updates"
            )
            self._collisions(logged).write.parquet(f"{staging_dir}/collisions")

    def _collisions(self, updates: DataFrame) -> DataFrame:
        """Find documents whose normalized text (``variant``) differs from their digest's first."""
        first_seen = updates.filter("witness IS NOT NULL").select("digest", "witness")
        arrivals = updates.filter("arrival IS NOT NULL").select("digest", "arrival")
        matches = materialize(
            arrivals.join(first_seen, "digest").filter("arrival != witness")
        )
        locators = matches.selectExpr(
            "stack(2, arrival.locator, witness.locator) AS locator"
        )
        texts = self._fetch(locators)
        arrival_texts = texts.selectExpr("locator AS own", "text AS variant")
        first_seen_texts = texts.selectExpr("locator AS first", "text AS first_text")
        return (
            matches.join(arrival_texts, expr("arrival.locator = own"))
            .join(first_seen_texts, expr("witness.locator = first"))
            .filter("variant != first_text")
            .select("digest", "arrival", "variant")
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch the normalized text for each locator, reading only the referenced files."""
        files = locators.select("locator.file").distinct().collect()
        paths = [_escape_glob(unquote(row.file)) for row in files]
        docs = (
            self._spark.read.schema(_DOCUMENT_SCHEMA)
            .parquet(*paths)
            .select(_locator(), "text")
        )
        candidates = (
            bitmap_prefilter(docs, locators, "locator")
            .filter("may_be_listed")
            .select(docs.columns)
        )
        matches = candidates.join(locators.distinct(), "locator", "left_semi")
        return materialize(matches.withColumn("text", self._normalize(col("text"))))

    def _read_log(self, name: str) -> DataFrame:
        folders = [self._batches.path(batch_id) for batch_id in self._batches.numbers()]
        paths = [_escape_glob(f"{folder}/{name}") for folder in folders]
        return self._spark.read.schema(_LOG_SCHEMAS[name]).parquet(*paths)


def find_exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet table through a new deduplicator, and return its ``decisions``.

    Texts are compared in full regardless of length. Other columns are ignored. Empty input
    returns no rows.
    """
    deduplicator = StreamingDeduplicator(spark, create_scratch_folder(spark, "dedup"))
    deduplicator.catch_up(path)
    return deduplicator.decisions()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` with ``find_exact_duplicates``, preserving all columns and values.

    The rows are first staged in scratch storage, since a locator must point into a file. The
    staged copy is deleted when the caller's scratch scope exits.
    """
    spark = docs.sparkSession
    staging_dir = f"{create_scratch_folder(spark, 'inbox', scoped=True)}/documents"
    other_fields = struct("*").dropFields("text").alias("rest")
    staged = docs.select(col("doc_id").cast("bigint"), "text", other_fields)
    staged.write.parquet(staging_dir, compression="zstd")
    duplicates = materialize(
        find_exact_duplicates(spark, staging_dir).filter("NOT kept").select("locator")
    )
    with_locators = (
        spark.read.schema(staged.schema)
        .parquet(staging_dir)
        .select(_locator(), "text", "rest")
    )
    columns = [
        col(name) if name == "text" else col("rest")[name].alias(name)
        for name in docs.columns
    ]
    flagged = bitmap_prefilter(with_locators, duplicates, "locator")
    false_positives = flagged.filter("may_be_listed").join(
        duplicates, "locator", "left_anti"
    )
    return (
        flagged.filter("NOT may_be_listed")
        .unionByName(false_positives)
        .select(*columns)
    )


def _figures() -> list[Column]:
    return [F.max("arrival").alias("keeper"), count("*").alias("size")]


def _locator() -> Column:
    return expr(
        "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
