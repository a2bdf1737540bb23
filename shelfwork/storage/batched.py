"""Parquet tables that are updated in numbered batches.

Each batch is published atomically to its own folder, and batches that already exist are skipped.
A job that reads the tables as they were ``before`` its batch is therefore idempotent and can be
interrupted and rerun at any point. Each table supports a single writer.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfwork.operators.joins import null_safe_semi_join, null_safe_anti_join
from shelfwork.operators.ranking import last_per_key
from shelfwork.session import get_shuffle_partitions
from shelfwork.storage.folders import Folder, NumberedFolders

# The batch id of a table's initial rows. Streaming batch ids start at 0.
SEED_BATCH = -1


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._folders = NumberedFolders(spark, path, "batch")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the published batch ids in ascending order."""
        return [
            batch_id
            for batch_id in self._folders.numbers()
            if before is None or batch_id < before
        ]

    def append(self, batch_id: int, rows: DataFrame, n_rows: int | None = None) -> None:
        """Publish a batch. Passing ``n_rows`` avoids an extra count job for bucketed tables."""
        published_ids = self.batches()
        if batch_id in published_ids:
            return
        if published_ids and batch_id < published_ids[-1]:
            raise ValueError(
                f"batch {batch_id} cannot follow batch {published_ids[-1]}"
            )
        with self._folders.publishing(batch_id) as staging_path:
            self._write(rows.select(self.schema.names), staging_path, n_rows)

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_batch(*self.batches(before))

    def read_batch(self, *batch_ids: int) -> DataFrame:
        if not batch_ids:
            return self.spark.sql("SELECT 0 LIMIT 0").to(self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folders.path, batch_ids)
        )

    def _write(self, rows: DataFrame, path: str, n_rows: int | None) -> None:
        rows.write.parquet(path)


class BucketedTable(AppendTable):
    """A table whose batches are hash-bucketed so that key lookups scan only a few files.

    A batch of n rows has about sqrt(n) / 32 buckets, which balances bucket count against bucket
    size. The bucket count is recorded in the name of the batch's subfolder.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, bucket_by: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self._bucket_by = list(bucket_by)

    def read_buckets(
        self, batch_id: int | None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a batch, pruning to the buckets of ``keys`` if it has all the bucketing columns."""
        if batch_id is None:
            return self.read_batch()
        (name,) = Folder(self.spark, self._folders.path(batch_id)).names()
        folder = Folder(self.spark, f"{self._folders.path(batch_id)}/{name}")
        paths, n_buckets = [folder.path], int(name.removeprefix("buckets_"))
        if (
            n_buckets > 1
            and keys is not None
            and set(self._bucket_by) <= set(keys.columns)
        ):
            matching_buckets = keys.select(self._bucket(n_buckets)).distinct().collect()
            paths = [f"{folder.path}/bucket={row.bucket}" for row in matching_buckets]
            paths = [path for path in paths if Folder(self.spark, path).exists()]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, rows: DataFrame, path: str, n_rows: int | None) -> None:
        n_buckets = max(isqrt(rows.count() if n_rows is None else n_rows) // 32, 1)
        if n_buckets == 1:
            rows.write.parquet(f"{path}/buckets_1")
            return
        n_partitions = max(n_buckets, get_shuffle_partitions(self.spark))
        rebalanced_df = rows.select("*", self._bucket(n_buckets)).hint(
            "rebalance", n_partitions, "bucket"
        )
        sorted_df = rebalanced_df.sortWithinPartitions("bucket", *self._bucket_by)
        sorted_df.write.parquet(f"{path}/buckets_{n_buckets}", partitionBy="bucket")

    def _bucket(self, n_buckets: int) -> Column:
        typed_cols = (
            col(name).cast(self.schema[name].dataType) for name in self._bucket_by
        )
        return pmod(xxhash64(*typed_cols), lit(n_buckets)).alias("bucket")


class KeyedTable:
    """A merge-on-read table with one row per key, using null-safe key equality.

    Each batch writes only its changed rows, which readers merge with the latest full snapshot.
    A new snapshot is written every ``snapshot_every`` batches to keep reads cheap. Folders
    older than the latest two snapshots are never read again and can be expired.

    Snapshots are bucketed by the key, or by the subset of key columns given in ``bucket_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 32,
        bucket_by: Sequence[str] | None = None,
    ):
        self._snapshots = BucketedTable(
            spark, f"{path}/snapshots", schema, bucket_by or key
        )
        self._changes = AppendTable(
            spark, f"{path}/changes", f"{schema}, removed boolean, batch bigint"
        )
        self._snapshot_every = snapshot_every
        self.key = list(key)
        self.columns = self._snapshots.schema.names

    def has_begun(self) -> bool:
        """Return whether the table has been seeded or has a committed batch."""
        return self._layers() != ([], [])

    def seed(self, rows: DataFrame, n_rows: int | None = None) -> None:
        """Write the initial rows if the table is uninitialized. Missing columns are set to null."""
        if not self.has_begun():
            empty_df = self._snapshots.read_batch()
            self.replace(
                SEED_BATCH, empty_df.unionByName(rows, allowMissingColumns=True), n_rows
            )

    def next_batch(self) -> int:
        """Return the next batch id."""
        snapshot_ids, delta_ids = self._layers()
        return max(snapshot_ids + delta_ids, default=SEED_BATCH) + 1

    def replace(
        self, batch_id: int, rows: DataFrame, n_rows: int | None = None
    ) -> None:
        """Replace the table's contents by writing ``rows`` as a new snapshot."""
        self._snapshots.append(batch_id, rows, n_rows)

    def commit(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert one row per key, deleting keys whose row has ``removed`` set to true."""
        removed_sql = "removed" if "removed" in changes.columns else "false AS removed"
        changes = changes.selectExpr(
            *self.columns, removed_sql, f"bigint({batch_id}) AS batch"
        )
        self._changes.append(batch_id, changes)
        _, delta_ids = self._layers(before=batch_id + 1)
        if len(delta_ids) >= self._snapshot_every:
            self.replace(batch_id, self.read(before=batch_id + 1))

    def changed_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by a committed batch."""
        return (
            self._changes.read_batch(batch_id)
            .filter("NOT removed")
            .select(self.columns)
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state before the given batch.

        ``matching`` holds some or all key columns and restricts the result to those values. It
        is applied at scan time, so a small batch reads only its own buckets without shuffling them.
        """

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if matching is None
                else null_safe_semi_join(rows, matching, matching.columns)
            )

        snapshot_ids, delta_ids = self._layers(before)
        rows = filter_by_keys(
            self._snapshots.read_buckets(max(snapshot_ids, default=None), matching)
        )
        if not delta_ids:
            return rows
        changes = self._changes.read_batch(*delta_ids)
        latest_changes = filter_by_keys(changes)
        if len(delta_ids) > 1:
            latest_changes = last_per_key(latest_changes, self.key, ["batch"])
        unchanged_df = null_safe_anti_join(rows, changes, self.key)
        return unchanged_df.union(
            latest_changes.filter("NOT removed").select(self.columns)
        )

    def _layers(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the batch ids of the latest snapshot, if any, and of the deltas after it."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        base_id = max(snapshot_ids, default=SEED_BATCH)
        return snapshot_ids, [
            batch_id for batch_id in self._changes.batches(before) if batch_id > base_id
        ]
