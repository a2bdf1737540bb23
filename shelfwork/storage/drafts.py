"""Write a load's tables to a staging folder, collecting metrics during the write."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from shelfwork.concurrency import map_concurrently, run_concurrently
from shelfwork.model import CHILD_TABLES, PARENT_TABLES, REVIEWS, TABLES, Catalog
from shelfwork.quality.constraints import build_value_checks
from shelfwork.session import get_shuffle_partitions
from shelfwork.storage.folders import Folder
from shelfwork.storage.layout import (
    BUCKETED_TABLES,
    WHOLE_TABLE_SHARD,
    Manifest,
    ShardPart,
    StoredTable,
    build_shard_column,
)
from shelfwork.storage.snapshots import Snapshot


class PendingLoad:
    """An uncommitted load on top of ``base_snapshot``, written to ``staging_path``.

    ``tables`` describes the data carried over from the previous version and the layout of new rows.
    """

    def __init__(
        self,
        base_snapshot: Snapshot,
        tables: Mapping[str, StoredTable],
        staging_path: str,
    ):
        self._basis = base_snapshot
        self._spark = base_snapshot.spark
        self._scope = base_snapshot.manifest.scope
        self._tables = dict(tables)
        self._folder = staging_path
        self._figures: dict[str, dict] = {}

    def write(self, dfs: Mapping[str, DataFrame]) -> None:
        """Append rows to the catalog tables (parents before children) and auxiliary datasets."""

        def write_one(name: str) -> None:
            self._write(name, dfs[name])

        def write_tables() -> None:
            for table_group in (PARENT_TABLES, CHILD_TABLES):
                map_concurrently(
                    self._spark,
                    write_one,
                    (t.name for t in table_group if t.name in dfs),
                )

        dataset_writers = (
            partial(write_one, name) for name in dfs if name not in TABLES
        )
        run_concurrently(self._spark, write_tables, *dataset_writers)

    def flaws(self) -> dict[str, int]:
        """Return nonzero ``build_value_checks`` violation counts, keyed by ``<table>.<check>``."""
        return {
            f"{name}.{check}": self._figures[name][check]
            for name, table in TABLES.items()
            for check in build_value_checks(table)
            if self._figures.get(name, {}).get(check)
        }

    def catalog(self) -> Catalog:
        """Read the six catalog tables back from the staging folder."""

        def read(name: str) -> DataFrame:
            reader = self._spark.read.schema(self._tables[name].schema)
            return reader.parquet(f"{self._folder}/{name}", recursiveFileLookup=True)

        return Catalog(**{name: read(name) for name in TABLES})

    def manifest(self) -> Manifest:
        previous_max_id = self._basis.manifest.last_review_id
        written_max_id = self._figures.get(REVIEWS.name, {}).get("last_review_id")
        last_review_id = (
            previous_max_id
            if written_max_id is None
            else max(previous_max_id, written_max_id)
        )
        return Manifest(self._basis.load + 1, self._scope, self._tables, last_review_id)

    def _write(self, name: str, df: DataFrame) -> None:
        stored_table = self._tables[name]
        path = f"{self._folder}/{name}"
        is_sharded = bool(self._scope or stored_table.buckets)
        sort_cols, metrics = [], ["count(*) AS n_rows"]
        if table := TABLES.get(name):
            cast_exprs = (
                f"{field.sql_type}({field.name}) AS {field.name}"
                for field in table.fields
            )
            df = df.selectExpr(*self._scope, *cast_exprs)
            # Sorting lets single-product lookups skip nearly all Parquet pages.
            sort_cols = ["asin" if "asin" in table.columns else table.key[0]]
            metrics += [
                f"count_if({sql}) AS {check}"
                for check, sql in build_value_checks(table).items()
            ]
            metrics += ["max(review_id) AS last_review_id"] * (table == REVIEWS)
        if is_sharded:
            # Rebalance to coalesce each small shard into one file and split large ones across tasks.
            n_partitions = max(
                get_shuffle_partitions(self._spark), stored_table.buckets
            )
            df = df.select("*", build_shard_column(self._scope, stored_table.buckets))
            df = df.hint("rebalance", n_partitions, "shard")
            sort_cols = ["shard", *sort_cols]

        observation = Observation()
        df = df.observe(observation, *map(expr, metrics))
        if stored_table.buckets and name in BUCKETED_TABLES:
            self._write_buckets(df, stored_table.buckets, path)
        elif is_sharded:
            df.sortWithinPartitions(sort_cols).write.parquet(path, partitionBy="shard")
        else:
            df = df.sortWithinPartitions(sort_cols) if sort_cols else df
            df.write.parquet(f"{path}/shard={WHOLE_TABLE_SHARD}")

        self._figures[name] = observation.get
        parts = self._parts(path) if self._figures[name]["n_rows"] else ()
        self._tables[name] = replace(
            stored_table, parts=stored_table.parts + parts, stamp=uuid.uuid4().hex
        )

    def _write_buckets(self, df: DataFrame, n_buckets: int, path: str) -> None:
        """Write bucketed files through a temporary external table.

        Spark only supports bucketed writes to tables. Dropping an external table keeps its files.
        """
        table_name = f"{self._basis.files_database()}.draft_{uuid.uuid4().hex}"
        writer = (
            df.write.partitionBy("shard").bucketBy(n_buckets, "asin").sortBy("asin")
        )
        writer.saveAsTable(table_name, format="parquet", path=path)
        self._spark.sql(f"DROP TABLE {table_name}")

    def _parts(self, path: str) -> tuple[ShardPart, ...]:
        sizes = Folder(self._spark, path).sizes("shard=")
        return tuple(
            ShardPart(self._basis.load + 1, shard, size)
            for shard, size in sizes.items()
        )
