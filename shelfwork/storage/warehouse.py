"""Versioned Parquet storage for a catalog's six tables, exposed through SQL views."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwork.concurrency import run_concurrently
from shelfwork.model import PRODUCTS, SIMILAR_PRODUCTS, TABLES, Catalog, Table
from shelfwork.operators.joins import union_all, null_safe_anti_join
from shelfwork.quality.constraints import IntegrityError
from shelfwork.storage.drafts import PendingLoad
from shelfwork.storage.folders import Folder, NumberedFolders
from shelfwork.storage.layout import (
    BUCKETED_TABLES,
    ASIN_SHARDED_TABLES,
    RAW_EDGES_TABLE,
    Manifest,
    StoredTable,
    compute_bucket_count,
)
from shelfwork.storage.snapshots import Snapshot, get_database_name

_MANIFEST_FILE = "manifest.json"


class Warehouse:
    """Versioned tables under one folder, registered as a database in the Spark catalog.

    Each load is published atomically by renaming a folder to ``load_<n>``. That folder contains
    the rows written by the load and the new version's manifest. The latest manifest defines the
    current version. Files are immutable, so all earlier versions stay readable.

    ``database`` defaults to a name derived from the folder, so two warehouses never collide.
    For a warehouse with multiple independent catalogs, ``scope`` lists the string columns that
    identify a catalog; they are prepended to every table and dataset. A single catalog is split
    into ``buckets``, by default based on its size. A load that would remove all of a catalog's
    products is rejected unless ``allow_empty`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        scope: tuple[str, ...] = (),
        allow_empty: bool = False,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, folder).absolute_path()
        self.database = database or get_database_name(self.folder)
        if not self.database.isidentifier():
            raise ValueError(f"not a valid database name: {self.database!r}")
        self.scope = tuple(scope)
        self._allow_empty = allow_empty
        self._buckets = buckets
        self._loads = NumberedFolders(spark, self.folder, "load")
        self._declared: set[str] = set()

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, database: str | None = None
    ) -> Warehouse:
        """Open and register an existing warehouse, possibly written by another application."""
        current = cls(spark, folder).served()
        if not current.version:
            raise FileNotFoundError(f"there is no load in {folder}")
        warehouse = cls(spark, folder, database, current.manifest.scope)
        warehouse.register()
        return warehouse

    def load(
        self,
        catalog: Catalog,
        check: Callable[[Catalog], None] | None = None,
        n_rows: int | None = None,
        **datasets: DataFrame,
    ) -> Snapshot:
        """Overwrite all six tables; see ``replace``.

        If ``check`` is given, null keys and invalid values are counted during the write and abort
        the load. ``check`` then receives the staged, unpublished rows and may also raise to abort.
        ``n_rows`` is the approximate total number of products and reviews, which avoids a count.
        """
        dfs = {name: catalog[table] for name, table in TABLES.items()}
        return self._replace(dfs | datasets, n_rows, check)

    def replace(
        self, tables: Mapping[Table, DataFrame], **datasets: DataFrame
    ) -> Snapshot:
        """Overwrite the given tables in one load and return the new snapshot.

        ``datasets`` are extra DataFrames stored by name with the load, such as its rejected rows.
        """
        return self._replace(
            {table.name: df for table, df in tables.items()} | datasets
        )

    def update(
        self,
        base: Snapshot,
        tables: Mapping[Table, DataFrame],
        outdated: DataFrame | None = None,
        **datasets: DataFrame,
    ) -> Snapshot:
        """Insert rows into the given tables in one load, replacing those that match ``outdated``.

        ``outdated`` identifies catalogs by scope values or, in a single catalog, products by ASIN.
        Only shards matching those keys are rewritten, and tables without an ASIN are append-only.
        The load fails if ``base``, the snapshot the rows were computed from, is no longer current.
        """
        dfs = {table.name: df for table, df in tables.items()} | datasets
        stored = base.manifest.tables
        if self.scope:
            # A catalog's extra datasets, such as rejected lines, are removed along with its rows.
            retained = dict(stored)
            affected = [name for name in stored if name in dfs or name not in TABLES]
        else:
            superseded = datasets.keys() - ASIN_SHARDED_TABLES
            retained = {name: stored[name] for name in stored if name not in superseded}
            affected = [
                name for name in stored if name in dfs and name in ASIN_SHARDED_TABLES
            ]
        if outdated is not None:
            stale = base.within(outdated)
            for name in affected:
                retained[name] = retained[name].without(
                    stale.manifest.table(name).shards()
                )
                if not self.scope:
                    unchanged_df = null_safe_anti_join(
                        stale.dataset(name), outdated, ["asin"]
                    )
                    dfs[name] = unchanged_df.union(
                        dfs[name].select(unchanged_df.columns)
                    )
        return self._publish(base, retained, dfs, is_update=True)

    def compact(self) -> Snapshot:
        """Compact each shard that spans multiple loads into one folder, leaving rows unchanged."""
        base = self.served()
        fragmented = base.scattered()
        retained = {}
        dfs = {}
        for name, stored in base.manifest.tables.items():
            shards = fragmented.manifest.table(name).shards()
            retained[name] = stored.without(shards)
            if shards:
                dfs[name] = fragmented.dataset(name)
        return self._publish(base, retained, dfs) if dfs else base

    def roll_back(self, version: int) -> Snapshot:
        """Restore an earlier version by republishing its manifest. No data is rewritten."""
        manifest = self.snapshot(version).manifest
        with self._loads.publishing() as staging_path:
            Folder(self.spark, staging_path).write_text(
                _MANIFEST_FILE, manifest.to_json()
            )
        return self.register()

    def register(self) -> Snapshot:
        """Create the tables and views if needed and atomically point them at the current version."""
        current = self.served()
        current.serve_as(self.database)
        return current

    def served(self) -> Snapshot:
        """Return the current snapshot, which stays readable and unchanged after later loads."""
        return self._snapshot_at(max(self._loads.numbers(), default=0))

    def snapshot(self, version: int) -> Snapshot:
        """Return a published version, identified by the number of the load that created it."""
        snapshot = (
            self._snapshot_at(version) if version in self._loads.numbers() else None
        )
        if snapshot is None or snapshot.version != version:
            raise ValueError(f"{self.folder} has no version {version}")
        if not all(Folder(self.spark, path).exists() for path in snapshot.folders()):
            raise FileNotFoundError(
                f"some files of version {version} in {self.folder} are gone"
            )
        return snapshot

    def history(self) -> list[int]:
        """Return the version that was current after each load or rollback, oldest first."""
        return [self._snapshot_at(load).version for load in self._loads.numbers()]

    def unused_folders(self, keep: int = 2) -> list[str]:
        """Return the folders not referenced by the ``keep`` most recently served versions.

        Versions share folders, so delete only these paths and never entire load folders.
        """
        if keep < 1:
            raise ValueError("the served version must be kept")
        snapshots = [
            self._snapshot_at(load) for load in reversed(self._loads.numbers())
        ]
        folders = list(
            {snapshot.version: snapshot.folders() for snapshot in snapshots}.values()
        )
        unused = set().union(*folders[keep:]).difference(*folders[:keep])
        return sorted(path for path in unused if Folder(self.spark, path).exists())

    def table(self, name: str) -> DataFrame:
        return self.served().table(name)

    def dataset(self, name: str) -> DataFrame:
        return self.served().dataset(name)

    def catalog(self, *scope_values: str) -> Catalog:
        return self.served().catalog(*scope_values)

    def row_counts(self) -> DataFrame:
        return self.served().row_counts()

    def _snapshot_at(self, load: int) -> Snapshot:
        manifest = Manifest(scope=self.scope)
        if load:
            text = Folder(self.spark, self._loads.path(load)).read_text(_MANIFEST_FILE)
            manifest = Manifest.from_json(text)
        return Snapshot(self.spark, self.folder, load, manifest, self._declared)

    def _replace(
        self,
        dfs: Mapping[str, DataFrame],
        n_rows: int | None = None,
        check: Callable[[Catalog], None] | None = None,
    ) -> Snapshot:
        base = self.served()
        dropped = {*dfs, RAW_EDGES_TABLE} if SIMILAR_PRODUCTS.name in dfs else dfs
        retained = {
            name: stored
            for name, stored in base.manifest.tables.items()
            if name not in dropped
        }
        return self._publish(base, retained, dfs, n_rows, check)

    def _publish(
        self,
        base: Snapshot,
        retained: Mapping[str, StoredTable],
        dfs: Mapping[str, DataFrame],
        n_rows: int | None = None,
        check: Callable[[Catalog], None] | None = None,
        is_update: bool = False,
    ) -> Snapshot:
        if base.manifest.scope != self.scope:
            raise ValueError(
                f"the catalogs in {self.folder} are told apart by {list(base.manifest.scope)}"
            )
        new_table_dfs = {name: dfs[name] for name in dfs if name not in retained}
        tables = {**retained, **self._laid_out(new_table_dfs, retained, n_rows)}

        def ensure_registered() -> None:
            if not base.has_names(self.database):
                self.register()

        with self._loads.publishing(base.load + 1) as staging_path:
            pending_load = PendingLoad(base, tables, staging_path)
            run_concurrently(
                self.spark, partial(pending_load.write, dfs), ensure_registered
            )
            manifest = pending_load.manifest()
            self._refuse_emptying(base.manifest, manifest, each_catalog=is_update)
            if check:
                if violations := pending_load.flaws():
                    raise IntegrityError(
                        f"some rows break the catalog's constraints: {violations}"
                    )
                check(pending_load.catalog())
            Folder(self.spark, staging_path).write_text(
                _MANIFEST_FILE, manifest.to_json()
            )
        return self.register()

    def _laid_out(
        self,
        dfs: Mapping[str, DataFrame],
        retained: Mapping[str, StoredTable],
        n_rows: int | None,
    ) -> dict[str, StoredTable]:
        """Define empty tables for ``dfs``, by default with no fewer buckets than retained tables."""
        sharded_names = [
            name for name in ASIN_SHARDED_TABLES if name in dfs and not self.scope
        ]
        buckets = self._buckets
        if sharded_names and not buckets:
            if n_rows is None:
                names_to_count = [
                    name for name in sharded_names if name in BUCKETED_TABLES
                ] or sharded_names
                n_rows = union_all(
                    dfs[name].select("asin") for name in names_to_count
                ).count()
            buckets = max(
                [
                    compute_bucket_count(self.spark, n_rows),
                    *(t.buckets for t in retained.values()),
                ]
            )
        empty_manifest = Manifest(scope=self.scope)
        return {
            name: StoredTable(
                (
                    empty_manifest.table(name).schema
                    if name in TABLES
                    else df.schema.toNullable().toDDL()
                ),
                buckets if name in sharded_names else 0,
            )
            for name, df in dfs.items()
        }

    def _refuse_emptying(
        self, old: Manifest, new: Manifest, each_catalog: bool
    ) -> None:
        before, after = (
            manifest.table(PRODUCTS.name).shards() for manifest in (old, new)
        )
        empties_catalog = (
            before - after if self.scope and each_catalog else before and not after
        )
        if empties_catalog and not self._allow_empty:
            raise IntegrityError(
                f"a load without products would empty a catalog in {self.folder}"
            )
