"""Read a warehouse version as DataFrames or through SQL views."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwork.concurrency import map_concurrently
from shelfwork.model import PRODUCTS, REVIEWS, TABLES, Catalog
from shelfwork.operators.joins import union_all
from shelfwork.reports.views import VIEWS
from shelfwork.storage.layout import (
    Manifest,
    ShardPart,
    StoredTable,
    build_shard_column,
)

# View of reviews inner-joined to their products.
PRODUCT_REVIEWS = "product_reviews"

# Single-row view that tells SQL readers which ``version`` the other views point to.
CATALOG_VERSION = "catalog_version"

_COLUMN_TYPES = {"version": "int"} | {
    field.name: field.sql_type for table in TABLES.values() for field in table.fields
}
_SUMMARY_VIEWS = {view.name: view for view in VIEWS}


def get_database_name(folder: str) -> str:
    """Return a unique database name derived from the folder path."""
    return f"catalog_{_digest(folder)}"


@dataclass(frozen=True)
class Snapshot:
    """An immutable version of the warehouse in ``folder``, unaffected by later loads.

    ``load`` is the number of the load folder that the manifest was read from.
    """

    spark: SparkSession
    folder: str
    load: int
    manifest: Manifest
    _declared: set[str] = field(default_factory=set, compare=False)

    @property
    def version(self) -> int:
        return self.manifest.version

    def has(self, name: str) -> bool:
        """Return whether the table or dataset exists in this snapshot."""
        return name in self.manifest.tables

    def dataset(self, name: str) -> DataFrame:
        """Read a table or dataset directly from its Parquet files."""
        stored = self.manifest.table(name)
        paths = [self._path(name, part) for part in stored.parts]
        return self.spark.read.schema(stored.schema).parquet(*paths)

    def table(self, name: str) -> DataFrame:
        """Return a table or view by name."""
        if name in _SUMMARY_VIEWS:
            view = _SUMMARY_VIEWS[name]
            return view.over(self.table(view.table.name), self.manifest.scope)
        if name in (REVIEWS.name, PRODUCT_REVIEWS):
            return self.spark.sql(self._definition(name))
        return self.dataset(name)

    def tables(self) -> Catalog:
        """Return all six tables in full, including any scope columns."""
        return Catalog(**{name: self.table(name) for name in TABLES})

    def catalog(self, *scope_values: str) -> Catalog:
        """Return one catalog. ``scope_values`` are required if the warehouse holds several."""
        scope, snapshot = self.manifest.scope, self
        if scope_values and len(scope_values) != len(scope):
            raise ValueError(
                f"the catalogs in {self.folder} are told apart by {list(scope)}"
            )
        if not scope:
            return self.tables()
        if scope_values:
            snapshot = self.within(
                self.spark.range(1).select(*map(lit, scope_values)).toDF(*scope)
            )
        shards = sorted(
            set().union(*(snapshot.manifest.table(name).shards() for name in TABLES))
        )
        if len(shards) > 1:
            names = [shard.rpartition("-")[0] for shard in shards[:2]]
            raise ValueError(
                f"{self.folder} holds several catalogs; choose one, such as {names}"
            )
        if scope_values and not shards:
            raise ValueError(f"{self.folder} holds no catalog {'/'.join(scope_values)}")
        return Catalog(**{name: snapshot.dataset(name).drop(*scope) for name in TABLES})

    def row_counts(self) -> DataFrame:
        """Return the ``row_count`` per scope and ``table_name``, omitting empty tables."""
        rows = union_all(
            self.dataset(name).selectExpr(
                *self.manifest.scope, f"'{name}' AS table_name"
            )
            for name in TABLES
        )
        return (
            rows.groupBy(rows.columns).count().withColumnRenamed("count", "row_count")
        )

    def within(self, keys: DataFrame) -> Snapshot:
        """Prune to the shards that may contain ``keys`` (scope values, or ASINs if unscoped)."""
        scope = self.manifest.scope

        @cache
        def get_shards(buckets: int) -> set[str]:
            return {
                row.shard
                for row in keys.select(build_shard_column(scope, buckets))
                .distinct()
                .collect()
            }

        def prune_shards(stored: StoredTable) -> StoredTable:
            if not scope and not stored.buckets:
                return stored
            return stored.only(lambda part: part.shard in get_shards(stored.buckets))

        return self._narrowed(prune_shards)

    def added(self) -> Snapshot:
        """Return a snapshot of only the rows written by this version's load."""
        return self._narrowed(
            lambda stored: stored.only(lambda part: part.load == self.version)
        )

    def scattered(self) -> Snapshot:
        """Return a snapshot of only the shards fragmented across multiple loads."""
        return self._narrowed(lambda stored: stored.without(stored.compact_shards()))

    def folders(self) -> set[str]:
        """Return all data folders referenced by this version."""
        tables = self.manifest.tables.items()
        return {
            self._path(name, part) for name, stored in tables for part in stored.parts
        }

    def serve_as(self, database: str) -> None:
        """Point the tables and views in ``database`` at this version.

        They are all views over ``served``, so one statement switches them atomically. Spark
        resolves that view once per query, so a query never mixes tables from two versions.
        """
        self._create_database(database, self.folder)
        self.files_database()  # Create it once up front rather than in each thread below.
        definitions = map_concurrently(self.spark, self._definition, TABLES)
        definitions[PRODUCT_REVIEWS] = self._definition(PRODUCT_REVIEWS)
        definitions[CATALOG_VERSION] = f"SELECT {self.version} AS version"
        column_types = dict.fromkeys(self.manifest.scope, "string") | _COLUMN_TYPES

        def build_padded_select(name: str) -> str:
            select_exprs = [
                (
                    column
                    if column in self._columns(name)
                    else f"{sql_type}(NULL) AS {column}"
                )
                for column, sql_type in column_types.items()
            ]
            return _build_select_sql(
                [f"'{name}' AS relation", *select_exprs], f"({definitions[name]})"
            )

        def create_view(name: str, query: str) -> None:
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")

        def create_relation_view(name: str) -> None:
            source = f"{database}.served WHERE relation = '{name}'"
            create_view(name, _build_select_sql(self._columns(name), source))

        union_sql = " UNION ALL ".join(map(build_padded_select, definitions))
        if self.has_names(database):
            self.spark.sql(f"ALTER VIEW {database}.served AS {union_sql}")
            return
        create_view("served", union_sql)
        map_concurrently(self.spark, create_relation_view, definitions)
        for view in VIEWS:
            create_view(view.name, view.sql(database, self.manifest.scope))

    def has_names(self, database: str) -> bool:
        """Return whether the last view that ``serve_as`` creates exists and matches this scope."""
        view = f"{database}.{VIEWS[-1].name}"
        key = [*self.manifest.scope, "asin"]
        if not self.spark.catalog.tableExists(view):
            return False
        return self.spark.table(view).columns[: len(key)] == key

    def files_database(self) -> str:
        """Return the database of the Parquet tables backing the views, creating it if needed."""
        database = f"{get_database_name(self.folder)}_files"
        self._create_database(database, f"{self.folder}/_tables")
        return database

    def _narrowed(self, prune: Callable[[StoredTable], StoredTable]) -> Snapshot:
        tables = {name: prune(stored) for name, stored in self.manifest.tables.items()}
        return replace(self, manifest=replace(self.manifest, tables=tables))

    def _path(self, name: str, part: ShardPart) -> str:
        return f"{self.folder}/load_{part.load}/{name}/shard={part.shard}"

    def _columns(self, name: str) -> list[str]:
        if name == CATALOG_VERSION:
            return ["version"]
        columns = (
            TABLES[name].columns
            if name in TABLES
            else REVIEWS.columns + PRODUCTS.columns
        )
        return [*self.manifest.scope, *dict.fromkeys(columns)]

    def _definition(self, name: str) -> str:
        """Build the SQL definition of a table or of ``product_reviews``.

        Bucketing lets reviews be grouped by ASIN and joined to products without a shuffle. It would
        also send all rows of a hot key to one task, so skewed shards get a separate unbucketed scan.
        """
        columns = self._columns(name)
        reviews = self.manifest.table(REVIEWS.name)
        if name not in (REVIEWS.name, PRODUCT_REVIEWS):
            return _build_select_sql(columns, self._source(name))

        def build_query(shard_filter: str, bucketed: bool) -> str:
            source = self._source(REVIEWS.name, shard_filter, bucketed)
            if name == PRODUCT_REVIEWS:
                is_cobucketed = (
                    self.manifest.table(PRODUCTS.name).buckets == reviews.buckets
                )
                product_args = (shard_filter, bucketed) if is_cobucketed else ()
                source += f" JOIN {self._source(PRODUCTS.name, *product_args)}"
                source += f" USING ({', '.join([*self.manifest.scope, 'asin'])})"
            return _build_select_sql(columns, source)

        skewed_shards = ", ".join(f"'{shard}'" for shard in reviews.crowded_shards())
        if not reviews.buckets or not skewed_shards:
            return build_query("true", bucketed=reviews.buckets > 0)
        bucketed_sql = build_query(f"shard NOT IN ({skewed_shards})", bucketed=True)
        return f"{bucketed_sql} UNION ALL {build_query(f'shard IN ({skewed_shards})', bucketed=False)}"

    def _source(
        self, name: str, shard_filter: str = "true", bucketed: bool = False
    ) -> str:
        """Build a subquery on this version's partitioned table, registering the table if needed."""
        stored = self.manifest.table(name)
        if not stored.parts:
            nulls = (
                f"{_COLUMN_TYPES.get(c, 'string')}(NULL) AS {c}"
                for c in self._columns(name)
            )
            return f"(SELECT {', '.join(nulls)} WHERE false)"
        physical_name = f"{name}_{_digest(repr((stored, bucketed)))}"
        table = f"{self.files_database()}.{physical_name}"
        if table not in self._declared:
            bucket_spec = (
                f"CLUSTERED BY (asin) INTO {stored.buckets} BUCKETS" if bucketed else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({stored.schema}, load int, shard string)"
                f" USING parquet PARTITIONED BY (load, shard) {bucket_spec} LOCATION ?",
                [f"{self.folder}/_tables/{physical_name}"],
            )
            partitions = " ".join(
                f"PARTITION (load = {part.load}, shard = '{part.shard}') LOCATION ?"
                for part in stored.parts
            )
            paths = [self._path(name, part) for part in stored.parts]
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}", paths)
            self._declared.add(table)
        # Spark only looks up a table's actual size when the query has a partition filter.
        return f"(SELECT * FROM {table} WHERE load > 0 AND {shard_filter})"

    def _create_database(self, database: str, location: str) -> None:
        if f"{database} at {location}" in self._declared:
            return
        if not database.isidentifier():
            raise ValueError(f"not a valid database name: {database!r}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION ?", [location]
        )
        actual_location = unquote(self.spark.catalog.getDatabase(database).locationUri)
        if actual_location != unquote(location):
            raise ValueError(
                f"database {database} belongs to another folder: {actual_location}"
            )
        self._declared.add(f"{database} at {location}")


def _build_select_sql(columns: list[str], source: str) -> str:
    return f"SELECT {', '.join(columns)} FROM {source}"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
