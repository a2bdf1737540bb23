"""Moving discontinued products, and every row that refers to them, from a catalog to an archive.

A move publishes the remaining catalog and the moved rows together, as a new ``state_<n>``. So no
reader sees a reference to a removed product, or a row that is in both places or in neither.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from shelfwork.concurrency import map_concurrently
from shelfwork.model import PRODUCT_ATTRIBUTES
from shelfwork.operators.joins import union_all
from shelfwork.operators.ranking import last_per_key
from shelfwork.sources.tables import SCHEMAS
from shelfwork.storage.folders import NumberedFolders
from shelfwork.storage.merging import EVENT_ORDER
from shelfwork.storage.scratch import materialize, scratch_scope

# The columns of each table that identify or reference a product.
ASIN_COLUMNS_BY_TABLE = {
    "products": ["asin"],
    "product_categories": ["asin"],
    "similar_raw": ["asin", "similar_asin"],
    "reviews": ["asin"],
}


def find_discontinued_asins(products: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Return the asins of products whose attributes are all null.

    Uses each product's latest feed event, falling back to its stored row if it has no events.
    """
    all_null_sql = " AND ".join(f"{column} IS NULL" for column in PRODUCT_ATTRIBUTES)
    latest_events = last_per_key(product_feed, ["asin"], EVENT_ORDER)
    return (
        products.join(
            latest_events.selectExpr("asin", f"{all_null_sql} AS is_blank_now"),
            "asin",
            "left",
        )
        .filter(f"ifnull(is_blank_now, {all_null_sql})")
        .select("asin")
    )


class ArchivingCatalog:
    """Stores the tables in ``ASIN_COLUMNS_BY_TABLE`` and their archives under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._states = NumberedFolders(spark, folder, "state")

    def seed(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the initial rows, unless the catalog already exists."""
        if not self._states.numbers():
            place_column = lit("kept").alias("place")
            self._publish(
                {name: df.select("*", place_column) for name, df in tables.items()}
            )

    @scratch_scope()
    def archive_discontinued(self, product_feed: DataFrame) -> None:
        """Archive the currently discontinued products. Nothing is written if there are none."""
        discontinued = materialize(
            find_discontinued_asins(self.kept("products"), product_feed)
        )
        if discontinued.isEmpty():
            return
        labeled_tables = {}
        for name, columns in ASIN_COLUMNS_BY_TABLE.items():
            df = self.kept(name)
            for column in columns:
                labels = discontinued.selectExpr(
                    f"asin AS {column}", f"'archived' AS by_{column}"
                )
                df = df.join(labels, column, "left")
            place_column = coalesce(
                *(f"by_{column}" for column in columns), lit("kept")
            )
            labeled_tables[name] = df.select(
                *self.kept(name).columns, place_column.alias("place")
            )
        self._publish(labeled_tables)

    def kept(self, name: str) -> DataFrame:
        """Return a table's current, unarchived rows."""
        return self._read(self._states.latest(), name, "kept")

    def archived(self, name: str) -> DataFrame:
        """Return a table's archived rows across all published states."""
        state_paths = map(self._states.path, self._states.numbers())
        return union_all(
            self._read(state_path, name, "archived") for state_path in state_paths
        )

    def census(self) -> DataFrame:
        """Count the kept and archived rows per table and asin."""
        rows = union_all(
            read(name).selectExpr(
                f"'{name}' AS table_name", "asin", f"{is_kept} AS is_kept"
            )
            for name in ASIN_COLUMNS_BY_TABLE
            for read, is_kept in ((self.kept, True), (self.archived, False))
        )
        return rows.groupBy("table_name", "asin").agg(
            expr("count_if(is_kept) AS kept_rows"),
            expr("count_if(NOT is_kept) AS archived_rows"),
        )

    def _publish(self, labeled_tables: Mapping[str, DataFrame]) -> None:
        with self._states.publishing() as staging_path:

            def write_table(name: str) -> None:
                labeled_tables[name].write.parquet(
                    f"{staging_path}/{name}", partitionBy="place"
                )

            map_concurrently(self._spark, write_table, labeled_tables)

    def _read(self, state_path: str, name: str, partition_value: str) -> DataFrame:
        df = self._spark.read.schema(f"{SCHEMAS[name]}, place string").parquet(
            f"{state_path}/{name}"
        )
        return df.filter(col("place") == partition_value).drop("place")
