"""Read the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.model import PRODUCTS, REVIEWS, SIMILAR_PRODUCTS, TABLES, Catalog

_EVENT_TIMES = "seen_at timestamp_ntz, received_at timestamp_ntz"

SCHEMAS = {
    **{name: table.schema for name, table in TABLES.items()},
    "similar_raw": SIMILAR_PRODUCTS.schema,
    "held_reviews": REVIEWS.schema,
    "dump_lines": "line_id bigint, file_name string, line string",
    "csv_lines": "line_id bigint, export_name string, table_name string, line string",
    "review_feed": f"event_id bigint, {REVIEWS.schema}, {_EVENT_TIMES}",
    "product_feed": f"event_id bigint, {PRODUCTS.schema}, {_EVENT_TIMES}",
}

# Maps each catalog table to its name in a data folder. Edges are stored as staged, without validation.
STORED_NAMES = {table: table.name for table in TABLES.values()} | {
    SIMILAR_PRODUCTS: "similar_raw"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the stored catalog without validation, using the raw staged edges."""
    return Catalog(
        **{
            table.name: read_table(spark, data_dir, name)
            for table, name in STORED_NAMES.items()
        }
    )
