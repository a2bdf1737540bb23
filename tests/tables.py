"""Helpers for building small test tables from literal rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfwork.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or a table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    columns = {
        name: pa.array([row[position] for row in rows], _ARROW_TYPES[data_type])
        for position, (name, data_type) in enumerate(fields)
    }
    return pa.table(columns)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the source tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS.keys() - {"similar_products"}:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
