"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Spark and DuckDB name these types differently, and use different integer widths for sums and ranks.
_TYPE_ALIASES = {
    **dict.fromkeys(["int", "bigint", "hugeint"], "integer"),
    "varchar": "string",
    "list": "array",
    "timestamp_ntz": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as plain tuples, preserving row order."""
    return [
        _normalize_value(row)
        for row in (df.select(*columns) if columns else df).collect()
    ]


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``df`` has the expected rows, in any order and within floating-point tolerance."""
    actual_rows = sorted(rows(df), key=_sort_key)
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert _rows_approx_equal(
            got, want
        ), f"got {got}, expected {want} ({len(actual_rows)}/{len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    result = connect(data_dir).sql(sql)
    assert df.columns == list(result.columns)
    spark_types = {name: _normalize_type(type_name) for name, type_name in df.dtypes}
    assert spark_types == {
        name: _normalize_type(dtype.id)
        for name, dtype in zip(result.columns, result.types)
    }
    assert_rows(df, result.fetchall())


def _normalize_type(type_name: str) -> str:
    base_type = type_name.partition("<")[0]
    return _TYPE_ALIASES.get(base_type, base_type)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _rows_approx_equal(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected)
    )
