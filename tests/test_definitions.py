"""Tests that queries without a SQL definition return no rows for empty input tables."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest

from shelfwork.cli import discover_queries
from shelfwork.definitions import definition

QUERIES = discover_queries()
QUERY_PACKAGE_DIRS = {
    name: Path(inspect.getfile(query)).parent for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (QUERY_PACKAGE_DIRS[name] / "sql" / f"{name}.sql").exists()
]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
