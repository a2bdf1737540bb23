"""Validate catalog constraints with queries, since Parquet tables cannot enforce them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    when,
)

from shelfwork.model import MAX_CODE_LENGTH, PARENT_TABLES, TABLES, Catalog, Table
from shelfwork.operators.joins import union_all

_MAX_EXAMPLES = 5


class IntegrityError(ValueError):
    """Raised to prevent writing data that violates the catalog's constraints."""


def require_no_violations(violations: DataFrame, description: str) -> None:
    """Raise ``IntegrityError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(_MAX_EXAMPLES)
    if examples:
        raise IntegrityError(
            f"{description}, such as {[row.asDict() for row in examples]}"
        )


def build_value_checks(table: Table) -> dict[str, str]:
    """Build row-level SQL predicates that detect null keys and invalid values."""
    invalid_conditions = [
        f"{field.name} IS NULL" for field in table.fields if field.required
    ]
    invalid_conditions += [
        f"length({f.name}) > {MAX_CODE_LENGTH}"
        for f in table.fields
        if f.kind == "code"
    ]
    null_key_conditions = (f"{column} IS NULL" for column in table.key)
    return {
        "null_key": " OR ".join(null_key_conditions),
        "bad_value": " OR ".join(invalid_conditions),
    }


def find_constraint_violations(catalog: Catalog) -> DataFrame:
    """Return one row per key that is null, duplicate or missing, or whose row has an invalid value.

    Each row emits an entry for its primary key and one for each foreign key. A single aggregation
    over these entries validates all keys, with one scan per table and no join.
    """
    return _aggregate_violations(
        _build_key_entries(
            catalog,
            table,
            _entry(table, table.key, True, *build_value_checks(table).values()),
        )
        for table in TABLES.values()
    )


def find_key_integrity_violations(
    catalog: Catalog, numbered: Sequence[Table] = ()
) -> DataFrame:
    """Return only duplicate and missing keys, reading just the key columns.

    Tables in ``numbered`` have sequential keys that the loader generates and nothing references,
    so only their foreign keys are checked.
    """
    return _aggregate_violations(
        _build_key_entries(
            catalog, table, *[_entry(table, table.key, True)] * (table not in numbered)
        )
        for table in TABLES.values()
    )


def _aggregate_violations(entries: Iterable[DataFrame]) -> DataFrame:
    primary_key_count = count_if("declares")
    violation_type = (
        when(bool_or("null_key"), "null_key")
        .when(bool_or("unfit"), "bad_value")
        .when(primary_key_count > 1, "repeated_key")
        .when(primary_key_count == 0, "missing_key")
    )
    return (
        union_all(entries)
        .filter("declares OR key_1 IS NOT NULL")
        .groupBy("table_name", "key_1", "key_2")
        .agg(violation_type.alias("problem"))
        .filter("problem IS NOT NULL")
    )


def _build_key_entries(
    catalog: Catalog, table: Table, *primary_key_entries: Column
) -> DataFrame:
    """Explode each row into the given primary key entries, followed by its foreign key entries."""
    foreign_key_entries = (
        _entry(parent, (column,), False) for column, parent in table.foreign_keys
    )
    return catalog[table].select(
        inline(array(*primary_key_entries, *foreign_key_entries))
    )


def _entry(
    table: Table,
    key: Sequence[str],
    declares: bool,
    null_key_sql: str = "false",
    invalid_sql: str = "false",
) -> Column:
    key_1, key_2 = key if len(key) == 2 else (key[0], "NULL")
    return expr(
        f"struct('{table.name}' AS table_name, string({key_1}) AS key_1, string({key_2}) AS key_2,"
        f" {declares} AS declares, {null_key_sql} AS null_key, {invalid_sql} AS unfit)"
    )


def find_orphan_foreign_keys(catalog: Catalog) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its row count.

    Nulls are ignored. Values are aggregated first, so there is one lookup per distinct value.
    """
    return union_all(
        _count_foreign_key_values(catalog, parent).join(
            catalog[parent], col("missing_value") == col(parent.key[0]), "left_anti"
        )
        for parent in PARENT_TABLES
    )


def _count_foreign_key_values(catalog: Catalog, parent: Table) -> DataFrame:
    values = union_all(
        catalog[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS missing_value",
        )
        for table in TABLES.values()
        for column, referenced_table in table.foreign_keys
        if referenced_table == parent
    )
    non_null_values = values.filter("missing_value IS NOT NULL")
    return non_null_values.groupBy(values.columns).agg(count("*").alias("n"))
