"""Pre-load validation of CSV exports. All checks take the output of ``parse_data_lines``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, isnull, posexplode_outer, when

from shelfwork.functions.text import null_if_empty
from shelfwork.functions.values import to_field
from shelfwork.model import PRODUCTS, SIMILAR_PRODUCTS, TABLES, Field, Table
from shelfwork.sources.csv_files import CSV_FILE_KEY

# Violation reported when a value fails conversion, by field type.
_VIOLATION_BY_TYPE = {
    "bigint": "not_integer",
    "int": "not_integer",
    "date": "not_date",
    "code": "too_long",
}


def find_domain_violations(lines: DataFrame) -> DataFrame:
    """Return one row per malformed line, value invalid for its type, or missing required value."""
    field_metadata = _case_by_table(
        lambda table: f"array({', '.join(map(_field_metadata_sql, table.fields))})"
    )
    text = col("text")
    field_type = col("field.kind")
    violation_type = when(isnull("position"), "bad_shape").when(
        text.isNull(), when(col("field.required"), "missing")
    )
    for type_name, error_code in _VIOLATION_BY_TYPE.items():
        violation_type = violation_type.when(
            (field_type == type_name) & to_field(text, type_name).isNull(), error_code
        )
    return (
        lines.select("*", posexplode_outer("fields").alias("position", "text"))
        .withColumns(
            {"field": get(field_metadata, "position"), "text": null_if_empty("text")}
        )
        .select(
            "line_id",
            expr("coalesce(field.name, '*') AS column_name"),
            *CSV_FILE_KEY,
            violation_type.alias("problem"),
            expr("IF(position IS NULL, line, text) AS bad_value"),
        )
        .filter("problem IS NOT NULL")
    )


def find_key_violations(lines: DataFrame) -> DataFrame:
    """Return one row per key that has a null field or is duplicated in its file, compared as text.

    Edges to unknown products are excluded because a load drops them before checking keys.
    """
    keys = lines.filter("fields IS NOT NULL").select(
        *CSV_FILE_KEY,
        "line_id",
        _key_text(0).alias("key_1"),
        _key_text(1).alias("key_2"),
    )
    violations = (
        keys.groupBy(*CSV_FILE_KEY, "key_1", "key_2")
        .agg(count("*").alias("n"), F.min("line_id").alias("first_line_id"))
        .filter("n > 1 OR '' IN (key_1, key_2)")
        .selectExpr(
            *CSV_FILE_KEY,
            "nullif(key_1, '') AS key_1",
            "nullif(key_2, '') AS key_2",
            "IF('' IN (key_1, key_2), 'null_key', 'repeated_key') AS problem",
            "n",
            "first_line_id",
        )
    )
    product_keys = (
        keys.filter(col("table_name") == PRODUCTS.name)
        .selectExpr("export_name", "key_1 AS key_2", "true AS is_product")
        .distinct()
    )
    return (
        violations.join(product_keys, ["export_name", "key_2"], "left")
        .filter((col("table_name") != SIMILAR_PRODUCTS.name) | col("is_product"))
        .select(violations.columns)
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per group of well-formed lines in a file with identical field text."""
    return (
        lines.filter("fields IS NOT NULL")
        .groupBy(*CSV_FILE_KEY, "fields")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("fields")
    )


def _case_by_table(build_sql: Callable[[Table], str]) -> Column:
    """Build a CASE expression on ``table_name`` so that one pass checks all six tables."""
    cases = " ".join(
        f"WHEN '{name}' THEN {build_sql(table)}" for name, table in TABLES.items()
    )
    return expr(f"CASE table_name {cases} END")


def _field_metadata_sql(field: Field) -> str:
    return f"struct('{field.name}' AS name, '{field.kind}' AS kind, {field.required} AS required)"


def _key_text(key_index: int) -> Column:
    """Return a key field's text: empty for a null field, null if ``key_index`` is out of range."""

    def build_field_sql(table: Table) -> str:
        in_range = key_index < len(table.key)
        return (
            f"fields[{table.columns.index(table.key[key_index])}]"
            if in_range
            else "NULL"
        )

    return _case_by_table(build_field_sql)
