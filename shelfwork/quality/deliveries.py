"""File-level validation of CSV exports, either standalone or as appends to stored data.

Tables are loaded in order until an export's first failure, so up to that point every line of a
parent table is loaded. Each line can therefore emit entries for its primary and foreign keys, and a
single aggregation of those entries validates all files. Hot keys are partially aggregated before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, posexplode

from shelfwork.concurrency import map_concurrently
from shelfwork.model import PRODUCTS, SIMILAR_PRODUCTS, TABLES, Table
from shelfwork.operators.joins import union_all, null_safe_semi_join
from shelfwork.sources.csv_files import CSV_FILE_KEY, parse_data_lines, typed_lines
from shelfwork.storage.scratch import materialize

_LOAD_ORDER = {table: step for step, table in enumerate(TABLES.values())}


@dataclass(frozen=True)
class Delivery:
    """Validation results (``files``) and parsed ``rows`` per table for a set of exports.

    ``files`` lists all six files of each export with their ``lines_read`` and ``status``: loaded,
    failed, or skipped if an earlier file failed.
    """

    files: DataFrame
    rows: Mapping[Table, DataFrame]

    def rows_of(self, files: DataFrame) -> dict[Table, DataFrame]:
        """Return each table's rows from the ``files`` whose status is ``loaded``."""

        def get_accepted_rows(table: Table) -> DataFrame:
            accepted_files = files.filter(
                f"status = 'loaded' AND table_name = '{table.name}'"
            )
            return self.rows[table].join(accepted_files, "export_name", "left_semi")

        return {table: get_accepted_rows(table) for table in self.rows}


def validate_delivery(
    csv_lines: DataFrame,
    headers: DataFrame,
    read_stored: Callable[[str], DataFrame] | None = None,
) -> Delivery:
    """Validate CSV files. ``read_stored`` returns a target table's existing rows, given its name.

    A file fails on an unparseable line, a null key, a duplicate or already stored key, or an orphan
    foreign key. Edges to unknown products are only checked for parse errors and are then dropped.
    """
    lines = materialize(
        parse_data_lines(csv_lines, headers).drop("line"), partition_by="table_name"
    )
    typed_dfs = map_concurrently(
        lines.sparkSession, partial(typed_lines, lines), _LOAD_ORDER
    )
    stored_keys = {
        table: _lookup_stored_keys(read_stored(table.name), table, typed_dfs)
        for table in typed_dfs
        if read_stored
    }

    products = [
        dfs[PRODUCTS].select("export_name", "asin")
        for dfs in (typed_dfs, stored_keys)
        if dfs
    ]
    join_key = ["export_name", "similar_asin"]
    product_keys = (
        union_all(products).toDF(*join_key).distinct().withColumn("found", lit(True))
    )
    edges = typed_dfs[SIMILAR_PRODUCTS].join(product_keys, join_key, "left")

    entries = [
        _build_key_entries(*item)
        for item in (typed_dfs | {SIMILAR_PRODUCTS: edges}).items()
    ]
    entries += [
        _explode_entries(keys, _entry(table, table.key))
        for table, keys in stored_keys.items()
    ]
    files = materialize(_compute_file_statuses(headers, union_all(entries)))
    return Delivery(files, typed_dfs | {SIMILAR_PRODUCTS: edges.filter("found")})


def _lookup_stored_keys(
    stored_df: DataFrame, table: Table, typed_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the stored keys that match an incoming primary or foreign key.

    For a small delivery, no stored rows are shuffled.
    """
    join_key = ["export_name", *table.key]
    references = (
        df.select("export_name", column).toDF(*join_key)
        for child, df in typed_dfs.items()
        for column, parent in child.foreign_keys
        if parent == table
    )
    return null_safe_semi_join(
        stored_df.select(join_key),
        union_all([typed_dfs[table].select(join_key), *references]),
        join_key,
    )


def _build_key_entries(table: Table, lines: DataFrame) -> DataFrame:
    is_retained = "found IS NOT NULL" if table == SIMILAR_PRODUCTS else "true"
    has_null_key = " OR ".join(f"{column} IS NULL" for column in table.key)
    is_invalid = f"fault IS NOT NULL OR {is_retained} AND ({has_null_key})"

    def build_foreign_key_entry(column: str, parent: Table) -> str:
        referencing_step = (
            f"IF({is_retained} AND {column} IS NOT NULL, {_LOAD_ORDER[table]}, NULL)"
        )
        return _entry(parent, (column,), declares="false", asker=referencing_step)

    primary_key_entry = _entry(
        table, table.key, is_line="true", declares=is_retained, is_flawed=is_invalid
    )
    return _explode_entries(
        lines,
        primary_key_entry,
        *(build_foreign_key_entry(*fk) for fk in table.foreign_keys),
    )


def _entry(
    table: Table,
    key: tuple[str, ...],
    is_line: str = "false",
    declares: str = "true",
    is_flawed: str = "false",
    asker: str = "NULL",
) -> str:
    """Build a SQL struct for a key of ``table``. ``asker`` is the referencing table's load step."""
    key_1, key_2 = (*key, "NULL")[:2]
    return (
        f"struct({_LOAD_ORDER[table]} AS step, string({key_1}) AS key_1, string({key_2}) AS key_2,"
        f" {is_line} AS is_line, {declares} AS declares, {is_flawed} AS is_flawed,"
        f" int({asker}) AS asker)"
    )


def _explode_entries(df: DataFrame, *entries: str) -> DataFrame:
    return df.selectExpr("export_name", f"inline(array({', '.join(entries)}))")


def _compute_file_statuses(headers: DataFrame, entries: DataFrame) -> DataFrame:
    failing_step = (
        "CASE WHEN bool_or(is_flawed) OR bool_or(is_line) AND count_if(declares) > 1 THEN step"
        " WHEN count_if(declares) = 0 THEN min(asker) END AS failing_step"
    )
    totals = (
        entries.groupBy("export_name", "step", "key_1", "key_2")
        .agg(expr("count_if(is_line) AS lines"), expr(failing_step))
        .groupBy("export_name", "step")
        .agg(
            expr("sum(lines) AS lines_read"), expr("min(failing_step) AS failing_step")
        )
    )
    load_order = posexplode(lit(list(TABLES))).alias("step", "table_name")
    files = headers.select("export_name").distinct().select("export_name", load_order)
    return (
        files.join(totals, ["export_name", "step"], "left")
        .withColumn(
            "failing_step",
            F.min("failing_step").over(Window.partitionBy("export_name")),
        )
        .selectExpr(
            *CSV_FILE_KEY,
            "CASE WHEN step = failing_step THEN 'failed' WHEN step > failing_step THEN 'skipped'"
            " ELSE 'loaded' END AS status",
            "coalesce(lines_read, 0) AS lines_read",
        )
    )
