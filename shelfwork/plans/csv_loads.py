"""Load unvalidated CSV exports. Primary and foreign keys are scoped to each export.

All exports are validated and loaded together, keyed by ``export_name``, so the number of Spark
jobs does not depend on the number or size of the exports. Every table is partitioned by export,
and exports that are not in the input are left unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from shelfwork.concurrency import map_concurrently
from shelfwork.model import CHILD_TABLES, PARENT_TABLES, SIMILAR_PRODUCTS, Table
from shelfwork.operators.joins import union_all
from shelfwork.operators.repeats import flag_duplicates
from shelfwork.quality.deliveries import validate_delivery
from shelfwork.sources.csv_files import (
    CSV_FILE_KEY,
    FileMapping,
    parse_data_lines,
    find_file_headers,
    create_mapping_df,
    read_mapped_files,
    typed_lines,
)
from shelfwork.storage.folders import Folder
from shelfwork.storage.scratch import materialize, tidies_scratch
from shelfwork.storage.snapshots import Snapshot
from shelfwork.storage.warehouse import Warehouse

_EXPORT_KEY = ("export_name",)
_LINE_COLUMNS = ("line_id", *CSV_FILE_KEY, "line")


def import_table(csv_lines: DataFrame, table: Table, target: str) -> DataFrame:
    """Load one table's lines as typed rows, without validating keys; return them with line ids.

    Lines that fail to parse are written to the ``quarantined_lines`` dataset with their raw text.
    """
    table_lines = csv_lines.filter(col("table_name") == table.name)
    headers = find_file_headers(table_lines)
    parsed = materialize(typed_lines(parse_data_lines(table_lines, headers), table))
    valid = parsed.filter("fault IS NULL")
    rejected = parsed.filter("fault IS NOT NULL").selectExpr(
        *_LINE_COLUMNS, "fault AS outcome"
    )
    warehouse = Warehouse(parsed.sparkSession, target, scope=_EXPORT_KEY)
    warehouse.update(
        warehouse.served(), {table: valid}, headers, quarantined_lines=rejected
    )
    non_key_columns = [column for column in table.columns if column not in table.key]
    return valid.select("line_id", *_EXPORT_KEY, *table.key, *non_key_columns)


def classify_lines(lines: DataFrame) -> dict[Table, DataFrame]:
    """Assign an ``outcome`` to each line from ``parse_data_lines``, parent tables first.

    The first matching outcome applies:

    - ``bad_shape`` or ``bad_value``: the line fails to parse.
    - ``pruned``: it is an edge whose target product is not loaded.
    - ``null_key``: a key column is null.
    - ``orphan``: a foreign key references a row that is not loaded.
    - ``repeated_key``: an earlier line with the same key is loaded.
    - ``loaded``: none of the above.
    """
    lines, spark = materialize(lines, partition_by="table_name"), lines.sparkSession
    parents = map_concurrently(
        spark, lambda table: _classify_table_lines(lines, table, {}), PARENT_TABLES
    )
    return parents | map_concurrently(
        spark, lambda table: _classify_table_lines(lines, table, parents), CHILD_TABLES
    )


@tidies_scratch
def load_with_quarantine(csv_lines: DataFrame, target: str) -> DataFrame:
    """Overwrite each export with its valid rows, quarantine the rest, and return outcome counts."""
    headers = find_file_headers(csv_lines)
    classified = classify_lines(parse_data_lines(csv_lines, headers))
    outcomes = _union_outcomes(classified)
    warehouse = Warehouse(csv_lines.sparkSession, target, scope=_EXPORT_KEY)
    warehouse.update(
        warehouse.served(),
        {table: _filter_loaded(lines) for table, lines in classified.items()},
        outdated=headers,
        quarantined_lines=outcomes.filter("outcome != 'loaded'"),
    )
    return outcomes.groupBy(*CSV_FILE_KEY, "outcome").agg(
        count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


@tidies_scratch
def load_until_failure(csv_lines: DataFrame, target: str) -> DataFrame:
    """Load each export's tables in order, each atomically, stopping at the first failure.

    An existing export is overwritten, but a failed load never removes its data: it retains its
    last successful load in all six tables. Returns each table's lines read, rows stored and
    status: loaded, failed, skipped, or rolled_back if it was valid but was not stored.
    """
    warehouse = Warehouse(csv_lines.sparkSession, target, scope=_EXPORT_KEY)
    snapshot = warehouse.served()
    delivery = validate_delivery(csv_lines, find_file_headers(csv_lines))
    files = replaced_files = delivery.files
    if snapshot.version:
        files = materialize(_with_rollback_flag(files, snapshot.within(files)))
        replaced_files = files.filter("NOT is_kept")
    new_snapshot = warehouse.update(
        snapshot,
        delivery.rows_of(files),
        outdated=replaced_files,
        failed_tables=replaced_files.filter("status = 'failed'").select(*CSV_FILE_KEY),
    )
    return _with_row_counts(files.drop("is_kept"), rows_loaded=new_snapshot.added())


@tidies_scratch
def append_delivery(csv_lines: DataFrame, target: str) -> DataFrame:
    """Append a delivery to each export's tables, using the rules of ``load_until_failure``.

    Validation includes the export's existing rows. They can be referenced by foreign keys and
    edges, and a line that duplicates an existing key fails its table, so a redelivered file is
    appended only once. Existing rows are never modified or rewritten. Returns the status, lines
    read, rows added and current row count for each table of the delivered exports.
    """
    warehouse = Warehouse(csv_lines.sparkSession, target, scope=_EXPORT_KEY)
    snapshot = warehouse.served()
    headers = find_file_headers(csv_lines)
    read_existing = snapshot.within(headers).dataset if snapshot.version else None
    delivery = validate_delivery(csv_lines, headers, read_existing)
    new_snapshot = warehouse.update(snapshot, delivery.rows_of(delivery.files))
    snapshots = {
        "rows_added": new_snapshot.added(),
        "rows_stored": new_snapshot.within(headers),
    }
    return _with_row_counts(delivery.files, **snapshots)


@tidies_scratch
def load_mapped_files(
    spark: SparkSession, folder: str, mapping: FileMapping, target: str
) -> DataFrame:
    """Run ``load_with_quarantine`` on the files in ``mapping`` if the delivery is complete.

    If a mapped file is missing or the mapping is empty, the previous load remains current. Returns
    each file's ``status`` (unmapped, missing, refused or loaded) and its table's current row count.
    """
    delivered = [
        name
        for name in Folder(spark, folder).names()
        if not name.startswith(("_", "."))
    ]
    is_complete = bool(mapping) and mapping.keys() <= set(delivered)
    if is_complete:
        load_with_quarantine(read_mapped_files(spark, folder, mapping), target)
    snapshot = Warehouse(spark, target, scope=_EXPORT_KEY).register()

    delivered_rows = [(name, True) for name in delivered]
    delivered_df = spark.createDataFrame(
        delivered_rows, "file_name string, came boolean"
    )
    status = (
        when(isnull("table_name"), "unmapped")
        .when(isnull("came"), "missing")
        .otherwise("loaded" if is_complete else "refused")
    )
    return materialize(
        create_mapping_df(spark, mapping)
        .join(snapshot.row_counts(), list(CSV_FILE_KEY), "left")
        .fillna(0)
        .join(delivered_df, "file_name", "full")
        .select(
            "file_name",
            status.alias("status"),
            *CSV_FILE_KEY,
            expr("row_count AS rows_served"),
        )
    )


def _with_rejection_reason(
    rows: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add the ``_rejection_reason`` to typed lines. ``parents`` must hold each loaded key once."""
    joined = rows
    for column, parent in table.foreign_keys:
        parent_keys = parents[parent].selectExpr(
            *_EXPORT_KEY, f"{parent.key[0]} AS {column}", f"true AS {column}_found"
        )
        joined = joined.join(parent_keys, [*_EXPORT_KEY, column], "left")
    return joined.select(*rows.columns, _rejection_reason(table).alias("rejection"))


def _classify_table_lines(
    lines: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    loaded_parents = {
        parent: _filter_loaded(classified) for parent, classified in parents.items()
    }
    rows = materialize(
        _with_rejection_reason(typed_lines(lines, table), table, loaded_parents)
    )
    flagged = flag_duplicates(
        rows, [*_EXPORT_KEY, *table.key], ["line_id"], isnull("rejection")
    )
    outcome_sql = (
        "coalesce(rejection, IF(is_repeat, 'repeated_key', 'loaded')) AS outcome"
    )
    return flagged.selectExpr(*_LINE_COLUMNS, *table.columns, outcome_sql)


def _rejection_reason(table: Table) -> Column:
    """Return a line's rejection reason, or null, without considering other lines in its file."""
    cases = ["WHEN fault IS NOT NULL THEN fault"]
    if table == SIMILAR_PRODUCTS:
        cases.append("WHEN similar_asin_found IS NULL THEN 'pruned'")
    cases += [f"WHEN {column} IS NULL THEN 'null_key'" for column in table.key]
    cases += [
        f"WHEN {column} IS NOT NULL AND {column}_found IS NULL THEN 'orphan'"
        for column, _ in table.foreign_keys
    ]
    return expr(f"CASE {' '.join(cases)} END")


def _filter_loaded(classified: DataFrame) -> DataFrame:
    return classified.filter("outcome = 'loaded'")


def _union_outcomes(classified: Mapping[Table, DataFrame]) -> DataFrame:
    return union_all(
        lines.select(*_LINE_COLUMNS, "outcome") for lines in classified.values()
    )


def _with_rollback_flag(files: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add ``is_kept``: whether a file's export retains its existing data because its load failed.

    A failed load may only overwrite the partial result of an earlier failure, and only if it
    progresses at least as far through the tables.
    """
    joined = files.join(snapshot.row_counts(), list(CSV_FILE_KEY), "left")
    failed_before = lit(False)
    if snapshot.has("failed_tables"):
        prior_failures = snapshot.dataset("failed_tables").withColumn(
            "failed_before", lit(True)
        )
        joined = joined.join(prior_failures, list(CSV_FILE_KEY), "left")
        failed_before = isnotnull("failed_before")

    def any_in_export(condition: Column) -> Column:
        return bool_or(condition).over(Window.partitionBy(*_EXPORT_KEY))

    has_rows = isnotnull("row_count")
    not_loaded = col("status") != "loaded"
    has_complete_load = any_in_export(has_rows) & ~any_in_export(failed_before)
    is_kept = any_in_export(has_rows & not_loaded) | (
        has_complete_load & any_in_export(not_loaded)
    )
    status_sql = "IF(is_kept AND status = 'loaded', 'rolled_back', status) AS status"
    flagged = joined.withColumn("is_kept", is_kept)
    return flagged.selectExpr(*CSV_FILE_KEY, status_sql, "lines_read", "is_kept")


def _with_row_counts(files: DataFrame, **snapshots: Snapshot) -> DataFrame:
    for column, snapshot in snapshots.items():
        counts = snapshot.row_counts().withColumnRenamed("row_count", column)
        files = files.join(counts, list(CSV_FILE_KEY), "left")
    return files.fillna(0)
