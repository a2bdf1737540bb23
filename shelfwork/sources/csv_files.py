"""Readers and writers for the catalog's CSV interchange format.

Files are UTF-8 with one header line, and fields are read by position regardless of the header.
Fields are double-quoted only when necessary, with embedded quotes escaped by doubling. Backslashes
and whitespace are treated literally, and an empty field is null.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from shelfwork.concurrency import map_concurrently, run_concurrently
from shelfwork.functions.barriers import pushdown_barrier
from shelfwork.functions.csv import split_line
from shelfwork.functions.values import to_field
from shelfwork.model import TABLES, Catalog, Table
from shelfwork.operators.joins import union_all
from shelfwork.operators.repeats import flag_duplicates
from shelfwork.operators.running import number_rows
from shelfwork.quality.constraints import require_no_violations
from shelfwork.session import get_max_partition_bytes
from shelfwork.sources.csv_records import (
    extract_data_records,
    has_odd_quotes,
    parse_records,
)
from shelfwork.sources.text_files import get_folder_name, is_part_file, scan_text
from shelfwork.storage.datasets import write_datasets
from shelfwork.storage.folders import NumberedFolders
from shelfwork.storage.scratch import materialize

# Columns that identify a logical CSV file: one per export and table.
CSV_FILE_KEY = ("export_name", "table_name")

# Maps each file name to its (export name, table name).
FileMapping = Mapping[str, tuple[str, str]]

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a new CSV dataset with a header in each part file."""
    # Override the comment character ('#'), as the writer quotes a first field starting with it.
    rows.write.options(**_CSV_OPTIONS, comment="\uffff").csv(path)


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table from trusted CSV files, failing on any malformed record.

    Large files are split across tasks, even if they contain multiline fields.
    """
    return _read_typed(spark, path, table.schema)


def publish_csv(
    spark: SparkSession, folder: str, prefix: str, **datasets: DataFrame
) -> dict[str, DataFrame]:
    """Publish CSV datasets together as a new ``<prefix>_<n>`` in ``folder``, and read them back.

    A sorted dataset keeps its row order when its part files are read in file name order.
    """
    versions = NumberedFolders(spark, folder, prefix)
    with versions.publishing() as staging_dir:
        map_concurrently(
            spark,
            lambda name: write_csv(datasets[name], f"{staging_dir}/{name}"),
            datasets,
        )
    published_dir = versions.latest()
    return {
        name: _read_typed(spark, f"{published_dir}/{name}", df.schema)
        for name, df in datasets.items()
    }


def _read_typed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with ``schema``, working around Spark not splitting files in multiline mode."""

    def read_files(file_filter: Column, multi_line: bool) -> DataFrame:
        reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
        return reader.csv(path, multiLine=multi_line, mode="FAILFAST").filter(
            file_filter
        )

    is_large = col("_metadata.file_size") > get_max_partition_bytes(spark)
    small_files = read_files(~is_large, True)
    lines = scan_text(spark.read, path, among=is_large)
    if lines.filter(has_odd_quotes("value")).isEmpty():
        return small_files.union(read_files(is_large, False))
    return small_files.union(
        parse_records(extract_data_records(lines), small_files.schema)
    )


def export_catalog(catalog: Catalog, folder: str, **datasets: DataFrame) -> str:
    """Publish a new ``export_<n>`` under ``folder`` with a CSV dataset per table; return its path.

    Any additional ``datasets`` are written to the export as Parquet, under their names.
    """
    spark = catalog.products.sparkSession
    exports = NumberedFolders(spark, folder, "export")
    tables = {
        name: catalog[table].select(table.columns) for name, table in TABLES.items()
    }
    with exports.publishing() as staging_dir:
        run_concurrently(
            spark,
            *(
                partial(write_csv, df, f"{staging_dir}/{name}")
                for name, df in tables.items()
            ),
            partial(write_datasets, spark, staging_dir, datasets),
        )
    return exports.latest()


def import_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Read a catalog written by ``export_catalog``."""
    return Catalog(
        **{name: read_csv(spark, f"{folder}/{name}", TABLES[name]) for name in TABLES}
    )


def read_exported_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw data lines written by ``export_catalog`` as ``table_name`` and ``line``."""
    # With Unicode noncharacters as delimiter and quote, the reader skips headers but leaves
    # each line unparsed.
    reader = spark.read.schema("line string").options(
        **_CSV_OPTIONS, sep="\uffff", quote="\ufffe"
    )
    return union_all(
        reader.csv(f"{folder}/{name}").selectExpr(f"'{name}' AS table_name", "line")
        for name in TABLES
    )


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unvalidated exports under ``folder`` into the ``csv_lines`` schema.

    Each table is a file ``<export>/<table>.csv`` or a directory ``<export>/<table>`` of part files,
    as written by ``export_catalog``. Files may be compressed. Invalid UTF-8 bytes become U+FFFD.
    Raises an error if a CSV file has any other name, or if ``folder`` contains no CSV files.
    """
    is_part = is_part_file()
    parent = get_folder_name()
    stem = substring_index("file", ".", 1)
    raw_lines = _materialize_lines(
        scan_text(spark.read, folder, "*.csv*").withColumns(
            {
                "export_name": when(is_part, get_folder_name(2)).otherwise(parent),
                "table_name": when(is_part, parent).otherwise(stem),
            }
        )
    )
    unmatched = raw_lines.filter(~col("table_name").isin(*TABLES)).select(
        "export_name", "file"
    )
    require_no_violations(
        unmatched.distinct(),
        "some files are not named after a table and need a mapping",
    )
    if raw_lines.isEmpty():
        raise FileNotFoundError(f"there are no CSV files in {folder}")
    return _number_lines(raw_lines)


def read_mapped_files(
    spark: SparkSession, folder: str, mapping: FileMapping
) -> DataFrame:
    """Like ``read_export_files``, for the files in ``folder`` listed in ``mapping``."""
    unknown_tables = {table for _, table in mapping.values()} - TABLES.keys()
    if unknown_tables:
        raise ValueError(f"there is no table named {sorted(unknown_tables)[0]}")
    raw_lines = _materialize_lines(
        scan_text(spark.read, [f"{folder}/{name}" for name in mapping])
    )
    mapping_df = materialize(
        create_mapping_df(spark, mapping).withColumnRenamed("file_name", "file")
    )
    return _number_lines(raw_lines.join(mapping_df, "file"))


def create_mapping_df(spark: SparkSession, mapping: FileMapping) -> DataFrame:
    entries = [(name, *destination) for name, destination in mapping.items()]
    return spark.createDataFrame(
        entries, "file_name string, export_name string, table_name string"
    )


def _materialize_lines(raw_lines: DataFrame) -> DataFrame:
    line = regexp_replace(make_valid_utf8("value"), r"\r\z", "").alias("line")
    counter = monotonically_increasing_id().alias("counter")
    return materialize(raw_lines.select("*", line, counter).drop("path", "value"))


def _number_lines(raw_lines: DataFrame) -> DataFrame:
    """Assign ``line_id`` in file order, keeping only the first header per export and table."""
    headers = (
        raw_lines.filter("split_start = 0")
        .groupBy(*CSV_FILE_KEY, "file")
        .agg(F.min("counter").alias("counter"))
    )
    duplicate_headers = flag_duplicates(headers, CSV_FILE_KEY, ["file"]).filter(
        "is_repeat"
    )
    lines = raw_lines.join(duplicate_headers, "counter", "left_anti")
    sort_keys = [*CSV_FILE_KEY, "file", "split_start", "counter"]
    numbered = number_rows(lines, "line_id", group=[], order=sort_keys)
    return materialize(numbered.select("line_id", *CSV_FILE_KEY, "line"))


def find_file_headers(csv_lines: DataFrame) -> DataFrame:
    """Return the ``line_id`` of each file's header."""
    return materialize(
        csv_lines.groupBy(*CSV_FILE_KEY).agg(F.min("line_id").alias("line_id"))
    )


def parse_data_lines(
    csv_lines: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Drop each file's header and split the remaining lines into ``fields``.

    ``fields`` is null for malformed lines: those with a misplaced quote or the wrong field count
    for their table. Pass ``headers`` to reuse the result of ``find_file_headers``.
    """
    headers = find_file_headers(csv_lines) if headers is None else headers
    field_counts = ", ".join(
        f"'{name}', {len(table.fields)}" for name, table in TABLES.items()
    )
    is_well_formed = f"size(fields) = map({field_counts})[table_name]"
    return (
        csv_lines.join(headers, "line_id", "left_anti")
        .select("*", pushdown_barrier(split_line(col("line")).alias("fields")))
        .withColumn("fields", expr(f"IF({is_well_formed}, fields, NULL)"))
    )


def typed_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Cast one table's rows from ``parse_data_lines`` to its column types.

    Adds a ``fault`` column: ``bad_shape``, ``bad_value``, or null for valid rows.
    """
    typed_cols = [
        to_field(expr(f"nullif(get(fields, {position}), '')"), field.kind).alias(
            field.name
        )
        for position, field in enumerate(table.fields)
    ]
    has_bad_value = " OR ".join(
        f"{field.name} IS NULL"
        + ("" if field.required else f" AND fields[{position}] != ''")
        for position, field in enumerate(table.fields)
    )
    fault = f"CASE WHEN fields IS NULL THEN 'bad_shape' WHEN {has_bad_value} THEN 'bad_value' END"
    return (
        lines.filter(col("table_name") == table.name)
        .select("*", *typed_cols)
        .selectExpr("*", f"{fault} AS fault")
        .drop("fields")
    )
