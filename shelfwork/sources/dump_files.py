"""Read and write dump files: Latin-1 text, plain or compressed.

A dump is either a single file or a ``file_name=<name>`` folder of numbered part files written by
``write_dump_files``. Gzip is not splittable, so very large dumps are best stored as part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    encode,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    substr,
    substring_index,
    when,
    xxhash64,
)

from shelfwork.sources.text_files import (
    get_folder_name,
    is_part_file,
    scan_text,
    url_decode,
)
from shelfwork.storage.scratch import materialize

ENCODING = "ISO-8859-1"

_COMPRESSION_SUFFIXES = (".gz", ".bz2")
_PARTITION_DIR_PREFIX = "file_name="
_MAX_PART_BYTES = 2**40


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the dump file at ``path``, or of all dump files under it."""
    return decode_dump_text(scan_text(spark.read, path))


def stream_dump_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the undecoded lines of dumps that are moved into ``input_dir``."""
    return scan_text(spark.readStream, input_dir)


def decode_dump_text(scanned_df: DataFrame) -> DataFrame:
    """Convert ``scan_text`` output to ``file_name``, ``segment``, ``line_id`` and ``line``.

    Sorting by segment, then line id, restores a dump's line order. The result is materialized so
    that each file is decompressed only once and downstream steps see stable ids.
    """
    folder, file = col("folder"), col("file")
    is_multipart = folder.startswith(_PARTITION_DIR_PREFIX)
    file_name = when(
        is_multipart, url_decode(substr(folder, lit(len(_PARTITION_DIR_PREFIX) + 1)))
    )
    for suffix in _COMPRESSION_SUFFIXES:
        without_suffix = left(file, length(file) - len(suffix))
        file_name = file_name.when(file.endswith(suffix), without_suffix)
    part_no = substring_index(substring_index(file, "-", 2), "-", -1).cast("bigint")
    segment = when(is_multipart, part_no * _MAX_PART_BYTES).otherwise(0) + col(
        "split_start"
    )
    lines = materialize(
        scanned_df.withColumn("folder", when(is_part_file(), get_folder_name())).select(
            file_name.otherwise(file).alias("file_name"),
            segment.alias("segment"),
            monotonically_increasing_id().alias("line_id"),
            decode(col("value").cast("binary"), ENCODING).alias("line"),
            xxhash64("path").alias("origin"),
        )
    )
    _require_unique_file_names(lines)
    return lines.drop("origin")


def _require_unique_file_names(lines: DataFrame) -> None:
    """Reject duplicate file names (e.g. across folders), which would merge into one corrupt dump."""
    has_multiple_sources = expr("min(origin) < max(origin) AS is_mixed")
    duplicate = (
        lines.groupBy("file_name", "segment")
        .agg(has_multiple_sources)
        .filter("is_mixed")
        .first()
    )
    if duplicate:
        raise ValueError(f"more than one dump is named {duplicate.file_name}")


def write_dump_files(
    lines: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Append dumps to ``output_dir`` as part files that can be read in parallel.

    The dumps must not already exist in ``output_dir``.
    """
    sort_cols = [
        column
        for column in ("file_name", "segment", "line_id")
        if column in lines.columns
    ]
    (
        lines.orderBy(*sort_cols)
        .select("file_name", encode("line", ENCODING).cast("string"))
        .write.mode("append")
        .partitionBy("file_name")
        .text(output_dir, compression=compression, lineSep="\n")
    )
