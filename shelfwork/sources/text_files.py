"""Read lines of text along with their source file and split offset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, substring_index, when
from pyspark.sql.streaming import DataStreamReader


def scan_text(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    glob_pattern: str | None = None,
    among: Column | None = None,
) -> DataFrame:
    """Read undecoded lines from the files under ``path``, optionally filtered by ``glob_pattern``.

    Output columns: ``path``, ``file`` (the base name), ``split_start`` (the byte offset of the
    input split) and ``value``. Compressed files are decompressed. ``among`` is a predicate
    on ``_metadata`` that selects which files to read.
    """
    lines = reader.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    return (lines if among is None else lines.filter(among)).select(
        col("_metadata.file_path").alias("path"),
        url_decode(col("_metadata.file_name")).alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        "value",
    )


def is_part_file() -> Column:
    """Check whether the scanned file is a Spark part file."""
    return col("file").startswith("part-")


def get_folder_name(levels_up: int = 1) -> Column:
    """Return the name of the folder ``levels_up`` levels above the scanned file."""
    return url_decode(
        substring_index(substring_index("path", "/", -1 - levels_up), "/", 1)
    )


def url_decode(name: Column) -> Column:
    """Decode a percent-encoded path component."""
    decoded = F.url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)
