"""Assign each line of a dump to its record.

Parsing is stateful: a file starts with two header lines, ``Id:`` starts a record, and
``reviews:`` declares how many review lines follow. A file is too large for one task, so it is
split into blocks of lines. The first pass aggregates each block to one row and derives every
block's initial state from those rows. The second pass then processes all blocks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_first,
    col,
    collect_list,
    expr,
    last,
    lit,
    regexp_extract,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from shelfwork.functions.measures import zero_if_null
from shelfwork.functions.text import WHITESPACE_PATTERN, TOKEN_PATTERN, strip
from shelfwork.operators.running import preceding_rows_window

HEADER_LINES = 2

# A block spans 2 ** BLOCK_BITS line ids, so it contains at most that many lines.
BLOCK_BITS = 14

# Columns that uniquely identify a record and define dump order.
RECORD_KEY = ("file_name", "record_no")

_BLOCK_KEY = ("block", "segment", "file_name")

_RECORD_START_PATTERN = f"^(?:{WHITESPACE_PATTERN})?Id:"
_REVIEW_SUMMARY_PATTERN = rf"^(?:{WHITESPACE_PATTERN})?reviews:(?:{WHITESPACE_PATTERN})?{TOKEN_PATTERN}{WHITESPACE_PATTERN}(\d+){WHITESPACE_PATTERN}{TOKEN_PATTERN}{WHITESPACE_PATTERN}(\d+)(?!{TOKEN_PATTERN})"


def frame_lines(lines: DataFrame) -> DataFrame:
    """Assign each line to its record, dropping lines outside any record.

    ``lines`` has ``file_name``, ``line`` and a ``line_id`` that increases within the file, or
    within its ``segment`` if that column exists. The result has ``file_name``, ``record_no``
    and ``line_no`` (both 1-based within the file), the stripped ``text``, and an ``indented``
    flag. ``is_announced`` marks lines that a ``reviews:`` line declares to be reviews. Those lines
    and the ``reviews:`` line have ``reviews_left``, the number of declared review lines remaining.
    """
    marked_lines = _add_line_markers(lines)
    # A block's initial state row has a null line id, so it sorts first and seeds the running values.
    running_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy(asc_nulls_first("line_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    record_delta = expr(
        f"coalesce(records_before, int(opens_record AND line_no > {HEADER_LINES}))"
    )
    last_review = expr("coalesce(last_review_before, line_no + announced)")
    reviews_left = expr("IF(line_no <= last_review, int(last_review - line_no), NULL)")
    return (
        marked_lines.unionByName(
            _block_start_states(marked_lines), allowMissingColumns=True
        )
        .withColumn(
            "line_no", F.sum(expr("coalesce(lines_before, 1)")).over(running_window)
        )
        .withColumns(
            {
                "record_no": F.sum(record_delta).over(running_window),
                "last_review": last(last_review, ignorenulls=True).over(running_window),
            }
        )
        .filter("line_id IS NOT NULL AND record_no > 0")
        .select(
            *RECORD_KEY,
            "line_no",
            strip("line").alias("text"),
            col("line").startswith("   ").alias("indented"),
            reviews_left.alias("reviews_left"),
            expr("line_no <= last_review AND announced IS NULL AS is_announced"),
        )
    )


def record_texts(lines: DataFrame) -> DataFrame:
    """Concatenate the stripped, non-empty lines of each record, including malformed records."""
    return (
        frame_lines(lines)
        .filter("text != ''")
        .groupBy("record_no", "file_name")
        .agg(sort_array(collect_list(struct("line_no", "text"))).alias("lines"))
        .select(
            *RECORD_KEY,
            size("lines").cast("bigint").alias("line_count"),
            array_join("lines.text", "\n").alias("record"),
        )
    )


def _add_line_markers(lines: DataFrame) -> DataFrame:
    """Add stateless markers: whether a line starts a record, and how many reviews it declares.

    An ``Id:`` line declares -1, which ends any open range of review lines just before that line.
    """
    line = col("line")
    is_record_start = line.contains("Id:") & line.rlike(_RECORD_START_PATTERN)
    total, downloaded = (
        regexp_extract(line, _REVIEW_SUMMARY_PATTERN, n).try_cast("int") for n in (1, 2)
    )
    is_summary = line.contains("reviews:") & total.isNotNull()
    return lines.select(
        "file_name",
        "segment" if "segment" in lines.columns else lit(0).alias("segment"),
        shiftright("line_id", BLOCK_BITS).alias("block"),
        "line_id",
        "line",
        is_record_start.alias("opens_record"),
        when(is_record_start, -1).when(is_summary, downloaded).alias("announced"),
    )


def _block_start_states(marked_lines: DataFrame) -> DataFrame:
    """Compute each block's preceding line and record counts and last declared review line."""
    marker_line_id = "IF(announced IS NULL, NULL, line_id)"
    blocks = (
        marked_lines.groupBy(*_BLOCK_KEY)
        .agg(
            expr("sort_array(collect_list(line_id)) AS ids"),
            expr("collect_list(line_id) FILTER (WHERE opens_record) AS opening_ids"),
            expr(f"max({marker_line_id}) AS announcer"),
            expr(f"max_by(announced, {marker_line_id}) AS announced"),
        )
        .selectExpr(
            *_BLOCK_KEY,
            "size(ids) AS n_lines",
            "size(opening_ids) AS n_openings",
            f"transform(slice(ids, 1, {HEADER_LINES}), id -> array_contains(opening_ids, id))"
            " AS first_lines_open",
            "array_position(ids, announcer) + announced AS last_review",
        )
    )
    preceding_window = preceding_rows_window(["file_name"], ["segment", "block"])
    header_record_starts = expr(
        f"size(filter(first_lines_open, (opens, i) -> opens AND lines_before + i < {HEADER_LINES}))"
    )
    record_count = F.sum(col("n_openings") - header_record_starts)
    last_review = last(expr("lines_before + last_review"), ignorenulls=True)
    return blocks.withColumn(
        "lines_before", zero_if_null(F.sum("n_lines").over(preceding_window))
    ).select(
        *_BLOCK_KEY,
        "lines_before",
        zero_if_null(record_count.over(preceding_window)).alias("records_before"),
        last_review.over(preceding_window).alias("last_review_before"),
    )
