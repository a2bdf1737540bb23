"""Detect record boundaries in CSV files that are read in parallel.

A newline inside quotes does not end a record, so a task cannot find record boundaries from its
own split alone. However, they depend only on the parity of the preceding quote count. Lines are
grouped into blocks, and a running sum over the blocks gives that parity. Only blocks containing
a header or a multiline record are shuffled, to drop the header and reassemble the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    expr,
    get,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    shiftright,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shelfwork.functions.barriers import pushdown_barrier
from shelfwork.functions.csv import split_line
from shelfwork.functions.measures import zero_if_null
from shelfwork.functions.text import null_if_empty
from shelfwork.operators.running import aggregate_preceding, preceding_rows_window
from shelfwork.quality.constraints import require_no_violations
from shelfwork.storage.scratch import materialize

# A block holds at most 2 ** BLOCK_BITS lines of one split.
BLOCK_BITS = 12

_BLOCK_KEY = ["path", "split_start", "block"]


def has_odd_quotes(line_col: str) -> Column:
    """Check whether a line has an odd quote count, i.e. opens or closes a multiline field."""
    return (octet_length(line_col) - octet_length(replace(line_col, lit('"')))) % 2 == 1


def extract_data_records(scanned_df: DataFrame) -> DataFrame:
    """Return the text of each CSV ``record`` in the output of ``scan_text``, excluding headers."""
    quote_parity = has_odd_quotes("value").cast("int").alias("toggles")
    line_no = monotonically_increasing_id().alias("line_no")
    lines = materialize(
        scanned_df.select("path", "split_start", "value", quote_parity, line_no)
    )
    lines = lines.withColumn("block", shiftright("line_no", BLOCK_BITS))
    irregular_blocks = _find_irregular_blocks(lines)

    block_running_sum = F.sum("toggles").over(
        preceding_rows_window(_BLOCK_KEY, ["line_no"])
    )
    # A multiline record starts and ends on lines with odd quote counts. Other lines are one record each.
    record_key_sql = "IF(before % 2 = 1 OR toggles = 1, -1 - before DIV 2, line_no)"
    sorted_lines_sql = (
        "sort_array(collect_list(struct(split_start, line_no, value))).value"
    )
    reassembled_df = (
        lines.join(irregular_blocks, _BLOCK_KEY)
        .withColumn(
            "before", zero_if_null("toggles_before") + zero_if_null(block_running_sum)
        )
        .groupBy("path", expr(record_key_sql))
        .agg(
            array_join(expr(sorted_lines_sql), "\n").alias("record"),
            expr(
                "bool_or(toggles_before IS NULL AND line_no = first_line) AS is_header"
            ),
        )
    )
    single_line_df = lines.join(irregular_blocks, _BLOCK_KEY, "left_anti").selectExpr(
        "value AS record"
    )
    return single_line_df.union(
        reassembled_df.filter("NOT is_header").select("record")
    ).filter("record != ''")


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``extract_data_records`` output by field position. Malformed records fail the read."""
    fields = col("fields")
    raw_values = [
        null_if_empty(get(fields, position)) for position in range(len(schema))
    ]
    values = [
        raw_value.try_cast(field.dataType)
        for raw_value, field in zip(raw_values, schema)
    ]
    is_valid = size(fields) == len(schema)
    for raw_value, value in zip(raw_values, values):
        is_valid &= raw_value.isNull() | value.isNotNull()
    parse_error = raise_error(
        concat(lit("[MALFORMED_RECORD] "), left("record", lit(200)))
    )
    row = struct(*(value.alias(field.name) for value, field in zip(values, schema)))
    return records.select(
        "record", pushdown_barrier(split_line(col("record")).alias("fields"))
    ).select(inline(array(when(is_valid, row).otherwise(parse_error))))


def _find_irregular_blocks(lines: DataFrame) -> DataFrame:
    """Return the blocks that contain a header or part of a multiline record.

    ``toggles_before`` is null for the first block of each file.
    """
    blocks = materialize(
        lines.groupBy(_BLOCK_KEY).agg(
            F.sum("toggles").alias("toggles"), F.min("line_no").alias("first_line")
        )
    )
    file_totals = blocks.groupBy("path").agg(F.sum("toggles").alias("toggles"))
    require_no_violations(
        file_totals.filter("toggles % 2 = 1").select("path"),
        "some files end within quotes",
    )
    running_totals = aggregate_preceding(
        blocks,
        "toggles_before",
        F.sum,
        col("toggles"),
        group=["path"],
        order=["split_start", "block"],
        chunk=[col("split_start")],
    )
    is_irregular = "toggles_before IS NULL OR toggles_before % 2 = 1 OR toggles > 0"
    return materialize(running_totals.filter(is_irregular).drop("toggles"))
