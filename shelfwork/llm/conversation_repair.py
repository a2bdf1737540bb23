"""Detect quality issues in chat transcripts and repair them with minimum-cost edits.

Conversations are repaired in segments of bounded size, and nearly all fit in a single segment. For
longer ones, each segment is first reduced to its state transition costs. The minimum-cost path
through those determines the boundary states, so segments can be repaired independently while the
combined repair remains optimal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    rtrim,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfwork.llm.role_alignment import (
    END,
    OTHER,
    OUTSIDE,
    UNUSABLE,
    Aligner,
    EditCosts,
    best_path_states,
)
from shelfwork.llm.texts import WHITE_SPACE
from shelfwork.operators.joins import null_safe_semi_join, null_safe_anti_join
from shelfwork.operators.repeats import flag_duplicates
from shelfwork.operators.running import RUN_BITS, aggregate_preceding
from shelfwork.storage.scratch import materialize, tidies_scratch

# A segment exceeds this size by at most one row. Row size is text bytes plus ROW_OVERHEAD_BYTES.
SEGMENT_BYTES = 1 << 22
ROW_OVERHEAD_BYTES = 256

FAULTS = ("blank", "duplicate", "truncated")
METRICS = ("gaps", *FAULTS, "illegal", "cost")

_SORT_COLUMNS = ("turn", "role", "text")
_MOVES_SCHEMA = "array<struct<source: int, target: int, cost: bigint, order: int>>"
_EDITS_SCHEMA = "struct<cost: bigint, audit: string, turns: array<struct<place: int, role: string>>>"


@tidies_scratch
def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Repair conversations given as (conv_id, turn, role, text) rows. Return one row per segment.

    The result has conv_id, ``segment`` (ascending), ``is_whole`` (true if the conversation was not
    split), the repaired ``turns`` as role and text, and these metrics, which are additive across
    a conversation's segments:

    - ``gaps``: count of missing turn numbers between the first and last turn.
    - ``blank``, ``duplicate``, ``truncated``: counts of rows that are only whitespace, repeat an
      earlier row's role and text, or do not end in one of ``.!?``. Only the first match counts.
    - ``illegal``: count of role transitions other than system-user, user-assistant and
      assistant-user.
    - ``cost`` and ``audit``: the cost and edit script of the cheapest repair that leaves either
      nothing, or an optional system turn followed by user-assistant pairs. The script uses the
      initials of Keep, Rerole, Delete and Insert, and ties go to the lexicographically smallest
      script. Blank and duplicate rows are always deleted, and inserted turns have empty text.

    Roles are identified by their first letter. Rows are ordered by turn (nulls first), role and
    text. A null role or text is treated as empty, rows with a null id form one conversation, and
    a repeated row is a duplicate. Other columns are ignored. Empty input returns no rows.
    """
    aligner = Aligner(costs)
    rows = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "ifnull(role, '') AS role",
        "ifnull(text, '') AS text",
    )
    sizes = rows.groupBy("conv_id").agg(F.sum(_row_bytes()).alias("size"))
    oversized = materialize(sizes.where(col("size") > SEGMENT_BYTES))
    if oversized.isEmpty():
        return _repair_segments(_single_segment_conversations(rows), aligner)
    unsplit = _single_segment_conversations(
        null_safe_anti_join(rows, oversized, ["conv_id"])
    )
    split = _split_long_conversations(
        null_safe_semi_join(rows, oversized, ["conv_id"]), aligner
    )
    return _repair_segments(unsplit.unionByName(split), aligner)


def repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode repaired segments into (conv_id, turn, role, text) rows, numbering turns from 0."""
    segment_window = Window.partitionBy("conv_id").orderBy("segment")
    offsets = (
        segments.where("NOT is_whole")
        .select("conv_id", "segment", size("turns").alias("size"))
        .withColumn("offset", F.sum("size").over(segment_window) - col("size"))
    )
    split = _join_by_segment(segments.where("NOT is_whole"), offsets)
    return (
        segments.where("is_whole")
        .unionByName(split, allowMissingColumns=True)
        .selectExpr("conv_id", "offset", "posexplode(turns) AS (place, repaired)")
        .selectExpr("conv_id", "ifnull(offset, 0) + place AS turn", "repaired.*")
    )


def repair_report(segments: DataFrame) -> DataFrame:
    """Return one row per conversation with its metrics, audit and ``repaired_sha256``.

    The SHA-256 covers the repaired turns formatted as ``role:text`` lines. Partial digests cannot
    be merged, so all segments of a conversation are streamed through one task in order.
    """
    lines = expr(
        r"array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\n')"
    )
    columns = ["conv_id", *METRICS, "audit"]
    unsplit = segments.where("is_whole").select(
        *columns, sha2(lines, 256).alias("repaired_sha256")
    )
    split = segments.where("NOT is_whole").select(
        *columns, lines.alias("lines"), "segment"
    )
    ordered = (
        split.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .drop("segment")
    )
    return unsplit.union(
        ordered.mapInArrow(_merge_segments, unsplit.schema.toNullable())
    )


def _row_bytes() -> Column:
    return octet_length("text") + ROW_OVERHEAD_BYTES


def _single_segment_conversations(rows: DataFrame) -> DataFrame:
    """Build one segment per conversation. Both windows and the aggregation share one shuffle."""
    turn_window = Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS)
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    indexed = rows.repartition("conv_id").withColumns(
        {
            "place": row_number().over(turn_window),
            "previous": lag(struct("turn", "role")).over(turn_window),
        }
    )
    flagged = indexed.withColumn("is_repeat", row_number().over(duplicate_window) > 1)
    return _aggregate_segments(flagged, "conv_id").withColumns(
        {
            "segment": lit(0).cast("bigint"),
            "is_whole": lit(True),
            "symbols": concat("symbols", lit(END)),
            "first_state": lit(OUTSIDE),
            "last_state": lit(OUTSIDE),
        }
    )


def _split_long_conversations(rows: DataFrame, aligner: Aligner) -> DataFrame:
    """Split long conversations into segments, each with its start and end state."""
    segments = materialize(
        _aggregate_segments(_assign_segments(rows), "conv_id", "segment")
    )
    segment_keys = segments.select("conv_id", "segment")
    is_last = col("segment") == F.max("segment").over(Window.partitionBy("conv_id"))
    end_marker = when(is_last, END).otherwise("").alias("ending")
    terminated = _join_by_segment(segments, segment_keys.select("*", end_marker))
    terminated = terminated.withColumn("symbols", concat("symbols", "ending")).drop(
        "ending"
    )

    def find_boundary_states(steps: list[list[dict]]) -> list[int]:
        moves = [[tuple(move.values()) for move in step] for step in steps]
        return [OUTSIDE, *best_path_states(moves, OUTSIDE, OUTSIDE), OUTSIDE]

    transitions = _make_row_udf(lambda: aligner.as_one_step, _MOVES_SCHEMA)(
        "symbols"
    ).alias("moves")
    states = (
        terminated.select("conv_id", "segment", transitions)
        .groupBy("conv_id")
        .agg(sort_array(collect_list(struct("segment", "moves"))).alias("steps"))
        .withColumn(
            "states",
            _make_row_udf(lambda: find_boundary_states, "array<int>")("steps.moves"),
        )
        .selectExpr(
            "conv_id",
            "inline(transform(steps, (step, n) ->"
            " struct(step.segment, states[n] AS first_state, states[n + 1] AS last_state)))",
        )
    )
    return _join_by_segment(terminated, materialize(states)).withColumn(
        "is_whole", lit(False)
    )


def _assign_segments(rows: DataFrame) -> DataFrame:
    """Add ``segment`` and the window columns of ``_single_segment_conversations`` at any scale."""
    # A unique id lets the sort split even a run of identical rows across partitions.
    with_ids = materialize(rows.withColumn("place", monotonically_increasing_id()))
    ordered = with_ids.sort("conv_id", *_SORT_COLUMNS, "place")
    indexed = materialize(ordered.withColumn("place", monotonically_increasing_id()))

    content_hash = sha2(to_json(struct("conv_id", "role", "text")), 256).alias(
        "content"
    )
    metadata = indexed.select(
        "conv_id", "place", "turn", "role", content_hash, _row_bytes().alias("size")
    )
    metadata = flag_duplicates(materialize(metadata), ["content"], ["place"])
    window_args = {
        "group": ["conv_id"],
        "order": ["place"],
        "chunk": [shiftright("place", RUN_BITS)],
    }
    metadata = materialize(
        aggregate_preceding(metadata, "offset", F.sum, col("size"), **window_args)
    )
    metadata = aggregate_preceding(
        metadata, "previous", F.max, struct("place", "turn", "role"), **window_args
    )
    segment = f"ifnull(offset, 0) DIV {SEGMENT_BYTES} AS segment"
    return indexed.join(
        metadata.selectExpr("place", "previous", "is_repeat", segment), "place"
    )


def _aggregate_segments(rows: DataFrame, *segment: str) -> DataFrame:
    """Aggregate each segment into pre-repair metrics, sorted ``rows`` and their ``symbols``."""
    last_char = substring(rtrim("text", lit(WHITE_SPACE.decode())), -1, 1)
    fault = (
        "CASE WHEN last_sign = '' THEN 'blank' WHEN is_repeat THEN 'duplicate'"
        " WHEN last_sign NOT IN ('.', '!', '?') THEN 'truncated' END AS fault"
    )
    role_initial = f"IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{OTHER}')"
    symbol = (
        f"CASE WHEN fault IS NULL THEN {role_initial} WHEN fault = 'truncated' THEN upper({role_initial})"
        f" ELSE '{UNUSABLE}' END AS symbol"
    )
    role_transition = "left(previous.role, 1) || left(role, 1)"
    return (
        rows.withColumn("last_sign", last_char)
        .selectExpr("*", fault)
        .groupBy(*segment)
        .agg(
            expr("sum(IF(turn > previous.turn, turn - 1 - previous.turn, 0)) AS gaps"),
            *(count_if(col("fault") == name).alias(name) for name in FAULTS),
            expr(f"count_if({role_transition} NOT IN ('su', 'ua', 'au')) AS illegal"),
            expr(
                f"sort_array(collect_list(struct(place, role, text, {symbol}))) AS rows"
            ),
        )
        .withColumn("symbols", array_join("rows.symbol", ""))
    )


def _repair_segments(segments: DataFrame, aligner: Aligner) -> DataFrame:
    """Compute and apply each segment's edits, sending symbols rather than text to Python.

    Edits are cached per batch because most conversations have the same symbol sequence.
    """
    edit_udf = _make_row_udf(lambda: cache(aligner.edit), _EDITS_SCHEMA)
    turn_expr = (
        "struct(ifnull(turn.role, get(rows, turn.place).role) AS role,"
        " ifnull(get(rows, turn.place).text, '') AS text)"
    )
    return segments.withColumn(
        "edits", edit_udf("symbols", "first_state", "last_state")
    ).selectExpr(
        "conv_id",
        "segment",
        "is_whole",
        f"transform(edits.turns, turn -> {turn_expr}) AS turns",
        *METRICS[:-1],
        "edits.cost",
        "edits.audit",
    )


def _make_row_udf(
    func_factory: Callable[[], Callable], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies a row function, created once per batch by ``func_factory``."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def map_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func_factory(), *(column.to_pylist() for column in columns)), arrow_type
        )

    return map_rows


def _join_by_segment(segments: DataFrame, details: DataFrame) -> DataFrame:
    renamed = details.withColumnsRenamed(
        {"conv_id": "other_id", "segment": "other_segment"}
    )
    join_condition = expr("conv_id <=> other_id AND segment = other_segment")
    return segments.join(renamed, join_condition).drop("other_id", "other_segment")


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (batch.schema, *row.values()) for batch in batches for row in batch.to_pylist()
    )
    for (schema, conv_id), segments in groupby(rows, itemgetter(0, 1)):
        totals, audits, digest, separator = [0] * len(METRICS), [], hashlib.sha256(), ""
        for _, _, *metrics, audit, lines in segments:
            totals = [total + metric for total, metric in zip(totals, metrics)]
            audits.append(audit)
            if lines:
                digest.update((separator + lines).encode())
                separator = "\n"
        values = [conv_id, *totals, "".join(audits), digest.hexdigest()]
        report = pa.record_batch([[value] for value in values], schema)
        yield report.rename_columns({"lines": "repaired_sha256"})
