"""Pack document pieces into training sequences using shortest-pack-first histogram packing.

Based on Krell et al., "Efficient sequence packing without cross-contamination" (2021). The plan is
computed from the length histogram, whose size depends only on the sequence length. Each piece is
then assigned a position in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfwork.llm.settings import temporary_settings
from shelfwork.llm.texts import get_bytes_and_offsets
from shelfwork.llm.tokens import ID_TYPE, WORD_BATCH_BYTES
from shelfwork.operators.running import number_rows
from shelfwork.storage.scratch import materialize

# Pieces may include their token ids, which take more space than the source text.
_LARGE_ROW_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(WORD_BATCH_BYTES),
    "spark.sql.parquet.compression.codec": "zstd",
}


class PackingPattern(NamedTuple):
    """Layout of ``count`` sequences of ``used`` tokens: (length, repeats) runs, longest first."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, repeats: int, count: int) -> PackingPattern:
        """Return a pattern for ``count`` sequences with ``repeats`` more pieces of ``length``."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return PackingPattern(self.used + length * repeats, tuple(runs.items()), count)


def plan_patterns(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs with enough remaining capacity.

    Each length splits at most one pattern and creates at most two, so there are at most three
    patterns per length, regardless of the number of pieces.
    """
    empty = PackingPattern(0, (), 0)
    patterns: list[PackingPattern] = []
    for length, unassigned in sorted(histogram.items(), reverse=True):
        while unassigned and patterns and patterns[0].used + length <= max_length:
            shortest = heapq.heappop(patterns)
            assigned = min(unassigned, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, 1, assigned))
            if assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - assigned)
                )
            unassigned -= assigned
        # Only a new pack has enough capacity, so fill each one before starting the next.
        full_packs, remainder = divmod(unassigned, max_length // length)
        if full_packs:
            heapq.heappush(
                patterns, empty.extended(length, max_length // length, full_packs)
            )
        if remainder:
            heapq.heappush(patterns, empty.extended(length, remainder, 1))
    return sorted(patterns, reverse=True)


def pack_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Assign each piece a dense, 0-based ``sequence_id`` and a gapless ``offset`` in that sequence.

    Each piece must have a ``length`` between 1 and ``max_length``. Existing ``sequence_id`` and
    ``offset`` columns are replaced; all others are preserved. Pieces of equal length are ranked by
    row hash, so the result is deterministic, and duplicate rows get distinct positions. Empty
    input yields an empty DataFrame.
    """
    input_df = pieces.drop("sequence_id", "offset")
    with temporary_settings(pieces.sparkSession, _LARGE_ROW_CONF):
        hashed_pieces = materialize(
            input_df.select(
                "length", xxhash64("*").alias("luck"), struct("*").alias("piece")
            )
        )
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(hashed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )
    placements = _places(pieces.sparkSession, plan_patterns(histogram, max_length))

    # Split the n pieces of the most common length into roughly sqrt(n) chunks.
    chunk_id = shiftright(
        "luck", 63 - max(histogram.values(), default=0).bit_length() // 2
    )
    ranked = number_rows(
        hashed_pieces, "rank", group=["length"], order=["luck"], chunk=[chunk_id]
    )
    return (
        ranked.join(broadcast(placements), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def _places(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup table with one row per pattern run and the rank range of its pieces.

    For sequences of n tokens there are at most 3n patterns of at most sqrt(2n) runs.
    """
    rows, last_ranks, sequence_id = [], {}, 0
    for _, runs, count in patterns:
        offset = 0
        for length, repeats in runs:
            first_rank = last_ranks.get(length, 0) + 1
            last_ranks[length] = first_rank + count * repeats - 1
            rows.append(
                (length, first_rank, last_ranks[length], repeats, sequence_id, offset)
            )
            offset += length * repeats
        sequence_id += count
    names = [
        "length",
        "first_rank",
        "last_rank",
        "repeats",
        "first_sequence",
        "first_offset",
    ]
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))


def assemble_sequences(packed: DataFrame, max_length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: sequence_id, ``input_ids``, and its pieces' doc_ids and offsets.

    A sequence is padded to ``max_length`` unless its length is a power of two.
    """

    @arrow_udf("array<int>")
    def decode_ids(values: pa.Array) -> pa.Array:
        data, byte_offsets = get_bytes_and_offsets(values)
        return pa.ListArray.from_arrays(
            byte_offsets // ID_TYPE.itemsize, data.view("<i4")
        )

    piece = struct("offset", "doc_id", decode_ids("ids").alias("ids")).alias("piece")
    sequences = (
        packed.select("sequence_id", "length", piece)
        .groupBy("sequence_id")
        .agg(
            sort_array(collect_list("piece")).alias("pieces"),
            F.sum("length").alias("used"),
        )
    )
    padding = f"if(bit_count(used) = 1, 0, int({max_length} - used))"
    return sequences.selectExpr(
        "sequence_id",
        f"concat(flatten(pieces.ids), array_repeat({pad_id}, {padding})) AS input_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
