"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs by at most one bit, and matches once that bit is treated as a wildcard. Each segment
is therefore indexed both unchanged and with a wildcard at each bit position, so that an equi-join
finds all candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, isnull, struct

from shelfwork.graph.groups import connected_components
from shelfwork.llm.arrays import lengths_to_offsets, segment_positions
from shelfwork.llm.documents import apply_keep_decisions, row_key
from shelfwork.llm.span_hashes import xxh64_spans
from shelfwork.llm.texts import lower_ascii, get_bytes_and_offsets, make_text_udf
from shelfwork.storage.scratch import materialize, tidies_scratch

SEED = 42

# Fingerprints that share a segment value are joined in tiles of roughly this size.
TILE_SIZE = 1024

# Tile pairs with at most this many candidate pairs are prefiltered in the join.
SMALL_PRODUCT = 256


@tidies_scratch
def near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return doc_id, row_key, ``fingerprint``, ``component_id`` and ``keeper`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest doc_id in the connected component, and ``keeper`` is that document's row key. Null ids
    sort last. Duplicate input rows each produce an output row, other columns are ignored, and empty
    input produces empty output.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs_df.select("doc_id", row_key("text"), fingerprint)
    )
    edges_df = materialize(
        spanning_links(fingerprints_df.select("fingerprint").distinct(), max_distance)
    )
    labels_df = materialize(
        connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    )
    labeled_df = fingerprints_df.join(labels_df, "fingerprint", "left")
    members_df = materialize(
        labeled_df.withColumn("label", coalesce("label", "fingerprint"))
    )
    min_row_key = F.min(struct(isnull("doc_id"), "row_key"))["row_key"]
    canonical_df = materialize(
        members_df.groupBy("label").agg(min_row_key.alias("keeper"))
    )
    return members_df.join(canonical_df, "label").selectExpr(
        "doc_id", "row_key", "fingerprint", "keeper.doc_id AS component_id", "keeper"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the ``near_duplicate_groups``."""
    groups_df = near_duplicate_groups(docs_df, shingle_words, max_distance)
    decisions_df = groups_df.selectExpr("row_key", "row_key = keeper AS kept")
    return apply_keep_decisions(docs_df, row_key("text"), decisions_df)


def simhash(text: Column | str, shingle_words: int) -> Column:
    """Compute a 64-bit SimHash fingerprint over the full text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and the words of a shingle are joined by a single space. A text with too few words
    is treated as one shingle. Null text and text with no words have a fingerprint of zero.
    """
    return make_text_udf(partial(_fingerprints, shingle_words=shingle_words), "bigint")(
        text
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    normalized, word_starts, word_counts = _normalize_whitespace(lower_ascii(texts))
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = word_counts - widths + (word_counts > 0)
    text_idx, positions = segment_positions(shingle_counts)
    word_idx = lengths_to_offsets(word_counts)[text_idx] + positions
    starts = word_starts[word_idx]
    ends = word_starts[word_idx + widths[text_idx]] - 1
    bit_counts = _bit_counts(
        xxh64_spans(normalized, starts, ends, SEED), shingle_counts
    )
    majority_bits = bit_counts > shingle_counts[:, None] // 2
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def _normalize_whitespace(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words, the word offsets and the word count per text."""
    data, offsets = get_bytes_and_offsets(texts)
    data = np.insert(data, offsets[1:], ord(" "))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_word_end = np.append(False, in_word[:-1] & ~in_word[1:])
    word_ends = np.flatnonzero(is_word_end)
    data[word_ends] = ord(" ")
    normalized = data[in_word | is_word_end]
    word_counts = np.diff(np.searchsorted(word_ends, offsets + np.arange(len(offsets))))
    return (
        normalized,
        np.append(0, np.flatnonzero(normalized == ord(" ")) + 1),
        word_counts,
    )


def _bit_counts(hashes: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Count the set bits at each position for each run of hashes, least significant bit first.

    Each addition counts eight bit positions in separate byte lanes, so hashes are summed in chunks
    of at most 255 to avoid overflow.
    """
    chunk_counts = -(-run_lengths // 255)
    run_idx, chunk_idx = segment_positions(chunk_counts)
    starts = lengths_to_offsets(run_lengths)[run_idx] + 255 * chunk_idx
    lane_sums = [
        np.add.reduceat(hashes >> bit & 0x0101010101010101, starts) for bit in range(8)
    ]
    chunk_sums = np.stack(
        [lanes.view(np.uint8) for lanes in lane_sums], axis=1
    ).reshape(-1, 64)
    prefix_sums = np.vstack(
        [np.zeros(64, np.int64), chunk_sums.cumsum(axis=0, dtype=np.int64)]
    )
    return np.diff(prefix_sums[lengths_to_offsets(chunk_counts)], axis=0)


def spanning_links(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return (node, target) edges spanning each near-duplicate component of distinct fingerprints.

    Skewed segment values are salted into tiles, and each tile pair is verified independently.
    Tasks emit a spanning forest of their verified matches rather than every pair in a group.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    num_segments = max_distance // 2 + 1
    bit_offsets = [64 * segment // num_segments for segment in range(num_segments + 1)]
    variants_df = _tiles(fingerprints_df, bit_offsets).selectExpr(
        "*", "explode(array_append(sequence(low, high - 1), -1)) AS wildcard"
    )
    # -1 means no wildcard. Otherwise, only tiles that differ at the wildcard bit need to be joined.
    signatures_df = variants_df.selectExpr(
        "low",
        "wildcard",
        "if(wildcard < 0, value, value & ~shiftleft(1L, wildcard)) AS signature",
        "value",
        "tile",
        "members",
    )
    join_keys = ["low", "wildcard", "signature"]
    left_df = signatures_df.filter("value = signature").selectExpr(
        *join_keys, "tile AS left_tile", "members AS ours"
    )
    right_df = signatures_df.filter("wildcard < 0 OR value != signature").selectExpr(
        *join_keys, "tile AS right_tile", "members AS theirs"
    )
    may_match = expr(
        f"size(ours) * size(theirs) > {SMALL_PRODUCT} OR exists(ours,"
        f" a -> exists(theirs, b -> bit_count(a ^ b) BETWEEN 1 AND {max_distance}))"
    )
    candidates_df = (
        left_df.join(right_df, join_keys)
        .filter("wildcard >= 0 OR left_tile <= right_tile")
        .filter(may_match)
    )
    verify = partial(_verified_forest, max_distance=max_distance)
    repartitioned_df = candidates_df.repartition(
        *join_keys, "left_tile", "right_tile"
    ).select("ours", "theirs")
    return repartitioned_df.mapInArrow(verify, "node bigint, target bigint").distinct()


def _tiles(fingerprints_df: DataFrame, bit_offsets: list[int]) -> DataFrame:
    """Group fingerprints into tiles whose ``members`` share ``value`` in bits ``[low, high)``."""
    segment_exprs = [
        f"struct({low} AS low, {high} AS high,"
        f" fingerprint & shiftleft(shiftrightunsigned(-1L, {64 - high + low}), {low}) AS value)"
        for low, high in pairwise(bit_offsets)
    ]
    segments_df = fingerprints_df.selectExpr(
        "fingerprint", f"inline(array({', '.join(segment_exprs)}))"
    )
    skewed_df = materialize(
        segments_df.groupBy("low", "value").count().filter(col("count") > TILE_SIZE)
    )
    salt = expr(
        f"int(pmod(xxhash64(fingerprint), coalesce(count DIV {TILE_SIZE}, 0) + 1))"
    )
    return materialize(
        segments_df.join(skewed_df, ["low", "value"], "left")
        .groupBy("low", "high", "value", salt.alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )


def _verified_forest(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for left_tile, right_tile in zip(batch["ours"], batch["theirs"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.nonzero(distances <= max_distance)
            pairs = np.stack([left[left_idx], right[right_idx]])
            edges.append(
                _star_forest(pairs) if len(left_idx) > len(left) + len(right) else pairs
            )
        yield pa.record_batch(list(_star_forest(np.hstack(edges))), ["node", "target"])


def _star_forest(edges: np.ndarray) -> np.ndarray:
    """Return a (2, n) array of edges from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
