"""Exact substring deduplication across documents using sharded suffix arrays.

A *window* is a substring of the minimum match length. Spark shuffles identical windows to the same
shard. They are adjacent in that shard's suffix array, which is used to find the first document that
contains each window.

Windows are routed by their *anchor* (minimizer): the minimum hash of their fixed-length substrings,
which is the same for identical windows. Anchors that occur in only one document are dropped. Every
other anchor is assigned an *owner* (the ``home`` column), one of the document sections containing
it. Adjacent windows usually have the same owner, so a copied passage is shuffled as a unit, and
identical passages are sent only once. Hashes are used only for routing; matches are always
determined by comparing bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from shelfwork.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    ngram_hashes,
    mix64,
    segment_positions,
    sliding_minima,
)
from shelfwork.llm.documents import total_bytes
from shelfwork.llm.settings import eager_shuffle_cleanup
from shelfwork.llm.shards import BLOCK_BYTES, SHARD_RECORDS, ShardedLookup, count_parts
from shelfwork.llm.suffix_sorting import suffix_array
from shelfwork.llm.texts import get_bytes_and_offsets
from shelfwork.storage.scratch import materialize, tidies_scratch

# Maximum number of windows per piece of a long document, per section and per passage.
PIECE_WINDOWS = 1 << 20
SECTION_WINDOWS = 1 << 9
PASSAGE_WINDOWS = 1 << 10

# Skew threshold: an owner that is assigned more bytes than this is split.
CROWDED_BYTES = 1 << 18

# Target passage bytes per suffix array, measured before passages are deduplicated.
SHARD_BYTES = 4 << 20

# ``claim`` is 2 * section id, plus 1 if the anchor occurs in multiple documents of the block.
_ANCHOR_REQUEST_DTYPE = np.dtype([("anchor", "u4"), ("claim", "u4")])
_NO_OWNER = -1
_PASSAGES_SCHEMA = "doc_id bigint, content bigint, start bigint, data binary, home int"
_FIRST_OCCURRENCES_SCHEMA = (
    "home int, passage bigint, offset bigint, windows bigint, first_id bigint"
)
_DEDUPED_TEXT_SCHEMA = (
    "struct<spans: array<struct<start: bigint, end: bigint>>, kept: binary>"
)


def remove_repeated_passages(docs_df: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return doc_id, n_bytes, the removed ``spans`` and the ``kept`` bytes for each document.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also
    occurs in a document with a smaller id. Spans are maximal ``[start, end)`` byte ranges and may
    split a multi-byte character. Null text is treated as empty, and texts are searched in full
    regardless of length. Rows with the same id do not affect each other, and rows with a null id
    are excluded from matching and keep all their bytes. Other columns are ignored, and empty input
    produces empty output.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS content",
        "binary(ifnull(text, '')) AS data",
    )
    with eager_shuffle_cleanup(docs_df.sparkSession):
        matches_df = _find_duplicate_spans(
            texts.filter("doc_id IS NOT NULL"), min_bytes
        )
    deduped_text = arrow_udf(_remove_spans, _DEDUPED_TEXT_SCHEMA)("data", "matches")
    return (
        texts.join(matches_df, ["doc_id", "content"], "left")
        .select(
            "doc_id",
            octet_length("data").cast("bigint").alias("n_bytes"),
            deduped_text.alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )


@tidies_scratch
def _find_duplicate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return the sorted spans that also occur in earlier documents, per document with a match."""
    pieces_df = (
        texts.filter(octet_length("data") >= width)
        .selectExpr(
            "*",
            f"explode(sequence(0L, length(data) - {width}, {PIECE_WINDOWS})) AS start",
        )
        .withColumn(
            "data", expr(f"substr(data, start + 1, {PIECE_WINDOWS + width - 1})")
        )
    )
    passages_df = _split_skewed_owners(
        _find_shared_passages(pieces_df, width, width // 2), width
    )
    num_shards = count_parts(
        texts.sparkSession, total_bytes(passages_df, "data"), SHARD_BYTES
    )
    passage_hash = xxhash64("data").alias("passage")
    first_occurrences_df = (
        passages_df.groupBy("home", "data")
        .agg(F.min("doc_id").alias("doc_id"))
        .select(
            "*", passage_hash, pmod(xxhash64("home"), lit(num_shards)).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_first_occurrences(shard, width),
            _FIRST_OCCURRENCES_SCHEMA,
        )
    )
    span = expr(
        f"struct(start + offset AS start, start + offset + windows + {width - 1} AS end)"
    )
    return materialize(
        passages_df.select("doc_id", "content", "start", "home", passage_hash)
        .join(first_occurrences_df, ["home", "passage"])
        .filter("first_id < doc_id")
        .groupBy("doc_id", "content")
        .agg(sort_array(collect_set(span)).alias("matches"))
    )


def _find_shared_passages(
    pieces_df: DataFrame, width: int, anchor_length: int
) -> DataFrame:
    """Find runs of consecutive windows with the same owner, using anchors of the given length."""
    spark = pieces_df.sparkSession
    num_bytes = total_bytes(pieces_df, "data")
    estimated_anchors = 2 * num_bytes / (width - anchor_length + 2)
    open_block = partial(_AnchorLookupBlock, width=width, anchor_length=anchor_length)
    lookup = ShardedLookup(
        open_block,
        _assign_anchor_owners,
        _combine_anchor_requests,
        _ANCHOR_REQUEST_DTYPE,
        np.dtype("i4"),
        _PASSAGES_SCHEMA,
    )
    num_blocks = count_parts(spark, num_bytes, BLOCK_BYTES)
    num_shards = count_parts(spark, estimated_anchors, SHARD_RECORDS)
    return materialize(lookup.run(pieces_df, num_blocks, num_shards))


def _split_skewed_owners(passages_df: DataFrame, width: int) -> DataFrame:
    """Reassign the passages of skewed owners, using full windows as anchors.

    A line shared by many documents sends all of its different surrounding contexts to one owner.
    After reassignment, an owner only receives windows that occur in its own section, regardless of
    their frequency.
    """
    owner_sizes_df = passages_df.groupBy("home").agg(
        F.sum(octet_length("data")).alias("bytes")
    )
    skewed_df = materialize(
        owner_sizes_df.filter(col("bytes") > CROWDED_BYTES).select("home")
    )
    if skewed_df.isEmpty():
        return passages_df
    reassigned_df = _find_shared_passages(
        passages_df.join(skewed_df, "home", "left_semi").drop("home"), width, width
    )
    return passages_df.join(skewed_df, "home", "left_anti").unionByName(reassigned_df)


class _AnchorLookupBlock:
    """A block of document pieces that looks up the owner of each of its anchors."""

    def __init__(self, pieces: pa.Table, width: int, anchor_length: int):
        self._pieces, self._width = pieces, width
        self._data, self._bounds = get_bytes_and_offsets(pieces["data"])
        hashes = ngram_hashes(self._data, anchor_length)
        anchors = sliding_minima(hashes, width - anchor_length + 1)
        self._firsts, self._windows = _find_window_runs(anchors, self._bounds, width)
        self.keys, self._inverse = np.unique(
            mix64(anchors[self._firsts]), return_inverse=True
        )

        piece_idx, doc_offsets = self._locate(self._firsts)
        doc_ids = pieces["doc_id"].to_numpy()[piece_idx]
        section_ids = (
            mix64(doc_ids.view(np.uint64)).astype(np.uint32)
            + doc_offsets // SECTION_WINDOWS
        )
        claims = np.full(len(self.keys), np.iinfo(np.uint32).max, np.uint32)
        np.minimum.at(claims, self._inverse, (2 * section_ids).astype(np.uint32))
        sample_doc_ids = np.empty(len(self.keys), np.int64)
        sample_doc_ids[self._inverse] = doc_ids
        claims[self._inverse[sample_doc_ids[self._inverse] != doc_ids]] |= 1
        self.questions = np.rec.fromarrays(
            [self.keys.astype(np.uint32), claims], dtype=_ANCHOR_REQUEST_DTYPE
        )

    def finish(self, responses: np.ndarray) -> pa.Table:
        owners = responses[self._inverse]
        is_shared = owners != _NO_OWNER
        owners = owners[is_shared]
        run_starts = self._firsts[is_shared]
        run_lengths = self._windows[is_shared]
        is_boundary = np.ones(len(owners), bool)
        is_boundary[1:] = (owners[1:] != owners[:-1]) | (
            run_starts[1:] != (run_starts + run_lengths)[:-1]
        )
        boundaries = np.flatnonzero(is_boundary)
        owners = owners[boundaries]
        run_starts = run_starts[boundaries]
        run_lengths = np.add.reduceat(run_lengths, boundaries)

        run_idx, chunk_idx = segment_positions(-(-run_lengths // PASSAGE_WINDOWS))
        starts = run_starts[run_idx] + chunk_idx * PASSAGE_WINDOWS
        ends = (
            np.minimum(starts + PASSAGE_WINDOWS, (run_starts + run_lengths)[run_idx])
            + self._width
            - 1
        )
        data = self._data.tobytes()
        passages = [
            data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        piece_idx, doc_offsets = self._locate(starts)
        return pa.table(
            {
                "doc_id": self._pieces["doc_id"].take(piece_idx),
                "content": self._pieces["content"].take(piece_idx),
                "start": doc_offsets,
                "data": pa.array(passages, pa.binary()),
                "home": owners[run_idx],
            }
        )

    def _locate(self, block_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each byte offset in the block to its piece index and its offset in the document."""
        piece_idx = np.searchsorted(self._bounds, block_offsets, "right") - 1
        return (
            piece_idx,
            block_offsets
            - self._bounds[piece_idx]
            + self._pieces["start"].to_numpy()[piece_idx],
        )


def _combine_anchor_requests(requests: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Merge requests into one per anchor, flagged as shared if multiple blocks requested it."""
    combined = requests[starts]
    is_shared = np.diff(starts, append=len(requests)) > 1
    combined["claim"] = np.minimum.reduceat(requests["claim"], starts) | is_shared
    return combined


def _assign_anchor_owners(requests: np.ndarray) -> np.ndarray:
    """Assign each anchor its smallest section id, if it may occur in more than one document."""
    _, inverse, counts = np.unique(
        requests["anchor"], return_inverse=True, return_counts=True
    )
    claims = np.ascontiguousarray(requests["claim"])
    owners = np.full(len(counts), np.iinfo(np.int32).max, np.int32)
    np.minimum.at(owners, inverse, (claims >> 1).astype(np.int32))
    is_shared = counts > 1
    is_shared[inverse[claims & 1 == 1]] = True
    owners[~is_shared] = _NO_OWNER
    return owners[inverse]


def _find_first_occurrences(passages: pa.Table, width: int) -> pa.Table:
    """Return runs of windows in a shard's passages, with the smallest doc_id containing them."""
    data, offsets = get_bytes_and_offsets(passages["data"])
    text = np.insert(data, offsets[1:], 0)
    ends = offsets[1:] + np.arange(len(passages))
    starts = np.append(0, ends[:-1] + 1)
    passage_idx = np.repeat(
        np.arange(len(passages), dtype=np.int32), np.diff(offsets) + 1
    )

    # End each passage with a sentinel smaller than any byte, so no repeat runs through all of them.
    symbols = text.astype(np.uint16) + 1
    symbols[ends] = 0
    suffixes = suffix_array(symbols)
    suffixes = suffixes[suffixes + width <= ends[passage_idx[suffixes]]]
    group_starts = np.flatnonzero(_differs_from_previous(text, suffixes, width))
    min_doc_ids = np.minimum.reduceat(
        passages["doc_id"].to_numpy()[passage_idx[suffixes]], group_starts
    )
    first_ids = np.zeros(len(text), np.int64)
    first_ids[suffixes] = np.repeat(
        min_doc_ids, np.diff(group_starts, append=len(suffixes))
    )

    run_starts, run_lengths = _find_window_runs(
        first_ids, np.append(starts, len(text)), width + 1
    )
    run_passage_idx = passage_idx[run_starts]
    return pa.table(
        {
            "home": passages["home"].take(run_passage_idx),
            "passage": passages["passage"].take(run_passage_idx),
            "offset": run_starts - starts[run_passage_idx],
            "windows": run_lengths,
            "first_id": first_ids[run_starts],
        }
    )


def _differs_from_previous(
    text: np.ndarray, suffixes: np.ndarray, width: int
) -> np.ndarray:
    """Return whether each suffix differs from the previous one in its first ``width`` bytes."""
    words = sliding_uint64(text)
    differs = np.arange(len(suffixes)) == 0
    for offset in range(0, width, 8):
        values = words[offset:][suffixes] & LOW_BYTE_MASKS[min(width - offset, 8)]
        differs[1:] |= values[1:] != values[:-1]
    return differs


def _find_window_runs(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and lengths of equal-value runs, skipping windows that cross a text boundary."""
    stops = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[1 : max(len(values), 1)] = values[1:] != values[:-1]
    is_boundary[offsets] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    is_valid = (
        boundaries[:-1] < stops[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    return boundaries[:-1][is_valid], np.diff(boundaries)[is_valid]


def _remove_spans(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Merge each text's sorted matches into maximal spans and concatenate the remaining bytes."""
    all_spans, deduped_texts = [], []
    for text_scalar, text_matches in zip(texts, matches.to_pylist()):
        spans: list[dict[str, int]] = []
        for match in text_matches or ():
            if spans and match["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], match["end"])
            else:
                spans.append(match)
        text = text_scalar.as_py()
        starts = [span["start"] for span in spans]
        ends = [span["end"] for span in spans]
        gaps = zip([0, *ends], [*starts, None])
        all_spans.append(spans)
        deduped_texts.append(b"".join(text[start:end] for start, end in gaps))
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    fields = [pa.array(all_spans, spans_type), pa.array(deduped_texts, pa.binary())]
    return pa.StructArray.from_arrays(fields, ["spans", "kept"])
