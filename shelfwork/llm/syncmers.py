"""Document fingerprinting with closed syncmers, based on Edgar, "Syncmers are more sensitive than
minimizers for selecting conserved k-mers in biological sequences" (2021).

A k-mer (a substring of k bytes) is an *anchor* if its first or last s-mer has the minimum hash of
all its s-mers. Selection is independent of the surrounding text, so an edit only affects the
anchors that it overlaps. Consecutive anchors are at most k - s bytes apart.

A fingerprint is a Base64 string that stores, for each anchor, a 32-bit hash and the distance from
the previous anchor.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh32_intdigest

from shelfwork.llm.arrays import find_runs, ngram_hashes, sliding_minima
from shelfwork.llm.texts import get_bytes_and_offsets, make_text_udf, iter_text_batches

_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])


def syncmer_fingerprint(text: Column | str, k: int = 20, s: int = 5) -> Column:
    """Return a deterministic fingerprint of the full UTF-8 text, which may be of any length.

    A text too short to contain an anchor is hashed as a single anchor; null is treated as empty.
    This is a column function, so rows and other columns are unaffected.
    """
    _check_lengths(k, s)
    return make_text_udf(partial(_compute_fingerprints, k=k, s=s), "string")(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of two fingerprints' anchors that match by hash and position.

    The n-th occurrence of a hash in one text is paired with its n-th occurrence in the other. A
    pair matches if both anchors have the same position, or if another pair has the same shift.
    Returns null if either input is null.
    """
    return arrow_udf(_compute_similarities, "double")(left, right)


def compare_texts(
    text: Column | str, others: Mapping[str, Column | str], k: int = 20, s: int = 5
) -> Column:
    """Return a struct with the ``fingerprint`` of a text and its similarity to each of ``others``.

    Each name adds a ``<name>_fingerprint`` field and a ``near_<name>`` similarity field. The values
    match ``syncmer_fingerprint`` and ``fingerprint_similarity``, but this needs only one Python
    worker per task, whereas nesting those functions needs two.
    """
    _check_lengths(k, s)
    field_types = {"fingerprint": "string"}
    field_types |= {f"{name}_fingerprint": "string" for name in others}
    field_types |= {f"near_{name}": "double" for name in others}

    @arrow_udf(
        ", ".join(f"`{field}` {data_type}" for field, data_type in field_types.items())
    )
    def compare(*columns: pa.Array) -> pa.Array:
        fingerprints, *other_fingerprints = (
            pa.concat_arrays(
                [
                    _compute_fingerprints(batch, k, s)
                    for batch in iter_text_batches(texts)
                ]
            )
            for texts in columns
        )
        similarities = [
            _compute_similarities(fingerprints, other) for other in other_fingerprints
        ]
        return pa.StructArray.from_arrays(
            [fingerprints, *other_fingerprints, *similarities], list(field_types)
        )

    return compare(text, *others.values())


def decode_anchors(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into its anchor hashes and their byte positions in the text."""
    anchors = np.frombuffer(base64.b64decode(fingerprint), _ANCHOR_DTYPE)
    return anchors["hash"], anchors["gap"].cumsum(dtype=np.int64)


def _check_lengths(k: int, s: int) -> None:
    if not 0 < s < k <= s + 255:
        raise ValueError("s must be positive, and k larger by 1 to 255")


def _compute_fingerprints(texts: pa.Array, k: int, s: int) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    smer_hashes = ngram_hashes(data, s).astype(np.uint32)
    minima = sliding_minima(smer_hashes, k - s + 1)
    positions = np.flatnonzero(
        (smer_hashes[: len(minima)] == minima) | (smer_hashes[k - s :] == minima)
    )
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    in_bounds = positions + k <= offsets[text_indices + 1]
    positions = positions[in_bounds]
    text_indices = text_indices[in_bounds]

    anchors = np.empty(len(positions), _ANCHOR_DTYPE)
    anchors["hash"] = ngram_hashes(data, k)[positions].astype(np.uint32)
    anchors["gap"] = np.minimum(
        np.diff(positions, prepend=0), positions - offsets[text_indices]
    )
    fingerprints = []
    for i, (start, end) in enumerate(pairwise(np.searchsorted(positions, offsets))):
        text_anchors = anchors[start:end]
        if start == end:
            text_anchors = np.array(
                [(xxh32_intdigest(data[offsets[i] : offsets[i + 1]]), 0)], _ANCHOR_DTYPE
            )
        fingerprints.append(base64.b64encode(text_anchors.tobytes()))
    return pa.array(fingerprints, pa.string())


def _compute_similarities(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
    pairs = (
        (left.as_py(), right.as_py()) for left, right in zip(left_batch, right_batch)
    )
    return pa.array(
        [_compute_similarity(*pair) if all(pair) else None for pair in pairs],
        pa.float64(),
    )


def _compute_similarity(left: str, right: str) -> float:
    (left_keys, left_positions), (right_keys, right_positions) = _build_anchor_keys(
        left
    ), _build_anchor_keys(right)
    left_indices = left_keys.searchsorted(right_keys).clip(max=len(left_keys) - 1)
    shifts = np.sort(
        (right_positions - left_positions[left_indices])[
            left_keys[left_indices] == right_keys
        ]
    )
    run_starts, shift_counts = find_runs(shifts)
    num_matches = shift_counts[(shift_counts > 1) | (shifts[run_starts] == 0)].sum()
    return 2 * int(num_matches) / (len(left_keys) + len(right_keys))


def _build_anchor_keys(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, bit-packed (hash, occurrence index) keys and their anchors' positions."""
    hashes, positions = decode_anchors(fingerprint)
    packed = np.sort((hashes.astype(np.int64) << 31) | positions)
    hashes = packed >> 31
    occurrence_indices = np.arange(len(hashes)) - hashes.searchsorted(hashes)
    return (hashes << 31) | occurrence_indices, packed & ((1 << 31) - 1)
