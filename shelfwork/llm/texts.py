"""Executor-side helpers for text batches: byte access, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfwork.llm.arrays import LOW_BYTE_MASKS, sliding_uint64, find_runs, pair_hashes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"

# Approximate batch size, which bounds per-task memory. A text is never split across batches.
BATCH_BYTES = 1 << 20


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``batch_fn`` in an Arrow UDF that passes it small text batches, with nulls as empty."""

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in iter_text_batches(texts)])

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return lambda text: apply_in_batches.asNondeterministic()(text)


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in order, in batches that exceed ``batch_bytes`` by at most one text.

    Nulls are replaced with empty strings.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    starts, _ = find_runs(get_bytes_and_offsets(texts)[1][:-1] // batch_bytes)
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end]


def get_bytes_and_offsets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = texts.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array with one value per segment of ``items``, holding its raw bytes."""
    offset_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * items.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, data]
    )
    return values.cast(pa.binary())


def lower_ascii(texts: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    """Lowercase ASCII letters and replace nulls with empty strings."""
    return pc.ascii_lower(pc.fill_null(texts, ""))


class Words:
    """A batch of texts split into words, the maximal runs of bytes not in ``separators``.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and is always followed by a separator. Text ``t`` has
    ``counts[t]`` words, indexed from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
    ):
        empty, space = pa.array([b"", b" "], pa.large_binary())
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, space
        )
        self.data, text_offsets = get_bytes_and_offsets(padded_texts)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Most words need only their first and last 8 bytes."""
        windows = sliding_uint64(self.data)
        prefixes = windows[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = pair_hashes(self.lengths.astype(np.uint64), prefixes)
        over_8_bytes = np.flatnonzero(self.lengths > 8)
        hashes[over_8_bytes] = pair_hashes(
            hashes[over_8_bytes], windows[self.ends[over_8_bytes] - 8]
        )
        over_16_bytes = over_8_bytes[self.lengths[over_8_bytes] > 16]
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.ends[over_16_bytes].tolist()
        )
        data = memoryview(self.data)
        hashes[over_16_bytes] = [
            xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans
        ]
        return hashes

    def prefixes(self, length: int) -> np.ndarray:
        """Return the first ``length`` bytes (at most 8) of each word, packed into an integer."""
        return (
            sliding_uint64(self.data)[self.starts]
            & LOW_BYTE_MASKS[np.minimum(self.lengths, length)]
        )
