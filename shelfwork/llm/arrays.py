"""Vectorised steps that the operators share within their tasks."""

from __future__ import annotations

import numpy as np

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# LOW_BYTES[n] keeps the first n bytes of a little-endian 64-bit number.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair, of which ``first`` is a hash already or a small number."""
    return mix64(first * _GOLDEN_GAMMA + second)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes that start there as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every string of ``length`` bytes in ``data``, by its start."""
    count = max(len(data) - length + 1, 0)
    loads = sliding_uint64(data) & LOW_BYTE_MASKS[min(length, 8)]
    hashes = np.full(count, _GOLDEN_GAMMA)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes ^= loads[offset : offset + count]
        hashes *= _MIX_MULTIPLIER_1
        hashes ^= hashes >> np.uint64(32)
    return hashes


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window of ``width`` values, by its start."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every maximal run of equal values."""
    opens = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:-1])
    bounds = opens.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of segments laid end to end: its segment, and its place in that segment."""
    segments = np.repeat(np.arange(len(lengths)), lengths)
    return segments, np.arange(len(segments)) - lengths_to_offsets(lengths)[segments]
