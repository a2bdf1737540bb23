"""Vectorized XXH64 for large batches of short strings, following the published specification."""

from __future__ import annotations

import numpy as np
import xxhash

from shelfwork.llm.arrays import sliding_uint64, find_runs

# The five primes of XXH64.
P1 = 0x9E3779B185EBCA87
P2 = 0xC2B2AE3D27D4EB4F
P3 = 0x165667B19E3779F9
P4 = 0x85EBCA77C2B2AE63
P5 = 0x27D4EB2F165667C5

STRIPE_BYTES = 32


def xxh64_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the XXH64 hash of ``data[start:end]`` for each span.

    Spans of equal length are hashed as a batch. Spans of two or more stripes are hashed
    individually, since one library call per span is just as fast at that length.
    """
    words = sliding_uint64(data)
    lengths = np.minimum(ends - starts, 2 * STRIPE_BYTES).astype(np.uint8)
    order = lengths.argsort(kind="stable")
    hashes = np.empty(len(starts), np.uint64)
    for run_start, run_length in zip(*find_runs(lengths[order])):
        span_idx = order[run_start : run_start + run_length]
        length = int(lengths[span_idx[0]])
        if length < 2 * STRIPE_BYTES:
            hashes[span_idx] = _hash_equal_length_spans(
                words, starts[span_idx], length, seed
            )
        else:
            bounds = zip(starts[span_idx].tolist(), ends[span_idx].tolist())
            digests = (
                xxhash.xxh64_intdigest(data[start:end], seed) for start, end in bounds
            )
            hashes[span_idx] = np.fromiter(digests, np.uint64)
    return hashes


def _hash_equal_length_spans(
    words: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    if length < STRIPE_BYTES:
        state = np.full(len(starts), (seed + P5) % 2**64, np.uint64)
    else:
        seeds = (seed + P1 + P2, seed + P2, seed, seed - P1)
        lanes = [
            _round(words[8 * i :][starts], lane_seed % 2**64)
            for i, lane_seed in enumerate(seeds)
        ]
        state = sum(
            _rotate_left(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18))
        )
        for lane in lanes:
            state = (state ^ _round(lane)) * P1 + P4
    state += length

    for offset in range(length - length % STRIPE_BYTES, length - 7, 8):
        state = _rotate_left(state ^ _round(words[offset:][starts]), 27) * P1 + P4
    if length & 4:
        word32 = words[length - length % 8 :][starts] & 0xFFFFFFFF
        state = _rotate_left(state ^ word32 * P1, 23) * P2 + P3
    for offset in range(length - length % 4, length):
        state = _rotate_left(state ^ (words[offset:][starts] & 0xFF) * P5, 11) * P1

    state = (state ^ state >> 33) * P2
    state = (state ^ state >> 29) * P3
    return state ^ state >> 32


def _round(values: np.ndarray, accumulator: int = 0) -> np.ndarray:
    return _rotate_left(values * P2 + accumulator, 31) * P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
