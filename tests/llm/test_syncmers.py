from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count, permutations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from shelfwork.llm.arrays import ngram_hashes
from shelfwork.llm.syncmers import (
    compare_texts,
    fingerprint_similarity,
    decode_anchors,
    syncmer_fingerprint,
)
from tests.comparison import rows
from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)


def hash_bytes(data: bytes) -> int:
    return int(ngram_hashes(np.frombuffer(data, np.uint8), len(data))[0]) % 2**32


def reference_syncmers(text: str) -> list[tuple[int, int]]:
    """Return (hash, offset) for each closed syncmer, checking every k-mer independently."""
    data = text.encode()
    smer_hashes = [
        hash_bytes(data[start : start + 5]) for start in range(len(data) - 4)
    ]
    return [
        (hash_bytes(data[start : start + 20]), start)
        for start in range(len(data) - 19)
        if min(smer_hashes[start : start + 16])
        in (smer_hashes[start], smer_hashes[start + 15])
    ]


def test_fingerprints_encode_closed_syncmers_on_edge_cases(spark):
    docs = create_documents_df(spark, make_edge_case_documents())
    actual = rows(docs.select("text", syncmer_fingerprint("text")))
    fingerprints = dict(actual)
    assert len(actual) == len(make_edge_case_documents()) and len(set(actual)) == len(
        fingerprints
    )
    assert fingerprints.pop(None) == fingerprints[""] and len(
        set(fingerprints.values())
    ) == len(fingerprints)
    for text, fingerprint in fingerprints.items():
        hashes, offsets = decode_anchors(fingerprint)
        assert np.diff([0, *offsets, max(len(text.encode()) - 20, 0)]).max() <= 15
        if 35 <= len(text) < 5000:
            assert list(zip(hashes, offsets)) == reference_syncmers(text)
    assert docs.limit(0).select(syncmer_fingerprint("text")).collect() == []


def test_similarity_estimates_fraction_of_shared_text(spark):
    text = generate_text(1, 900)
    other = generate_text(2, 900)
    third = len(text) // 3
    cases = [
        (text, text, 1),
        ("la " * 500, "la " * 500, 1),
        ("short", "short", 1),
        (None, "", 1),
        ("short", "brief", 0),
        (text, other, 0),
        (text, text[:-third] + other[:third], pytest.approx(2 / 3, abs=0.05)),
        (text, other[:third] + text[:-third], pytest.approx(2 / 3, abs=0.05)),
    ]
    pairs_df = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    similarity_df = pairs_df.select(
        fingerprint_similarity(syncmer_fingerprint("a"), syncmer_fingerprint("b"))
    )
    assert rows(similarity_df) == [case[2:] for case in cases]


def test_similarity_matches_reference_anchor_count(spark):
    def index_anchors(text: str) -> dict[tuple[int, int], int]:
        occurrences = defaultdict(count)
        return {
            (value, next(occurrences[value])): offset
            for value, offset in reference_syncmers(text)
        }

    parts = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([60, 40, 6, 5, 30])
    ]
    pairs = [
        ("".join(parts), "".join(parts[n] for n in order))
        for order in permutations(range(4))
    ]
    expected = []
    for left, right in [*pairs, (parts[0] * 3, parts[0] * 2)]:
        left_anchors, right_anchors = index_anchors(left), index_anchors(right)
        shifts = Counter(
            right_anchors[key] - left_anchors[key]
            for key in left_anchors.keys() & right_anchors.keys()
        )
        matches = sum(
            votes for shift, votes in shifts.items() if votes > 1 or shift == 0
        )
        expected.append(
            (left, right, 2 * matches / (len(left_anchors) + len(right_anchors)))
        )
    pairs_df = spark.createDataFrame(expected, "a string, b string, plain double")
    similarity = fingerprint_similarity(
        syncmer_fingerprint("a"), syncmer_fingerprint("b")
    )
    assert rows(pairs_df.select("a", "b", similarity)) == expected


def test_single_pass_comparison_matches_separate_functions(spark):
    docs = create_documents_df(spark, make_edge_case_documents()).withColumn(
        "tail", expr("substr(text, 40)")
    )
    text_fp, tail_fp, source_fp = map(syncmer_fingerprint, ["text", "tail", "source"])
    expected_df = docs.select(
        text_fp,
        tail_fp,
        source_fp,
        fingerprint_similarity(text_fp, tail_fp),
        fingerprint_similarity(text_fp, source_fp),
    )
    comparison = compare_texts("text", {"tail": "tail", "source": "source"}).alias(
        "compared"
    )
    assert count_rows(docs.select(comparison).select("compared.*")) == count_rows(
        expected_df
    )
