from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from shelfwork.llm import queries, simhash
from shelfwork.llm.span_hashes import xxh64_spans
from tests.comparison import rows, fetch_sql_rows
from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    make_edge_case_documents,
    expected_row_counts,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_near_duplicate_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def test_vectorized_span_hashes_match_scalar_xxh64():
    data = np.random.default_rng(0).integers(0, 256, 100, np.uint8)
    starts, ends = np.triu_indices(len(data) + 1)
    expected = [
        xxh64_intdigest(data[start:end], 42) for start, end in zip(starts, ends)
    ]
    assert xxh64_spans(data, starts, ends, 42).tolist() == expected


@pytest.mark.parametrize(
    "texts", [[None], ["", " \t"], ["a " * 900, "", "B\x0bc\x1cd", "é" * 99]]
)
def test_batch_fingerprints_match_reference(texts):
    actual = simhash._fingerprints(pa.array(texts, pa.string()), 4).to_pylist()
    assert [value % 2**64 for value in actual] == [
        reference_simhash(text) for text in texts
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    documents = fetch_sql_rows(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id DESC"
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in documents}
    groups = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()), 4)
    )
    min_doc_ids = {groups[value]: doc_id for doc_id, value in fingerprints.items()}
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[groups[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert any(len(group) > 1 for group in min_doc_ids)
    assert count_rows(queries.near_duplicates(spark, sample_dir)) == Counter(expected)


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_spanning_links_preserve_components_with_chains_and_skewed_buckets(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 32)
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    fingerprints = [0, 2**63]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(
                fingerprints[-1], rng.choice([distance, distance, distance + 1])
            )
        )
    fingerprints += [
        flip_random_bits(2**64 - 1, rng.randint(0, distance + 2), 40)
        for _ in range(400)
    ]
    signed = {value - (value >> 63 << 64) for value in fingerprints}
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    edges = rows(simhash.spanning_links(df, distance))
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_near_duplicate_pairs(signed, distance)
    )


def test_dedup_keeps_one_unmodified_row_per_group_on_edge_cases(spark):
    documents = sorted(
        make_edge_case_documents(),
        key=lambda row: (row[0] is None, row[0] or 0),
        reverse=True,
    )
    fingerprints = [reference_simhash(row[1]) for row in documents]
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    representatives = {
        groups[value]: row for value, row in zip(fingerprints, documents)
    }
    docs = create_documents_df(spark, documents)
    assert count_rows(simhash.drop_near_duplicates(docs)) == expected_row_counts(
        list(representatives.values())
    )
    actual = rows(docs.select(simhash.simhash("text", 4)))
    assert sorted(value % 2**64 for (value,) in actual) == sorted(fingerprints)


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).collect() == []
