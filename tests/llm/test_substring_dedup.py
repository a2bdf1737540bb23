from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfwork.llm import queries, substring_dedup, suffix_sorting
from shelfwork.llm.substring_dedup import remove_repeated_passages
from shelfwork.llm.suffix_sorting import suffix_array
from tests.comparison import fetch_sql_rows
from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)


def expected_removals(documents: list[tuple], width: int) -> list[tuple]:
    """Return (doc_id, n_bytes, spans, kept) rows using a brute-force index of all byte windows."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in documents]
    first_doc_ids, results = {}, []
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[start : start + width], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"x" * width
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, removed in zip(data, removal_mask) if not removed),
            )
        )
    return results


@pytest.mark.parametrize("alphabet", [1, 2, 3, 256])
def test_suffixes_are_sorted(alphabet):
    rng = random.Random(alphabet)
    for length in [0, 1, 2, 3, 10, 50, 300, 1500] * 3:
        random_bytes = bytes(rng.choices(range(alphabet), k=length))
        for text in (random_bytes, (random_bytes[:7] * 40 + random_bytes[:30]) * 3):
            expected = sorted(range(len(text)), key=lambda start: text[start:])
            assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@pytest.mark.parametrize("byte", [b"\x00", b"\xff"])
def test_repeated_byte_run_stops_at_passage_boundary(monkeypatch, byte):
    wave_calls = []
    original_wave = suffix_sorting._Wave
    monkeypatch.setattr(
        suffix_sorting,
        "_Wave",
        lambda *args: wave_calls.append(0) or original_wave(*args),
    )
    data = [byte * 1000] * 20 + [b"x" * 50]
    ids = range(21)
    passages = pa.table({"data": data, "doc_id": ids, "passage": ids, "home": ids})
    actual = substring_dedup._find_first_occurrences(passages, 50)
    assert actual["first_id"].to_pylist() == [0] * 20 + [20]
    assert actual["windows"].to_pylist() == [951] * 20 + [1]
    assert len(wave_calls) < 100


def test_sample_matches_brute_force(spark, sample_dir):
    documents = fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected_removals(documents, 50)
    ]
    assert count_rows(queries.repeated_passages(spark, sample_dir)) == Counter(expected)


def test_handles_edge_cases_and_minimum_match_length(spark):
    digits = "".join(map(str, range(40)))
    documents = make_edge_case_documents() + [
        (20, f"{digits} {digits}", None, None),
        (21, f"<{digits[:49]}>", None, None),
        (22, f"<{digits[3:53]}>", None, None),
        (23, "é" * 40 + "è", None, None),
        (24, "é" * 40 + "ê", None, None),
    ]
    result = remove_repeated_passages(create_documents_df(spark, documents))
    assert count_rows(result) == Counter(expected_removals(documents, 50))
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_skewed_buckets_and_chunked_documents_match_brute_force(spark, monkeypatch):
    limits = {
        "CROWDED_BYTES": 900,
        "PIECE_WINDOWS": 97,
        "PASSAGE_WINDOWS": 23,
        "SHARD_BYTES": 9000,
    }
    for name, value in limits.items():
        monkeypatch.setattr(substring_dedup, name, value)
    shared_text = generate_text(0, 15)
    texts = [
        generate_text(n, 20) + shared_text * (n % 3) + generate_text(n % 50, 30)
        for n in range(300)
    ]
    documents = [(n, text, None, None) for n, text in enumerate(texts)]
    result = remove_repeated_passages(create_documents_df(spark, documents), 13)
    assert count_rows(result) == Counter(expected_removals(documents, 13))
