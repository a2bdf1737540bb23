from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from shelfwork.llm import queries
from shelfwork.llm.packing import assemble_sequences, pack_pieces, plan_patterns
from shelfwork.llm.tokens import tokenize_and_chunk
from tests.comparison import rows, fetch_sql_rows
from tests.llm.corpus import create_documents_df, make_edge_case_documents


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_chunks(
    documents: list[tuple], tokenizer_file: str, chunk_size: int
) -> list[tuple]:
    """Tokenize each full text and return (doc_id, start, length, doc_tokens, ids) per chunk."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    chunks = []
    for doc_id, text, *_ in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), chunk_size):
            chunk_ids = ids[start : start + chunk_size]
            encoded = struct.pack(f"<{len(chunk_ids)}I", *chunk_ids)
            chunks.append((doc_id, start, len(chunk_ids), len(ids), encoded))
    return chunks


def get_sequence_lengths(packed: list) -> Counter:
    lengths = Counter()
    for chunk in sorted(packed, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return lengths


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_matches_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 65), 1 + 3 * seed), k=300)
    bins: list[int] = []
    for length in sorted(lengths, reverse=True):
        bins.sort()
        if bins and bins[0] + length <= 64:
            bins[0] += length
        else:
            bins.append(length)
    patterns = [p for p in plan_patterns(Counter(lengths), 64) for _ in range(p.count)]
    assert sorted(pattern.used for pattern in patterns) == sorted(bins)
    assert sum(
        (Counter(dict(pattern.runs)) for pattern in patterns), Counter()
    ) == Counter(lengths)


def test_packs_all_sample_chunks_with_little_padding(spark, sample_dir):
    documents = fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    expected = expected_chunks(documents, queries.TOKENIZER_FILE, 4096)
    packed = queries.packed_pieces(spark, sample_dir).collect()
    digests = [(*chunk[:3], zlib.crc32(chunk[4]), chunk[3]) for chunk in expected]
    assert Counter(chunk[:5] for chunk in packed) == Counter(digests)
    lengths = get_sequence_lengths(packed)
    assert max(lengths.values()) <= 4096 and lengths.total() > 0.99 * 4096 * len(
        lengths
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_tokenizes_and_packs_edge_cases(spark, name, by_word):
    documents = make_edge_case_documents()
    name = f"{name}.json"
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, documents), get_tokenizer_path(name), 500, 2, by_word
    )
    name_collision_df = chunks_df.selectExpr(
        "*", "1 AS rank", "1 AS luck", "'x' AS offset", "1 AS repeats"
    )
    packed = pack_pieces(name_collision_df, 500).collect()
    assert Counter(chunk[:5] for chunk in packed) == Counter(
        expected_chunks(documents, name, 500)
    )
    assert max(get_sequence_lengths(packed).values()) == 500


def test_sequences_concatenate_chunks_and_pad_unless_length_is_power_of_two(spark):
    chunks = [(n, n, struct.pack(f"<{n}I", *[n] * n)) for n in (12, 11, 8, 7, 3)]
    packed = pack_pieces(
        spark.createDataFrame(chunks, "doc_id long, length long, ids binary"), 12
    )
    assert set(
        rows(assemble_sequences(packed, 12, 0), "input_ids", "doc_ids", "offsets")
    ) == {
        ((12,) * 12, (12,), (0,)),
        ((11,) * 11 + (0,), (11,), (0,)),
        ((8,) * 8, (8,), (0,)),
        ((7,) * 7 + (3,) * 3 + (0, 0), (7, 3), (0, 7)),
    }


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(None,), (0,), (5,), (9,)], "length long"), 8
        )


def test_empty_input_returns_no_sequences(spark):
    packed = pack_pieces(
        queries.production_pieces(create_documents_df(spark, [])),
        queries.SEQUENCE_LENGTH,
    )
    assert assemble_sequences(packed, queries.SEQUENCE_LENGTH, 0).collect() == []
