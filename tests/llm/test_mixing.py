from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from shelfwork.llm import queries
from shelfwork.llm.mixing import mix_sources, cyclic_weights
from tests.comparison import rows
from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    expected_row_counts,
    split_words,
)

WEIGHTS = cyclic_weights([5, 2, 1])


def expected_targets(documents: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, _, source in documents:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets = {}
    while True:
        remaining = 1.5 * sizes.total() - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def test_mixture_meets_capped_targets_on_edge_cases(spark):
    documents = make_edge_case_documents()
    docs = create_documents_df(spark, documents)
    targets = expected_targets(documents)
    sampled_words = Counter()
    mixture = queries.production_mixture(docs)
    usage = mixture.usage().collect()
    sizes = [(doc_id, len(split_words(text))) for doc_id, text, *_ in documents]
    assert Counter(row[:2] for row in usage) == Counter(sizes)
    for row in usage:
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)

    mixed = count_rows(mixture.documents(docs))
    doubled = [row for row in documents * 2 if split_words(row[1])]
    assert (
        expected_row_counts([row for row in doubled if row[3] != "books"])
        <= mixed
        <= expected_row_counts(doubled)
    )


def test_schedule_is_deterministic_and_every_prefix_is_balanced(spark):
    documents = [
        (n, generate_text(n, 5 + n % 40), None, "aaaabcd"[n % 7]) for n in range(700)
    ]
    docs = create_documents_df(spark, documents)
    targets = expected_targets(documents)
    first_run, second_run = (
        sorted(
            rows(mix_sources(df, WEIGHTS, 1.5, 2, block_words=16).pieces.drop("row"))
        )
        for df in (docs, docs.repartition(5, "text"))
    )
    assert first_run == second_run

    slot_sizes = defaultdict(int)
    doc_offsets = Counter()
    epochs = Counter()
    for slot, offset, source, epoch, doc_id, start, length in first_run:
        assert (
            offset == slot_sizes[slot, source] and start == doc_offsets[doc_id, epoch]
        )
        assert epoch >= epochs[source]
        slot_sizes[slot, source] += length
        doc_offsets[doc_id, epoch] += length
        epochs[source] = epoch
    assert max(slot_sizes.values()) == 16 and sum(
        n < 16 for n in slot_sizes.values()
    ) <= len(targets)
    assert [doc_id for doc_id, _ in doc_offsets][:20] != sorted(
        doc_id for doc_id, _ in doc_offsets
    )[:20]

    # Each source gets one index per block, and slot n maps to the bit-reversed index of n.
    block_sources = sorted(source for _, source in slot_sizes)
    bits = (len(block_sources) - 1).bit_length()
    indices = (int(f"{slot:0{bits}b}"[::-1], 2) for slot in range(2**bits))
    assert list(slot_sizes) == [
        (n, block_sources[i]) for n, i in enumerate(indices) if i < len(block_sources)
    ]

    block_counts = Counter()
    for _, source in slot_sizes:
        block_counts[source] += 1
        assert (
            abs(
                block_counts[source]
                - block_counts.total() * targets[source] / sum(targets.values())
            )
            < 5
        )


def test_empty_input_returns_empty_mixture(spark):
    assert (
        queries.production_mixture(create_documents_df(spark, [])).usage().collect()
        == []
    )
