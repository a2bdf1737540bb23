from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwork.llm import queries, sieve
from shelfwork.llm.suffix_tree_model import fit_suffix_tree
from tests.comparison import rows, fetch_sql_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)

START, END = " start", " end"


def tokens_of(text: str | None) -> tuple[str, ...]:
    return (START, *split_words(text), END)


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the suffix tree model with default settings."""

    def __init__(self, texts: list[str | None]):
        self.counts = Counter(
            tokens[start : start + length]
            for tokens in map(tokens_of, texts)
            for length in range(1, 5)
            for start in range(len(tokens) - length + 1)
        )
        unigram_counts = [
            n
            for ngram, n in self.counts.items()
            if len(ngram) == 1 and ngram != (START,)
        ]
        self.total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        self.listed = defaultdict(dict)
        for ngram, count in self.counts.items():
            if len(ngram) == 1:
                self.listed[()][ngram[0]] = (count + 0.5) / self.total
            elif count >= 5:
                self.listed[ngram[:-1]][ngram[-1]] = (count - 0.75) / self.counts[
                    ngram[:-1]
                ]

        self.states, self.backoffs = {()}, {}
        for context in self.listed.keys() - {()}:
            probs = list(self.listed[context].values())
            parent_probs = [
                self.listed[context[1:]][token] for token in self.listed[context]
            ]
            self.backoffs[context] = (1 - sum(probs)) / (1 - sum(parent_probs))
            pairs = zip(
                [*probs, 1 - sum(probs)], [*parent_probs, 1 - sum(parent_probs)]
            )
            if self.counts[context] * sum(
                p * math.log(p / q) for p, q in pairs
            ) >= 2 * len(probs):
                self.states |= {context[start:] for start in range(len(context))}

    def probability(self, history: tuple[str, ...], token: str) -> float:
        while history not in self.states:
            history = history[1:]
        if token in self.listed[history] or not history:
            return self.listed[history].get(token, 0.5 / self.total)
        return self.backoffs[history] * self.probability(history[1:], token)

    def scores(self, text: str | None) -> tuple:
        tokens = tokens_of(text)
        transitions = [
            (tokens[max(n - 3, 0) : n], tokens[n]) for n in range(1, len(tokens))
        ]
        return (
            len(transitions),
            sum((token,) in self.counts for _, token in transitions),
            sum(math.log10(self.probability((), token)) for _, token in transitions),
            sum(
                math.log10(self.probability(*transition)) for transition in transitions
            ),
        )


def generate_sentences(seed: int) -> str:
    rng = random.Random(seed)
    phrases = [
        "Red fox in den",
        "old fox in wood",
        "a bird in flight",
        generate_text(seed, 3),
    ]
    return " ".join(rng.choices(phrases, k=12))


def test_scores_match_reference_with_saturated_sieve(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_CELLS", 256)
    train_documents = make_edge_case_documents() + [
        (100 + n, generate_sentences(n), "en", "web") for n in range(60)
    ]
    documents = train_documents + [
        (200, generate_sentences(200) + " unheard of", None, None)
    ]
    reference = ReferenceSuffixTree([row[1] for row in train_documents])
    assert ("red", "fox", "in") in reference.states and len(reference.states) < len(
        reference.listed
    ) / 2
    vocabulary = [*reference.listed[()].keys() - {START}, " unknown"]
    assert sum(
        reference.probability(("red", "fox", "in"), t) for t in vocabulary
    ) == pytest.approx(1)

    actual = rows(
        fit_suffix_tree(create_documents_df(spark, train_documents)).score(
            create_documents_df(spark, documents)
        )
    )
    expected = [(row[0], *reference.scores(row[1])) for row in documents]
    for actual_row, expected_row in zip(
        sorted(actual, key=repr), sorted(expected, key=repr), strict=True
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3] == pytest.approx(expected_row[3], rel=1e-10)
        assert actual_row[4] == pytest.approx(expected_row[4], rel=1e-6)


def test_handles_empty_input(spark):
    model = fit_suffix_tree(create_documents_df(spark, []))
    assert (
        model.train_tokens == 0
        and model.score(create_documents_df(spark, [])).collect() == []
    )
    assert rows(model.score(create_documents_df(spark, [(1, "a b", None, None)]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]


def test_model_beats_unigram_baseline_on_held_out_sample(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir)
    sums = [
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "base_score", "score")
    ]
    train, held_out = sorted(
        scores.groupBy("held_out", "train_tokens").agg(*sums).collect()
    )
    assert train.n_known == train.n_tokens == train.train_tokens
    documents = fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    train_texts = [
        text for doc_id, text in documents if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    assert train.train_tokens == sum(len(split_words(text)) + 1 for text in train_texts)
    assert held_out.n_known < held_out.n_tokens
    assert held_out.base_score < held_out.score < 0
