from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfwork.llm import quality, queries, toxicity
from shelfwork.llm.training import collect_labelled_sample
from tests.comparison import rows, fetch_sql_rows
from tests.llm.corpus import (
    count_rows,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

# The spam text and the insult are synthetic test data.
SPAM_TEXT = " BUY$$$ NOW###" * 32
INSULT = "grumblefrog"


def make_labeled_texts(passage: str, passage_label: int) -> tuple[pa.Array, np.ndarray]:
    """Return texts and binary labels; every third text contains ``passage`` and gets ``passage_label``."""
    has_passage = np.arange(150) % 3 == 0
    texts = [
        f"{generate_text(n, 128)} {passage * int(flag)} {generate_text(-n, 64)}"
        for n, flag in enumerate(has_passage)
    ]
    return pa.array(texts), (has_passage == passage_label).astype(np.float32)


@pytest.fixture(scope="module")
def quality_model() -> quality.QualityModel:
    return quality.train_quality_model(
        *make_labeled_texts(SPAM_TEXT, 0), steps=300, seed=0
    )


@pytest.fixture(scope="module")
def toxicity_model() -> toxicity.ToxicityModel:
    return toxicity.train_toxicity_model(
        *make_labeled_texts(INSULT, 1), steps=100, seed=0
    )


def logistic(value):
    return 1 / (1 + np.exp(-value))


def assert_gradients_match(
    weights: dict, gradients: dict, score_fn: Callable, labels: np.ndarray
) -> None:
    """Check each array's largest-magnitude gradient against a finite difference of the cross-entropy."""
    for name, gradient in gradients.items():
        index, losses = np.abs(gradient).argmax(), []
        for delta in (2e-3, -4e-3, 2e-3):
            weights[name].flat[index] += delta
            losses.append(-np.log(np.abs(1 - labels - score_fn().astype(float))).mean())
        assert (losses[0] - losses[1]) / 4e-3 == pytest.approx(
            gradient.flat[index], rel=0.05
        )


def test_attention_gradients():
    texts, labels = make_labeled_texts(SPAM_TEXT, 0)
    model = quality.train_quality_model(texts, labels, 20, 0)
    features = quality.passage_features(texts)
    gradients = model.gradients(*features, labels)
    assert_gradients_match(
        model.weights, gradients, lambda: model.forward(*features).scores, labels
    )


def test_convolution_gradients():
    texts, labels = make_labeled_texts(INSULT, 1)
    model = toxicity.train_toxicity_model(texts, labels, 2, 0)
    tokens = model.encode(texts)
    gradients, embedding_indices, embedding_gradients = model.gradients(*tokens, labels)
    gradients["embeddings"] = np.zeros_like(model.embeddings)
    np.add.at(gradients["embeddings"], embedding_indices, embedding_gradients)
    weights = {**model.weights, "embeddings": model.embeddings}
    assert_gradients_match(
        weights, gradients, lambda: model.decide(model.pool(*tokens)[0]), labels
    )


def test_quality_scores_match_reference_forward_pass():
    texts, labels = make_labeled_texts(SPAM_TEXT, 0)
    model = quality.train_quality_model(texts, labels, 20, 0)
    weights, expected = model.weights, []
    for text in texts[:6]:
        passages, _ = quality.passage_features(pa.array([text.as_py()]))
        encodings = [
            np.tanh(x @ weights["encoder"] + weights["encoder_bias"]) for x in passages
        ]
        gated = [
            np.tanh(h @ weights["signal"]) * logistic(h @ weights["gate"])
            for h in encodings
        ]
        attention = [np.exp(g @ weights["attention"]) for g in gated]
        pooled = np.average(encodings, axis=0, weights=attention)
        expected.append(
            logistic(pooled @ weights["output"] + weights["output_bias"][0])
        )
    assert model.forward(*quality.passage_features(texts[:6])).scores == pytest.approx(
        expected
    )


def test_toxicity_scores_match_reference_forward_pass(monkeypatch):
    model = toxicity.train_toxicity_model(*make_labeled_texts(INSULT, 1), 20, 0)
    monkeypatch.setattr(toxicity, "STRETCH_WORDS", 7)
    texts = [
        "",
        "ta",
        f"{generate_text(1, 20)} {INSULT}",
        f"{INSULT}s {generate_text(2, 30)}",
    ]
    weights, expected = model.weights, []
    filters = weights["filters"].T.reshape(-1, 3, toxicity.EMBEDDING_SIZE)
    widths = np.repeat(toxicity.FILTER_WIDTHS, toxicity.FILTERS_PER_WIDTH)
    for text in texts:
        buckets = [model.encode(pa.array([word]))[0][0] for word in text.split()]
        word_vectors, pooled = [
            model.embeddings[indices].sum(axis=0) for indices in buckets
        ], []
        for kernel, width, bias in zip(filters, widths, weights["filter_bias"]):
            windows = (
                word_vectors[start : start + width]
                for start in range(len(word_vectors))
            )
            pooled.append(
                max(
                    [
                        0,
                        *(
                            bias + sum(map(np.dot, kernel, window))
                            for window in windows
                        ),
                    ]
                )
            )
        expected.append(
            logistic(weights["output"] @ pooled + weights["output_bias"][0])
        )
    scores = model.decide(model.pool(*model.encode(pa.array(texts)))[0])
    assert scores == pytest.approx(expected, rel=1e-4) and len(set(scores)) > 2


def test_attention_detects_trailing_spam_passage(spark, quality_model):
    docs = create_documents_df(
        spark,
        [
            (1, generate_text(900, 640) + SPAM_TEXT, None, None),
            (2, generate_text(901, 700), None, None),
        ],
    )
    ((attention,),) = rows(
        docs.filter("doc_id = 1").select(quality_model.attention("text"))
    )
    assert (
        len(attention) == 11
        and attention[-1] > 0.5
        and sum(attention) == pytest.approx(1)
    )
    filtered_df = quality.filter_by_quality_score(docs, quality_model, 0.7)
    assert count_rows(filtered_df) == count_rows(docs.filter("doc_id = 2"))
    assert (
        quality.filter_by_quality_score(
            create_documents_df(spark, []), quality_model, 0.7
        ).collect()
        == []
    )


def test_detects_single_insult_at_end_of_long_text(spark, toxicity_model):
    text = generate_text(900, 3 * toxicity.STRETCH_WORDS)
    docs = create_documents_df(
        spark, [(1, f"{text} {INSULT.upper()}!", None, None), (2, text, None, None)]
    )
    scores = dict(rows(docs.select("doc_id", toxicity_model.score("text"))))
    assert scores[2] < 0.5 < scores[1]


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_edge_case_scores_are_independent_of_batch_size(
    spark, request, configure, name
):
    score = request.getfixturevalue(name).score("text")
    docs = create_documents_df(spark, make_edge_case_documents())
    batched = rows(docs.select("text", score))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    unbatched = dict(rows(docs.select("text", score)))
    assert (
        len(batched) == len(make_edge_case_documents())
        and unbatched[None] == unbatched[""]
    )
    assert all(
        0 <= value <= 1 and value == pytest.approx(unbatched[text])
        for text, value in batched
    )


def test_scores_default_to_half_without_valid_labels(spark):
    docs = create_documents_df(spark, make_edge_case_documents())
    invalid_labels = [(1, None), (None, 1), (99, 0), (2, 7)]
    labels = spark.createDataFrame(invalid_labels, "doc_id long, label int")
    model = quality.fit_quality_model(docs, labels)
    assert set(rows(docs.select(model.score("text")))) == {(0.5,)}
    model = toxicity.fit_toxicity_model(docs.limit(0), labels)
    flags = toxicity.flag_toxic_documents(docs, labels, model, 0.7)
    assert count_rows(flags, "score", "threshold", "flagged") == {
        (0.5, 0.7, False): len(make_edge_case_documents())
    }
    assert (
        toxicity.flag_toxic_documents(docs.limit(0), labels, model, 0.7).collect() == []
    )


def test_sample_respects_size_limits_and_keeps_minority_class(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "lpad(id, 100, '.') AS text")
    labels = docs.select("doc_id", (col("doc_id") < 4).alias("label"))
    assert (
        sorted(collect_labelled_sample(docs.union(docs), labels, 40, 10**6)[1])
        == [0] * 20 + [1] * 4
    )
    assert (
        sorted(collect_labelled_sample(docs, labels, 40, 2000)[1]) == [0] * 10 + [1] * 4
    )


def test_calibrates_thresholds_per_language(spark):
    cases = [("en", 0.2, 0.9), ("de", 0.1, 0.405), (None, 0.805, 0.95)] * 20 + [
        ("fr", 0.1, 0.2)
    ]
    scored_rows = [
        (2 * i + label, lang, scores[label], label)
        for i, (lang, *scores) in enumerate(cases)
        for label in (0, 1)
    ]
    scored_df = spark.createDataFrame(
        scored_rows, "doc_id long, lang string, score double, label int"
    )
    best_by_lang = {"en": (0.7, 20), "de": (0.4, 20), None: (0.81, 20), "fr": (0.2, 1)}
    for prior in (0, 5):
        thresholds = dict(
            rows(toxicity.calibrate_thresholds(scored_df, scored_df, 0.7, prior))
        )
        expected = {
            lang: (n * best + prior * 0.7) / (n + prior)
            for lang, (best, n) in best_by_lang.items()
        }
        assert thresholds == pytest.approx(expected)


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.97),
        (queries.toxicity_scores, "toxic", 3, 1, 0.92),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, column, folds, fold, accuracy):
    labels = dict(fetch_sql_rows(sample_dir, f"SELECT doc_id, {column} FROM labels"))
    correct = []
    for doc_id, held_out, score, predicted, *_ in rows(query(spark, sample_dir)):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert predicted == (score >= 0.7)
        if held_out and doc_id in labels:
            correct.append(predicted == labels[doc_id])
    assert np.mean(correct) >= accuracy
