"""Document quality classifier using gated attention over passages.

Based on Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018). Each
document is a bag of passages, labelled only at the bag level. Passages are encoded and pooled with
learned attention weights, and the pooled encoding is scored.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shelfwork.llm.arrays import lengths_to_offsets, segment_positions
from shelfwork.llm.texts import WHITE_SPACE, Words, make_text_udf, iter_text_batches
from shelfwork.llm.training import (
    Adam,
    Weights,
    collect_labelled_sample,
    iter_minibatches,
    sigmoid,
)

PASSAGE_WORDS = 64
ENCODING_SIZE = 32
ATTENTION_SIZE = 16

# A word's shape is a bitmask with one bit per byte class, plus one for any other symbol.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
)

# Cardinality of each word feature: shape, length, distance to previous occurrence, and hash.
_FEATURE_SIZES = (2 << len(_BYTE_CLASSES), 16, 12, 164)


class _ForwardPass(NamedTuple):
    """Forward pass activations. The first four have one row per passage, the rest one per bag."""

    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights (a few thousand parameters) and the column functions that apply them.

    The full text is the only input. Null or empty text is treated as a single empty passage.
    """

    weights: Weights

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text has label 1."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.forward(*passage_features(texts)).scores.astype(np.float64)
            )

        return make_text_udf(score_batch, "double")(text)

    def attention(self, text: Column | str) -> Column:
        """Return the attention weight of each passage in the text. The weights sum to 1."""

        def compute_attention(texts: pa.Array) -> pa.Array:
            features, bag_sizes = passage_features(texts)
            attention = self.forward(features, bag_sizes).attention
            return pa.ListArray.from_arrays(lengths_to_offsets(bag_sizes), attention)

        return make_text_udf(compute_attention, "array<double>")(text)

    def forward(self, features: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        """Run a forward pass on bags of the given sizes. ``features`` has one row per passage."""
        weights = self.weights
        starts = lengths_to_offsets(bag_sizes)[:-1]
        encodings = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        signals = np.tanh(encodings @ weights["signal"])
        gates = sigmoid(encodings @ weights["gate"])
        logits = (signals * gates) @ weights["attention"]
        attention = np.exp(
            logits - np.maximum.reduceat(logits, starts).repeat(bag_sizes)
        )
        attention /= np.add.reduceat(attention, starts).repeat(bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encodings, starts)
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardPass(encodings, signals, gates, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over the bags."""
        weights = self.weights
        encodings, signals, gates, attention, pooled, scores = self.forward(
            features, bag_sizes
        )
        errors = (scores - labels) / len(labels)
        weighted_errors = errors.repeat(bag_sizes) * attention
        grad_logits = weighted_errors * (
            (encodings - pooled.repeat(bag_sizes, axis=0)) @ weights["output"]
        )
        grad_gated_signals = grad_logits[:, None] * weights["attention"]
        grad_signals = grad_gated_signals * gates * (1 - signals**2)
        grad_gates = grad_gated_signals * signals * gates * (1 - gates)
        grad_encodings = (1 - encodings**2) * (
            weighted_errors[:, None] * weights["output"]
            + grad_signals @ weights["signal"].T
            + grad_gates @ weights["gate"].T
        )
        return {
            "encoder": features.T @ grad_encodings,
            "encoder_bias": grad_encodings.sum(axis=0),
            "signal": encodings.T @ grad_signals,
            "gate": encodings.T @ grad_gates,
            "attention": grad_logits @ (signals * gates),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    steps: int = 1_000,
    seed: int = 0,
) -> QualityModel:
    """Fit on a labelled sample of at most ``max_rows`` documents and ``max_bytes`` of text.

    The sample comes from ``collect_labelled_sample``. If it is empty, every text scores 0.5.
    """
    return train_quality_model(
        *collect_labelled_sample(docs, labels, max_rows, max_bytes), steps, seed
    )


def train_quality_model(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int
) -> QualityModel:
    rng = np.random.default_rng(seed)
    model = QualityModel(
        {
            "encoder": rng.normal(0, 0.05, (sum(_FEATURE_SIZES), ENCODING_SIZE)),
            "encoder_bias": np.zeros(ENCODING_SIZE),
            "signal": rng.normal(0, 0.2, (ENCODING_SIZE, ATTENTION_SIZE)),
            "gate": rng.normal(0, 0.2, (ENCODING_SIZE, ATTENTION_SIZE)),
            "attention": rng.normal(0, 0.2, ATTENTION_SIZE),
            "output": np.zeros(ENCODING_SIZE),
            "output_bias": np.zeros(1),
        }
    )
    bags = []
    for features, bag_sizes in map(passage_features, iter_text_batches(texts)):
        bags += np.split(features, lengths_to_offsets(bag_sizes)[1:-1])
    bag_sizes = np.array([len(bag) for bag in bags])
    optimizer = Adam(model.weights, rate=0.005, decay=0.05)
    for batch in iter_minibatches(len(bags), 32, steps, rng):
        features = np.concatenate([bags[i] for i in batch], dtype=np.float64)
        optimizer.step(model.gradients(features, bag_sizes[batch], labels[batch]))
    return model


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged.

    Duplicate rows are all kept or all dropped. Empty input yields an empty DataFrame.
    """
    return docs.filter(model.score("text") >= threshold)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized word feature histograms per passage and the passage count per text.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_WORDS`` words.
    """
    words = Words(texts)
    bag_sizes = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    text_idx, positions = segment_positions(words.counts)
    passage_idx = (
        lengths_to_offsets(bag_sizes)[text_idx]
        + positions * bag_sizes[text_idx] // words.counts[text_idx]
    )
    n_passages = int(bag_sizes.sum())

    hashes = words.hashes()
    word_features = (
        _word_shapes(words),
        words.lengths - 1,
        _reuse_distances(hashes, positions),
        (hashes % np.uint64(_FEATURE_SIZES[-1])).astype(np.int64),
    )
    features = np.empty((n_passages, sum(_FEATURE_SIZES)), np.float32)
    for values, size, offset in zip(
        word_features, _FEATURE_SIZES, lengths_to_offsets(_FEATURE_SIZES)
    ):
        counts = np.bincount(
            passage_idx * size + np.minimum(values, size - 1),
            minlength=n_passages * size,
        )
        features[:, offset : offset + size] = counts.reshape(n_passages, size)
    features /= np.maximum(np.bincount(passage_idx, minlength=n_passages), 1)[:, None]
    return features, bag_sizes


def _word_shapes(words: Words) -> np.ndarray:
    byte_flags = np.full(256, 1 << len(_BYTE_CLASSES), np.uint8)
    byte_flags[list(WHITE_SPACE)] = 0
    for bit, byte_class in enumerate(_BYTE_CLASSES):
        byte_flags[list(byte_class)] = 1 << bit
    return np.bitwise_or.reduceat(byte_flags[words.data], words.starts)


def _reuse_distances(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the same text.

    First occurrences get 0.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sorted_keys = np.sort(
        hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    )
    indices = (sorted_keys & index_mask).astype(np.int64)
    distances = np.zeros(len(hashes), np.int64)
    distances[indices[1:]] = np.diff(indices) * (
        sorted_keys[1:] ^ sorted_keys[:-1] <= index_mask
    )
    return np.frexp(distances * (distances <= positions))[1]
