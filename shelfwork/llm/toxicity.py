"""A convolutional toxicity classifier, based on Kim, "Convolutional neural networks for sentence
classification" (2014), with thresholds calibrated per language.

Each word and its prefixes are hashed into a fixed-size embedding table and their rows are summed,
so inflected forms share parameters. Filters of several widths are convolved over the full text and
max-pooled. The score depends only on the text; the language determines the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
)

from shelfwork.llm.arrays import lengths_to_offsets, pair_hashes, segment_positions
from shelfwork.llm.texts import Words, lower_ascii, make_text_udf, iter_text_batches
from shelfwork.llm.training import (
    Adam,
    Weights,
    collect_labelled_sample,
    iter_minibatches,
    sigmoid,
)
from shelfwork.operators.ranking import first_per_key
from shelfwork.storage.scratch import materialize

BUCKETS = 1 << 20
EMBEDDING_SIZE = 4
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
STEM_BYTES = (4, 6, 8)

BATCH_SIZE = 32
WORD_DROPOUT = 0.2
EMBEDDING_LEARNING_RATE = 0.05

# Number of epochs of embedding pretraining with soft pooling, before the main training loop.
WARM_UP_EPOCHS = 2
WARM_UP_LEARNING_RATE = 0.3

# Longer texts are convolved in chunks of this many words.
STRETCH_WORDS = 1 << 15

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WORD_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Each filter is a column over _MAX_FILTER_WIDTH embeddings; narrower ones mask the trailing words.
_FILTER_MASK = np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network. The last embedding row is zero and is used to pad the end of each text."""

    embeddings: np.ndarray
    weights: Weights

    def score(self, text: Column | str) -> Column:
        """Return the full text's toxicity probability. Null and empty texts have no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            pooled, _ = self.pool(*self.encode(texts))
            return pa.array(self.decide(pooled).astype(np.float64))

        return make_text_udf(score_batch, "double")(text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding indices for all words and padding, and each text's padded length."""
        words = Words(lower_ascii(texts), _WORD_SEPARATORS)
        features = np.stack([words.hashes(), *map(words.prefixes, STEM_BYTES)], axis=1)
        hashes = pair_hashes(np.arange(features.shape[1], dtype=np.uint64), features)
        lengths = words.counts + _MAX_FILTER_WIDTH - 1
        text_indices, positions = segment_positions(words.counts)
        tokens = np.full((lengths.sum(), features.shape[1]), -1, np.int32)
        tokens[lengths_to_offsets(lengths)[text_indices] + positions] = (
            hashes % np.uint64(len(self.embeddings) - 1)
        )
        return tokens, lengths

    def pool(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return max-pooled ReLU activations and their window offsets, per text and filter."""
        shape = (len(lengths), _FILTER_MASK.shape[1])
        pooled = np.zeros(shape, np.float32)
        max_offsets = np.zeros(shape, np.int64)
        filters = self.weights["filters"].T
        filter_indices = np.arange(shape[1])
        for i, (start, length) in enumerate(
            zip(lengths_to_offsets(lengths).tolist(), lengths.tolist())
        ):
            end = start + length - _MAX_FILTER_WIDTH + 1
            for offset in range(start, end, STRETCH_WORDS):
                chunk = tokens[
                    offset : min(offset + STRETCH_WORDS, end) + _MAX_FILTER_WIDTH - 1
                ]
                activations = filters @ self._windows(chunk).T
                argmax = activations.argmax(axis=1)
                maxima = (
                    activations[filter_indices, argmax] + self.weights["filter_bias"]
                )
                max_offsets[i] = np.where(
                    maxima > pooled[i], offset + argmax, max_offsets[i]
                )
                np.maximum(pooled[i], maxima, out=pooled[i])
        return pooled, max_offsets

    def gradients(
        self, tokens: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss.

        Returns the weight gradients, the affected embedding indices and their gradients.
        """
        pooled, max_offsets = self.pool(tokens, lengths)
        errors = (self.decide(pooled) - labels) / len(labels)
        pooled_grads = errors[:, None] * self.weights["output"] * (pooled > 0)
        indices = tokens.take(
            max_offsets[:, :, None] + np.arange(_MAX_FILTER_WIDTH), axis=0, mode="clip"
        )
        windows = self.embeddings[indices].sum(axis=3).reshape(*max_offsets.shape, -1)
        word_grads = (pooled_grads[:, :, None] * self.weights["filters"].T).reshape(
            -1, EMBEDDING_SIZE
        )
        weight_grads = {
            "filters": np.einsum("tfw,tf->wf", windows, pooled_grads) * _FILTER_MASK,
            "filter_bias": pooled_grads.sum(axis=0),
            "output": errors @ pooled,
            "output_bias": errors.sum(keepdims=True),
        }
        return weight_grads, indices.ravel(), word_grads.repeat(tokens.shape[1], axis=0)

    def _windows(self, tokens: np.ndarray) -> np.ndarray:
        word_vectors = sum(
            self.embeddings.take(indices, axis=0) for indices in tokens.T
        )
        count = len(tokens) - _MAX_FILTER_WIDTH + 1
        return np.concatenate(
            [word_vectors[shift : shift + count] for shift in range(_MAX_FILTER_WIDTH)],
            axis=1,
        )

    def decide(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the output layer to pooled activations and return probabilities."""
        return sigmoid(
            (pooled * self.weights["output"]).sum(axis=1) + self.weights["output_bias"]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
    steps: int = 350,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_rows`` documents and ``max_bytes`` of text.

    The sample comes from ``collect_labelled_sample``. If no documents are labelled, every text
    scores 0.5.
    """
    return train_toxicity_model(
        *collect_labelled_sample(docs, labels, max_rows, max_bytes), steps, seed
    )


def train_toxicity_model(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int
) -> ToxicityModel:
    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    encoded = []
    for tokens, lengths in map(model.encode, iter_text_batches(texts)):
        encoded += np.split(tokens, lengths_to_offsets(lengths)[1:-1])
    lengths = np.array([len(tokens) for tokens in encoded])
    model.embeddings[:, 0] = _pretrain_embeddings(encoded, labels, rng)

    optimizer = Adam(model.weights, rate=0.02, decay=0.01)
    for batch in iter_minibatches(len(encoded), BATCH_SIZE, steps, rng):
        tokens = np.concatenate([encoded[i] for i in batch])
        tokens[rng.random(len(tokens)) < WORD_DROPOUT] = -1
        weight_grads, indices, embedding_grads = model.gradients(
            tokens, lengths[batch], labels[batch]
        )
        optimizer.step(weight_grads)
        # Plain SGD keeps updates proportional to the gradient; adaptive steps would memorise texts.
        np.subtract.at(
            model.embeddings, indices, EMBEDDING_LEARNING_RATE * embedding_grads
        )
        model.embeddings[-1] = 0
    return model


def _init_model(rng: np.random.Generator) -> ToxicityModel:
    """Create a model with zero embeddings and filters that all respond to their first dimension."""
    filters = rng.normal(0, 0.1, _FILTER_MASK.shape)
    filters[::EMBEDDING_SIZE] += 0.5
    weights = {
        "filters": filters * _FILTER_MASK,
        "filter_bias": np.zeros(filters.shape[1]),
        "output": np.zeros(filters.shape[1]),
        "output_bias": np.zeros(1),
    }
    float32_weights = {
        name: value.astype(np.float32) for name, value in weights.items()
    }
    return ToxicityModel(
        np.zeros((BUCKETS + 1, EMBEDDING_SIZE), np.float32), float32_weights
    )


def _pretrain_embeddings(
    encoded: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Pretrain one embedding dimension using a single filter with soft pooling.

    Max pooling backpropagates only to the argmax words, which with zero-initialised embeddings are
    rarely the few informative ones. Log-mean-exp pooling gives every word a gradient and approaches
    the maximum as some activations grow. With AdaGrad, a bucket with consistent gradients across
    many texts gains more weight than a rare one.
    """
    weights, squared_grad_sums = np.zeros((2, BUCKETS + 1), np.float32)
    bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    steps = -(-WARM_UP_EPOCHS * len(encoded) // BATCH_SIZE)
    for batch in iter_minibatches(len(encoded), BATCH_SIZE, steps, rng):
        tokens = np.concatenate([encoded[i] for i in batch])
        lengths = np.array([len(encoded[i]) for i in batch])
        starts = lengths_to_offsets(lengths)[:-1]
        activations = sum(weights[indices] for indices in tokens.T)
        maxima = np.maximum.reduceat(activations, starts)
        exp_activations = np.exp(activations - maxima.repeat(lengths))
        exp_sums = np.add.reduceat(exp_activations, starts)
        errors = sigmoid(maxima + np.log(exp_sums / lengths) + bias) - labels[batch]

        word_grads = exp_activations * (errors / exp_sums).repeat(lengths)
        indices, inverse = np.unique(tokens, return_inverse=True)
        grads = np.bincount(inverse.ravel(), word_grads.repeat(tokens.shape[1]))
        squared_grad_sums[indices] += grads**2
        weights[indices] -= (
            WARM_UP_LEARNING_RATE * grads / (np.sqrt(squared_grad_sums[indices]) + 1e-4)
        )
        weights[-1] = 0
        bias -= 0.5 * errors.mean()
    # Subtract the most that a single text can contribute, then rescale to suit the filters.
    return 0.3 * np.maximum(weights - WARM_UP_EPOCHS * WARM_UP_LEARNING_RATE, 0)


def split_labels(labels: DataFrame, num_folds: int = 10) -> tuple[DataFrame, DataFrame]:
    """Split labels into a training set and one held-out fold for calibration.

    Calibration needs held-out labels because a model is overconfident on its training data.
    """
    is_holdout = pmod(F.hash("doc_id"), lit(num_folds)) == 0
    return labels.filter(~is_holdout), labels.filter(is_holdout)


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, default: float, prior_examples: float = 5.0
) -> DataFrame:
    """Return a ``threshold`` for each ``lang`` with labelled rows, shrunk towards ``default``.

    ``scored`` has doc_id, lang and score; a null language is its own group. Thresholds are searched
    in steps of 0.01 for the highest F1, with ties going to the one nearest ``default``, then the
    lower. The result is a weighted average of that optimum, weighted by the language's
    minority-class count, and ``default``, weighted by ``prior_examples``.
    """
    histogram = (
        scored.select("doc_id", "lang", "score")
        .join(labels.select("doc_id", col("label").cast("int")).distinct(), "doc_id")
        .groupBy("lang", floor(col("score") * 100).alias("bin"))
        .agg(expr("count_if(label = 1) AS toxic"), expr("count_if(label = 0) AS clean"))
    )
    threshold_stats = (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(99))))
        .groupBy("lang", (col("cut") / 100 - default).alias("shift"))
        .agg(
            expr("sum(if(bin >= cut, toxic, 0)) AS caught"),
            expr("sum(if(bin >= cut, toxic + clean, 0)) AS flagged"),
            F.sum("toxic").alias("toxic"),
            least(F.sum("toxic"), F.sum("clean")).alias("examples"),
        )
    )
    f1 = expr("try_divide(2 * caught, flagged + toxic)")
    best = first_per_key(
        threshold_stats, ["lang"], [f1.desc(), F.abs("shift"), "shift"]
    )
    weight = coalesce(try_divide("examples", col("examples") + prior_examples), lit(0))
    return materialize(
        best.select("lang", (default + weight * col("shift")).alias("threshold"))
    )


def flag_toxic_documents(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel, default_threshold: float
) -> DataFrame:
    """Return doc_id, lang, score, the language's ``threshold`` and ``flagged`` for each document.

    ``labels`` are used to calibrate the thresholds and should be held out from training. Languages
    without labels use the default. Duplicate rows and rows with a null id or language are scored
    normally, extra columns are ignored, and empty input produces empty output.
    """
    scored = materialize(
        docs.select("doc_id", "lang", model.score("text").alias("score"))
    )
    thresholds = calibrate_thresholds(scored, labels, default_threshold)
    threshold = coalesce("threshold", lit(default_threshold))
    return scored.join(
        thresholds.withColumnRenamed("lang", "calibrated"),
        expr("lang <=> calibrated"),
        "left",
    ).select(
        *scored.columns,
        threshold.alias("threshold"),
        (scored.score >= threshold).alias("flagged"),
    )
