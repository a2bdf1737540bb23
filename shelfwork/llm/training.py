"""Shared classifier training utilities: bounded sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from shelfwork.operators.joins import union_all
from shelfwork.storage.scratch import materialize, scratch_scope

Weights = dict[str, np.ndarray]


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect full texts and labels, up to ``max_rows`` and ``max_bytes``, half for each class.

    ``labels`` has doc_id and ``label``. Rows with a null id or a label other than 0 or 1 are
    ignored. Documents are sampled by hash, so the sample does not depend on partitioning. Texts are
    deduplicated per label, and null text is treated as empty.
    """
    matched_labels = labels.select("doc_id", col("label").cast("int")).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    id_hash = xxhash64("doc_id")
    with scratch_scope():
        candidates = materialize(matched_labels.distinct())
        sampled_labels = union_all(
            candidates.filter(col("label") == label)
            .orderBy(id_hash)
            .limit(max_rows // 2)
            for label in (0, 1)
        )
        texts = (
            docs.select("doc_id", coalesce("text", lit("")).alias("text"))
            .join(broadcast(sampled_labels), "doc_id")
            .filter(octet_length("text") <= max_bytes // 2)
            .select("text", "label", xxhash64("text", "label").alias("key"))
        )
        texts = materialize(texts.distinct())
        # Duplicate ids can fan out the join to more texts than were sampled.
        label_window = Window.partitionBy("label").orderBy("key")
        within_budget = (
            texts.select("label", "key", octet_length("text").alias("bytes"))
            .orderBy("key")
            .limit(max_rows)
            .withColumn("bytes", F.sum("bytes").over(label_window))
            .filter(col("bytes") <= max_bytes // 2)
        )
        sample = (
            texts.join(broadcast(within_budget), "key", "left_semi")
            .toArrow()
            .sort_by("key")
        )
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(
        np.float32
    )


def iter_minibatches(
    num_rows: int, batch_size: int, steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield row indices for each training step, reshuffling every epoch."""
    pending = np.empty(0, np.int64)
    for _ in range(steps if num_rows else 0):
        if len(pending) < batch_size:
            pending = np.append(pending, rng.permutation(num_rows))
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        yield batch


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Kingma and Ba's Adam optimiser with decoupled weight decay. Updates the weights in place."""

    def __init__(self, weights: Weights, rate: float, decay: float):
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            weight = self._weights[name]
            mean = self._means[name]
            mean_square = self._squares[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            scale = np.sqrt(mean_square / (1 - 0.999**self._steps)) + 1e-6
            weight -= self._rate * (
                mean / (1 - 0.9**self._steps) / scale + self._decay * weight
            )
