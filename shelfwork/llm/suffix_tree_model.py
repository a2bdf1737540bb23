"""A word-level probabilistic suffix tree, based on Ron, Singer and Tishby, "The power of amnesia".

A *state* is a context of one or more words whose next-token distribution diverges enough from
that of its parent, the context without its first word. Each token is scored by the longest state
that is a suffix of the preceding text. The root holds unigram frequencies with add-half smoothing.

The tree is stored as a table that grows with the corpus and is never collected or broadcast.
N-grams are keyed by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod

from shelfwork.llm.arrays import lengths_to_offsets, pair_hashes
from shelfwork.llm.documents import total_bytes
from shelfwork.llm.settings import eager_shuffle_cleanup, temporary_settings
from shelfwork.llm.shards import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    SHARD_RECORDS,
    ShardedLookup,
    ShuffleRoute,
    count_parts,
    pack_by_shard,
    unpack_records,
)
from shelfwork.llm.sieve import broadcast_bloom_filter, might_contain
from shelfwork.llm.texts import Words, lower_ascii, iter_text_batches
from shelfwork.operators.joins import union_all
from shelfwork.storage.scratch import discard_unreferenced, materialize, tidies_scratch

# Keys of the sentinels around each text. START is only used as context; END is scored as a token.
START, END = 1, 2

# Approximate bytes of text per distinct n-gram of a given length within a block.
BYTES_PER_NGRAM = 8

# N-gram counts are pre-aggregated over this many bytes of text before the shuffle.
COUNT_BUFFER_BYTES = 6 << 20

_NGRAM_COUNT_DTYPE = np.dtype([("context", "u8"), ("suffix", "u8"), ("count", "u8")])
_NGRAM_STATS_DTYPE = np.dtype(
    [("count", "i8"), ("log_probability", "f4"), ("log_backoff", "f4")]
)
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree with its training token count and vocabulary size.

    ``tree`` has one row per n-gram ``key``. ``count`` is set for unigrams. ``log_probability`` is
    the log probability of the last token given the preceding state. ``log_backoff`` is set for
    states and scales the parent's probabilities for tokens that the state does not store.
    """

    tree: DataFrame
    max_depth: int
    train_tokens: int
    vocabulary_size: int

    def score(self, docs: DataFrame, passes: int = 2) -> DataFrame:
        """Return one row per document with doc_id, n_tokens, n_known, base_score and score.

        Tokens are the ASCII-lowercased words of the full text plus one end token, so a null or
        empty text has only the end token. Both scores are log10 probabilities; base_score uses
        only the root. Duplicate rows and null ids are scored like any other row, extra columns
        are ignored, and empty input produces empty output.

        The lookups shuffle several times the input size, so documents are split across sequential
        ``passes`` and only one pass's shuffle data is on disk at a time.
        """
        spark = docs.sparkSession
        input_df = docs.select(col("doc_id").cast("bigint"), "text")
        pass_bytes = total_bytes(input_df, "text") / passes
        candidate_ngrams = self.tree.filter("log_probability IS NOT NULL OR leads_on")
        block_factory = partial(
            _ScoringBlock,
            sieve=broadcast_bloom_filter(candidate_ngrams),
            max_depth=self.max_depth,
            root_total=_root_total(self.train_tokens, self.vocabulary_size),
        )
        lookup = ShardedLookup(
            block_factory,
            _lookup_ngram_stats,
            np.take,
            np.dtype("u8"),
            _NGRAM_STATS_DTYPE,
            _SCORES_SCHEMA,
        )
        num_blocks = count_parts(spark, pass_bytes, BLOCK_BYTES)
        num_shards = count_parts(
            spark, pass_bytes / BYTES_PER_NGRAM + self.tree.count(), SHARD_RECORDS
        )
        stats_df = self.tree.drop("leads_on").dropna(
            how="all", subset=list(_NGRAM_STATS_DTYPE.names)
        )
        bucket = pmod(F.hash("doc_id"), lit(passes))
        with eager_shuffle_cleanup(spark):
            return union_all(
                materialize(
                    lookup.run(
                        input_df.filter(bucket == i), num_blocks, num_shards, stats_df
                    )
                )
                for i in range(passes)
            )


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 5,
    min_divergence: float = 2.0,
    discount: float = 0.75,
) -> SuffixTreeModel:
    """Fit a suffix tree on all texts in ``docs``, with contexts of up to ``max_depth`` words.

    Each context stores the tokens that follow it at least ``min_count`` times, with ``discount``
    subtracted from each count. The remaining probability mass goes to all other tokens in
    proportion to the parent's distribution. A context is retained as a state if its occurrence
    count times its Kullback-Leibler divergence from the parent is at least ``min_divergence`` nats
    per stored token, or if it is a suffix of a longer state.
    Empty input produces a root-only tree with an empty vocabulary.
    """
    if max_depth < 1 or not 0 < discount < min_count:
        raise ValueError(
            "max_depth must be positive, and discount between 0 and min_count"
        )
    spark = docs.sparkSession
    arrow_batch_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(COUNT_BUFFER_BYTES)
    }
    with eager_shuffle_cleanup(spark), temporary_settings(spark, arrow_batch_conf):
        tree = _build_tree(
            docs.select("text"), max_depth, min_count, min_divergence, discount
        )
    return SuffixTreeModel(tree, max_depth, *_count_tokens(tree))


@tidies_scratch
def _build_tree(
    texts: DataFrame,
    max_depth: int,
    min_count: int,
    min_divergence: float,
    discount: float,
) -> DataFrame:
    unigrams, *higher_order_ngrams = _find_frequent_ngrams(
        texts, max_depth + 1, min_count
    )
    root_total = _root_total(*_count_tokens(unigrams))
    levels = [unigrams.withColumn("probability", (col("count") + 0.5) / root_total)]
    for ngrams in higher_order_ngrams:
        levels.append(materialize(_with_probabilities(ngrams, levels[-1], discount)))
    discard_unreferenced(*levels)

    stats_dfs = [
        unigrams.select("key", "count", (col("count") >= min_count).alias("leads_on"))
    ]
    required_contexts = texts.sparkSession.createDataFrame([], "context bigint")
    for successors in reversed(levels[1:]):
        states = materialize(
            _select_retained_states(successors, required_contexts, min_divergence)
        )
        required_contexts = states.selectExpr("parent AS context").distinct()
        stats_dfs += [
            states.selectExpr("context AS key", "log_backoff"),
            successors.join(
                states.select("context", "log_backoff"), "context", "left"
            ).selectExpr(
                "key",
                "if(log_backoff IS NULL, NULL, float(log10(probability))) AS log_probability",
                f"{successors is not levels[-1]} AS leads_on",
            ),
        ]
    merged_df = stats_dfs[0]
    for stats_df in stats_dfs[1:]:
        merged_df = merged_df.unionByName(stats_df, allowMissingColumns=True)
    return materialize(
        merged_df.groupBy("key").agg(
            *(F.max(name).alias(name) for name in merged_df.columns[1:])
        )
    )


def _find_frequent_ngrams(
    texts: DataFrame, max_length: int, min_count: int
) -> list[DataFrame]:
    """Return exact counts of all unigrams and of longer n-grams seen at least ``min_count`` times.

    An n-gram cannot be more frequent than its ``context`` (all but the last token) or ``suffix``
    (all but the first), so each pass only shuffles n-grams for which the previous pass found both.
    """
    spark = texts.sparkSession
    text_bytes = total_bytes(texts, "text")
    num_shards = count_parts(spark, text_bytes / BYTES_PER_NGRAM, SHARD_RECORDS)
    route = ShuffleRoute.between(
        count_parts(spark, text_bytes, COUNT_BUFFER_BYTES), num_shards
    )
    levels: list[DataFrame] = []
    bloom_filter = None
    for length in range(1, max_length + 1):
        if levels:
            bloom_filter = broadcast_bloom_filter(
                union_all(levels).filter(col("count") >= min_count)
            )
        levels.append(
            _count_ngrams(
                texts, length, bloom_filter, route, min_count if levels else 1
            )
        )
        if bloom_filter:
            bloom_filter.destroy()
    return levels


def _count_ngrams(
    texts: DataFrame,
    length: int,
    sieve: Broadcast | None,
    route: ShuffleRoute,
    min_count: int,
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All of a task's batches go to the same shuffle band, so a retry with different batch
        # boundaries still sends the same totals.
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            for text_batch in iter_text_batches(batch["text"], COUNT_BUFFER_BYTES):
                ngrams = next(
                    islice(
                        _iter_ngrams(_tokenize(text_batch)[0], sieve), length - 1, None
                    )
                )
                keys, records = _sum_counts_by_key(
                    ngrams.keys, ngrams.contexts, ngrams.suffixes, None
                )
                yield from pack_by_shard(
                    keys, records, route.shards(1), partition_id
                ).to_batches()

    def merge_counts(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        records = unpack_records(group, _NGRAM_COUNT_DTYPE)
        contexts = records["context"]
        suffixes = records["suffix"]
        keys = pair_hashes(contexts, suffixes) if length > 1 else suffixes
        return _sum_counts_by_key(keys, contexts, suffixes, records["count"])

    def finalize_counts(group: pa.Table) -> pa.Table:
        keys, records = merge_counts(group)
        is_frequent = records["count"] >= min_count
        columns = {
            "key": keys,
            **{name: records[name] for name in _NGRAM_COUNT_DTYPE.names},
        }
        return pa.table(
            {name: data[is_frequent].astype(np.int64) for name, data in columns.items()}
        )

    by_shard = route.deliver(
        texts.mapInArrow(count_partition, PACKET_SCHEMA), merge_counts
    )
    schema = "key bigint, context bigint, suffix bigint, count bigint"
    return materialize(by_shard.applyInArrow(finalize_counts, schema))


def _sum_counts_by_key(
    keys: np.ndarray,
    contexts: np.ndarray,
    suffixes: np.ndarray,
    counts: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    source_indices = np.empty(len(unique_keys), np.int64)
    source_indices[inverse] = np.arange(len(keys))
    columns = [
        contexts[source_indices],
        suffixes[source_indices],
        np.bincount(inverse, counts),
    ]
    return unique_keys, np.rec.fromarrays(columns, dtype=_NGRAM_COUNT_DTYPE)


def _with_probabilities(
    ngrams: DataFrame, lower_order: DataFrame, discount: float
) -> DataFrame:
    """Add the probability of each n-gram's last token under its context and the parent context."""
    contexts = lower_order.selectExpr(
        "key AS context", "count AS occurrences", "suffix AS parent"
    )
    suffixes = lower_order.selectExpr(
        "key AS suffix", "probability AS parent_probability"
    )
    probability = (col("count") - discount) / col("occurrences")
    joined_df = ngrams.join(suffixes, "suffix").join(contexts, "context")
    return joined_df.withColumn("probability", probability)


def _select_retained_states(
    successors: DataFrame, required_contexts: DataFrame, min_divergence: float
) -> DataFrame:
    """Return the contexts that meet the divergence threshold or are parents of longer states."""
    contexts = successors.groupBy("context", "parent", "occurrences").agg(
        count("*").alias("listed"),
        expr(
            "sum(probability * ln(probability / parent_probability)) AS listed_divergence"
        ),
        expr("1 - sum(probability) AS rest"),
        expr("1 - sum(parent_probability) AS parent_rest"),
    )
    weighted_divergence = expr(
        "occurrences * (listed_divergence + rest * ln(rest / parent_rest))"
    )
    return (
        contexts.join(
            required_contexts.withColumn("is_needed", lit(True)), "context", "left"
        )
        .filter(
            (weighted_divergence >= min_divergence * col("listed")) | col("is_needed")
        )
        .selectExpr(
            "context", "parent", "float(log10(rest / parent_rest)) AS log_backoff"
        )
    )


def _count_tokens(ngrams: DataFrame) -> tuple[int, int]:
    total, vocabulary_size = (
        ngrams.filter(f"key != {START}").agg(F.sum("count"), count("count")).first()
    )
    return total or 0, vocabulary_size


def _root_total(train_tokens: int, vocabulary_size: int) -> float:
    return train_tokens + 0.5 * (vocabulary_size + 1)


class _NgramOccurrences(NamedTuple):
    """Occurrences of n-grams of one length. ``places`` holds the position of each last token."""

    places: np.ndarray
    keys: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with START and END around each text, and the per-text offsets."""
    words = Words(lower_ascii(texts))
    offsets = lengths_to_offsets(words.counts + 2)
    tokens = np.zeros(offsets[-1], np.uint64)
    tokens[offsets[:-1]], tokens[offsets[1:] - 1] = START, END
    tokens[tokens == 0] = words.hashes()
    return tokens, offsets


def _iter_ngrams(
    tokens: np.ndarray, sieve: Broadcast | None
) -> Iterator[_NgramOccurrences]:
    """Yield unigrams, then successively longer n-grams.

    An n-gram is included only if both its context and its suffix pass the Bloom filter ``sieve``.
    """
    ngrams = _NgramOccurrences(
        np.arange(len(tokens)), tokens, np.zeros_like(tokens), tokens
    )
    while True:
        yield ngrams
        is_candidate = might_contain(sieve.value, ngrams.keys)
        positions = ngrams.places[is_candidate]
        keys = ngrams.keys[is_candidate]
        ends = (
            np.flatnonzero((np.diff(positions) == 1) & (tokens[positions[1:]] != START))
            + 1
        )
        contexts, suffixes = keys[ends - 1], keys[ends]
        ngrams = _NgramOccurrences(
            positions[ends], pair_hashes(contexts, suffixes), contexts, suffixes
        )


def _lookup_ngram_stats(keys: np.ndarray, shard: pa.Table) -> np.ndarray:
    """Look up each key in one shard of the tree. Missing values default to a count of 0 and NaN."""
    shard = shard.sort_by("key")
    shard_keys = np.append(shard["key"].to_numpy(), np.iinfo(np.int64).max)
    stats = np.empty(len(shard_keys), _NGRAM_STATS_DTYPE)
    for name, default in zip(_NGRAM_STATS_DTYPE.names, (0, math.nan, math.nan)):
        stats[name] = np.append(shard[name].fill_null(default).to_numpy(), default)
    lookup_keys = keys.view(np.int64)
    indices = np.searchsorted(shard_keys, lookup_keys)
    return stats[np.where(shard_keys[indices] == lookup_keys, indices, -1)]


class _ScoringBlock:
    """Scores a block of documents by looking up their unigrams and candidate longer n-grams."""

    def __init__(
        self, docs: pa.Table, sieve: Broadcast, max_depth: int, root_total: float
    ):
        self._ids = docs["doc_id"]
        self._root_total = root_total
        tokens, self._bounds = _tokenize(docs["text"])
        self._places = [np.arange(len(tokens))]
        keys = [tokens]
        for ngrams in islice(_iter_ngrams(tokens, sieve), 1, max_depth + 1):
            is_candidate = might_contain(sieve.value, ngrams.keys)
            self._places.append(ngrams.places[is_candidate])
            keys.append(ngrams.keys[is_candidate])
        self.keys, self._inverse = np.unique(np.concatenate(keys), return_inverse=True)
        self.questions = self.keys

    def finish(self, lookup_results: np.ndarray) -> pa.Table:
        level_offsets = lengths_to_offsets(
            [len(positions) for positions in self._places]
        )
        stats = np.split(lookup_results[self._inverse], level_offsets[1:-1])
        counts = stats[0]["count"]
        base_scores = np.log10((counts + 0.5) / self._root_total)

        # Traverse the tree from the root: each longer matching state updates its parent's score.
        scores = base_scores.copy()
        for (context_ends, contexts), (ends, successors) in pairwise(
            zip(self._places, stats)
        ):
            is_state = ~np.isnan(contexts["log_backoff"])
            scores[context_ends[is_state] + 1] += contexts["log_backoff"][is_state]
            has_probability = ~np.isnan(successors["log_probability"])
            scores[ends[has_probability]] = successors["log_probability"][
                has_probability
            ]

        return pa.table(
            {
                "doc_id": self._ids,
                "n_tokens": np.diff(self._bounds) - 1,
                "n_known": self._sum_by_text((counts > 0).astype(np.int64)),
                "base_score": self._sum_by_text(base_scores),
                "score": self._sum_by_text(scores),
            }
        )

    def _sum_by_text(self, values: np.ndarray) -> np.ndarray:
        starts = self._bounds[:-1]
        values[starts] = 0
        return np.add.reduceat(values, starts)
