"""Tokenize documents and split the token ids into chunks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from shelfwork.llm.arrays import lengths_to_offsets, segment_positions
from shelfwork.llm.texts import to_binary_array, iter_text_batches

ID_TYPE = np.dtype("<u4")

# Size limit of each worker's word-to-token-ids cache. Uncached words are re-encoded on demand.
WORD_CACHE_BYTES = 32 << 20

# Bytes of text per batch when deduplicating words.
WORD_BATCH_BYTES = 6 << 20

_ENCODING_BATCH_BYTES = 1 << 16
_CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split into chunks of up to ``max_length``.

    Each chunk has doc_id, ``start`` (its token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` packed as little-endian uint32. A null or empty text produces only the EOS token.
    Duplicate rows and null ids are chunked like any other row; extra columns are ignored.

    ``by_word`` encodes each distinct word only once, which is several times faster. It is only
    correct for tokenizers that drop whitespace and never merge across it.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers cache broadcast values across tasks, so an encoder stored in this one is reused too.
    worker_state = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = _CachingEncoder(
                worker_state.value["definition"]
            )
        encoder = worker_state.value["encoder"]
        for batch in batches:
            offset = 0
            for texts in iter_text_batches(batch["text"], WORD_BATCH_BYTES):
                ids = (
                    encoder.encode_by_word(texts) if by_word else encoder.encode(texts)
                )
                yield _pieces(
                    batch["doc_id"].slice(offset, len(texts)), ids, max_length, eos_id
                )
                offset += len(texts)
        pa.default_memory_pool().release_unused()

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_partition, _CHUNKS_SCHEMA
    )


def _pieces(
    doc_ids: pa.Array, ids: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    token_counts = ids.value_lengths().to_numpy().astype(np.int64)
    ids_with_eos = np.insert(
        ids.flatten().to_numpy(), token_counts.cumsum(), eos_id
    ).astype(ID_TYPE)
    doc_indices, chunk_indices = segment_positions(token_counts // max_length + 1)
    starts = chunk_indices * max_length
    doc_tokens = token_counts[doc_indices] + 1
    lengths = np.minimum(doc_tokens - starts, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens,
            "ids": to_binary_array(ids_with_eos, lengths_to_offsets(lengths)),
        }
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches the token ids of previously seen words."""

    def __init__(self, definition: str):
        # Each task has one core, so a thread pool would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            batch.to_pylist()
            for batch in iter_text_batches(texts, _ENCODING_BATCH_BYTES)
        )
        encodings = chain.from_iterable(
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            (encoding.ids for encoding in encodings), self._ids.type, size=len(texts)
        )

    def encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _recall(self, unique_words: pa.Array) -> pa.ListArray:
        """Return the token ids for ``unique_words``, encoding only the cache misses."""
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self.encode(uncached_words)])
        if self._words.nbytes + uncached_words.nbytes + ids.nbytes <= WORD_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)
