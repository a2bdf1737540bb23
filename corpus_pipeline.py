"""Pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last return rows of ``docs`` unchanged,
preserving any extra columns regardless of name. Null text is treated as empty, text is never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.llm import queries
from shelfwork.llm.documents import read_corpus_table
from shelfwork.llm.exact_dedup import drop_exact_duplicates
from shelfwork.llm.packing import pack_pieces
from shelfwork.llm.quality import filter_by_quality_score
from shelfwork.llm.simhash import drop_near_duplicates
from shelfwork.storage.scratch import discard_unreferenced, materialize, tidies_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Duplicate rows are kept or dropped together. If there are no labels, all documents are dropped.
    """
    model = queries.production_quality_model(spark, sf_dir)
    return filter_by_quality_score(docs, model, queries.DECISION_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the mixture weights, each at most twice. Drop documents with no words."""
    return queries.production_mixture(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks of token ids into sequences."""
    return pack_pieces(queries.production_pieces(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


@tidies_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        discard_unreferenced(docs)
    return docs
