"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, map_from_arrays

from shelfwork.llm.documents import in_fold, read_corpus_table
from shelfwork.llm.exact_dedup import find_exact_duplicates
from shelfwork.llm.hard_negatives import mine_hard_negatives, quantize
from shelfwork.llm.html_extraction import extract_main_text
from shelfwork.llm.mixing import Mixture, mix_sources, cyclic_weights
from shelfwork.llm.packing import pack_pieces
from shelfwork.llm.quality import QualityModel, fit_quality_model
from shelfwork.llm.simhash import near_duplicate_groups
from shelfwork.llm.substring_dedup import remove_repeated_passages
from shelfwork.llm.suffix_tree_model import fit_suffix_tree
from shelfwork.llm.tokens import tokenize_and_chunk
from shelfwork.llm.toxicity import (
    fit_toxicity_model,
    flag_toxic_documents,
    split_labels,
)
from shelfwork.llm.url_filters import build_url_filter

DECISION_THRESHOLD = 0.7
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
REPEAT_BYTES = 50
SEQUENCE_LENGTH = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
EMBEDDING_SCALE = 256
ANCHOR_INTERVAL = 50

# Allowlist and blocklist rules, keyed by host and path prefix.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# The fold held out from each model's training data, as (number of folds, fold index).
LANGUAGE_MODEL_HOLDOUT = (5, 1)
QUALITY_HOLDOUT = (4, 2)
TOXICITY_HOLDOUT = (3, 1)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    decisions = find_exact_duplicates(spark, f"{data_dir}/documents.parquet")
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", hex_fingerprint, "component_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a suffix tree model and a unigram baseline."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = fit_suffix_tree(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    score = production_quality_model(spark, data_dir).score("text").alias("score")
    return _with_prediction(
        _read_documents(spark, data_dir).select("doc_id", score), QUALITY_HOLDOUT
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    return production_mixture(_read_documents(spark, data_dir)).usage()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum of its token ids."""
    pieces = production_pieces(_read_documents(spark, data_dir)).drop("ids")
    return pack_pieces(pieces, SEQUENCE_LENGTH)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, thresholded both globally and per language."""
    docs = _read_documents(spark, data_dir)
    train_labels, calibration_labels = split_labels(
        _training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    )
    flags = flag_toxic_documents(
        docs,
        calibration_labels,
        fit_toxicity_model(docs, train_labels),
        DECISION_THRESHOLD,
    )
    return _with_prediction(flags, TOXICITY_HOLDOUT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a digest of the remainder."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir), REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule, and whether it is allowed."""
    rule_map = map_from_arrays(lit(list(URL_RULES)), lit(list(URL_RULES.values())))
    url_filter = build_url_filter(spark.tvf.explode(rule_map).toDF("rule", "verdict"))
    verdicts = url_filter.judge(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    )
    return verdicts.drop("url")


def production_triples(embeddings: DataFrame) -> DataFrame:
    """Mine three hard negatives for each of the top five positives of every 50th embedding."""
    vectors = embeddings.withColumn("vector", quantize("embedding", EMBEDDING_SCALE))
    is_anchor = col("vec_id") % ANCHOR_INTERVAL == 0
    return mine_hard_negatives(
        vectors, is_anchor, positives=5, negatives=3, band_percent=(50, 95)
    )


def production_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels = _training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT)
    return fit_quality_model(_read_documents(spark, data_dir), labels)


def production_mixture(docs: DataFrame) -> Mixture:
    """Mix sources with cyclic weights 5, 2 and 1, a 150% word budget and at most two epochs."""
    return mix_sources(docs, cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def production_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces with checksums.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_ID, by_word=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~in_fold(*holdout)).select(
        "doc_id", col(label_col).alias("label")
    )


def _with_prediction(scored: DataFrame, holdout: tuple[int, int]) -> DataFrame:
    return scored.select(
        "doc_id",
        in_fold(*holdout).alias("held_out"),
        "score",
        (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted"),
        *scored.drop("doc_id", "score").columns,
    )
