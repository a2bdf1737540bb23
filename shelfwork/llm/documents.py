"""Helpers for reading corpus tables and selecting documents by row key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length, struct, to_json, xxhash64

from shelfwork.llm.screening import bitmap_prefilter
from shelfwork.operators.joins import salt_hot_keys
from shelfwork.operators.ranking import first_per_key
from shelfwork.storage.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, such as ``documents``, ``pages`` or ``labels``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % n_folds`` equals ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def row_key(*content_columns: str) -> Column:
    """Build a compact document join key that also works with null or duplicate ids."""
    return struct("doc_id", xxhash64(*content_columns).alias("content")).alias(
        "row_key"
    )


def select_rows_by_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """For each ``row_key`` in ``selected_keys``, return one full row of ``docs`` with that ``key``.

    The other columns of ``selected_keys`` are used to salt hot keys across tasks. If there are no
    hot keys, the documents are shuffled once.
    """
    join_keys = materialize(
        selected_keys.withColumn("row_key", _row_key(col("row_key")))
    )
    deduplicated = _deduplicate_by_key(_key_documents(docs, key))
    return salt_hot_keys(join_keys, "row_key").join(deduplicated).select("document.*")


def apply_keep_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return one full row of ``docs`` for each ``key`` marked as kept.

    ``decisions`` has ``row_key`` and ``kept`` for every row of ``docs``. Rows that
    ``bitmap_prefilter`` shows to be neither dropped nor duplicated skip the shuffle.
    """
    decision_counts = decisions.groupBy(_row_key(col("row_key")), "kept").count()
    duplicate_or_dropped = materialize(decision_counts.filter("count > 1 OR NOT kept"))
    flagged = bitmap_prefilter(
        _key_documents(docs, key), duplicate_or_dropped, "row_key"
    )
    candidates = _deduplicate_by_key(flagged.filter("may_be_listed"))
    retained = candidates.join(
        duplicate_or_dropped.filter("NOT kept"), "row_key", "left_anti"
    )
    return (
        flagged.filter("NOT may_be_listed").unionByName(retained).select("document.*")
    )


def _row_key(key: Column) -> Column:
    # Use a string key: Spark casts struct keys that differ in nullability, adding a join shuffle.
    return key.cast("string").alias("row_key")


def _key_documents(docs: DataFrame, key: Column) -> DataFrame:
    return docs.select(_row_key(key), struct("*").alias("document"))


def _deduplicate_by_key(keyed_docs: DataFrame) -> DataFrame:
    return first_per_key(
        keyed_docs, ["row_key"], [to_json(col("document").dropFields("text"))]
    )
