"""Reconciliation totals and column profiles for auditing load completeness."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, get, lit, struct

from shelfwork.concurrency import map_concurrently
from shelfwork.model import PRODUCT_ATTRIBUTES, REVIEW_CONTENT
from shelfwork.operators.dealing import estimate_num_partitions
from shelfwork.operators.joins import union_all


def summarize_load_totals(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one summary row comparing products' declared review counts with actual counts."""
    no_attributes = " AND ".join(f"{column} IS NULL" for column in PRODUCT_ATTRIBUTES)
    return (
        products.withColumn("known", lit(True))
        .join(_summarize_reviews_by_product(reviews), "asin", "full")
        .selectExpr(
            "count(known) AS n_products",
            f"count_if(known AND {no_attributes}) AS n_discontinued",
            "sum(review_total) AS declared_reviews",
            "sum(present) FILTER (WHERE known) AS matched_reviews",
            "sum(present) FILTER (WHERE known IS NULL) AS unmatched_reviews",
            "count_if(coalesce(present, 0) < review_total) AS n_short",
            "count_if(coalesce(present, 0) > review_total) AS n_over",
        )
        .fillna(0)
    )


def find_review_total_mismatches(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return products whose declared review count differs from the actual count."""
    return (
        products.join(_summarize_reviews_by_product(reviews), "asin", "left")
        .fillna(0, ["present"])
        .selectExpr(
            "asin",
            "review_total",
            "present",
            "coalesce(review_total, 0) - present AS missing",
            "last_review_date",
        )
        .filter("missing != 0")
    )


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews that differ only in ID, returning the lowest ID and the copy count."""
    return (
        reviews.groupBy(*REVIEW_CONTENT)
        .agg(F.min("review_id").alias("review_id"), count("*").alias("copies"))
        .select("review_id", *REVIEW_CONTENT, "copies")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count and total text length.

    The tables are read twice: the first pass counts rows to choose the number of partitions, so
    per-task memory does not grow with table size.
    """
    spark = next(iter(tables.values())).sparkSession
    row_counts = map_concurrently(spark, lambda name: tables[name].count(), tables)
    num_cells = sum(row_counts[name] * len(df.columns) for name, df in tables.items())
    labels, value_counts = [], []
    for table_name, df in tables.items():
        value_counts.append(_count_values_per_batch(df, first_column=len(labels)))
        for name, dtype in df.dtypes:
            label = {
                "table_name": table_name,
                "column_name": name,
                "is_text": dtype == "string",
            }
            labels.append(
                struct(*(lit(value).alias(key) for key, value in label.items()))
            )

    # Add a zero-count null per column so that columns of empty tables appear in the result.
    placeholders = spark.range(len(labels), numPartitions=1).selectExpr(
        "int(id) AS column_no", "string(NULL) AS value", "0L AS n"
    )
    return (
        union_all([*value_counts, placeholders])
        .repartition(estimate_num_partitions(spark, num_cells), "column_no", "value")
        .groupBy("column_no", "value")
        .agg(F.sum("n").alias("n"))
        .groupBy("column_no")
        .agg(
            expr("sum(n) AS row_count"),
            expr("sum(n) FILTER (WHERE value IS NULL) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("sum(n * coalesce(length(value), 0)) AS chars"),
        )
        .withColumn("label", get(array(*labels), col("column_no")))
        .selectExpr(
            *(
                "label.table_name",
                "label.column_name",
                "row_count",
                "null_count",
                "distinct_count",
            ),
            "IF(label.is_text, chars, NULL) AS total_chars",
        )
    )


def _count_values_per_batch(df: DataFrame, first_column: int) -> DataFrame:
    """Count occurrences (``n``) of each ``value`` per column within each Arrow batch.

    This pre-aggregates frequent values before the shuffle. Spark's own partial aggregation would
    hold every distinct value of a task's entire input at once.
    """

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column_index, column in enumerate(batch.columns, first_column):
                values, counts = column.value_counts().flatten()
                column_indices = pa.repeat(
                    pa.scalar(column_index, pa.int32()), len(values)
                )
                yield pa.record_batch(
                    [column_indices, values, counts], ["column_no", "value", "n"]
                )

    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    return string_df.mapInArrow(count_values, "column_no int, value string, n bigint")


def _summarize_reviews_by_product(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("asin").agg(
        count("*").alias("present"), F.max("review_date").alias("last_review_date")
    )
