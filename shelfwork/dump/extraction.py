"""Extract products, edges and reviews from dump records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    shiftright,
    sort_array,
    transform,
)

from shelfwork.dump.categories import path_nodes
from shelfwork.dump.framing import RECORD_KEY
from shelfwork.dump.lines import REVIEW_TOKENS
from shelfwork.dump.records import Dump, well_formed
from shelfwork.model import PRODUCT_ATTRIBUTES, REVIEWS
from shelfwork.operators.ranking import first_per_key
from shelfwork.operators.running import RUN_BITS, aggregate_preceding

_PRODUCT_COLUMNS = (*RECORD_KEY, "asin", "id", *PRODUCT_ATTRIBUTES, "discontinued")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the first well-formed record for each ASIN, in dump order."""
    return first_per_key(well_formed(records), ["asin"], RECORD_KEY)


def product_rows(records: DataFrame) -> DataFrame:
    """Select the record key and product attributes of each record."""
    return records.select(*_PRODUCT_COLUMNS)


def listed_edges(records: DataFrame) -> DataFrame:
    """Return one directed edge per listed similar ASIN, even if it has no matching product."""
    return records.select(
        *RECORD_KEY, "asin", explode("similar_asins").alias("similar_asin")
    )


def review_summaries(dump: Dump) -> DataFrame:
    """Return declared review statistics and the actual mean rating for records with a summary."""
    reviews = dump.lines.filter("kind = 'review'")
    avg_ratings = reviews.groupBy(*RECORD_KEY).agg(
        avg("rating").alias("actual_avg_rating")
    )
    records_with_summary = dump.records.filter("downloaded IS NOT NULL")
    return records_with_summary.join(avg_ratings, list(RECORD_KEY), "left").selectExpr(
        *RECORD_KEY,
        "asin",
        "total",
        "downloaded",
        "total - downloaded AS not_downloaded",
        "declared_avg_rating",
        "actual_avg_rating",
    )


def numbered_reviews(
    dump: Dump, scope: Sequence[str] = (), first_id: int = 0
) -> DataFrame:
    """Assign consecutive review ids in dump order, restarting for each value of ``scope``.

    Ids come from a prefix sum of per-record review counts, so the reviews are never sorted. Each
    review also includes its source file, record and line, and its position ``pos`` in the record.
    """
    return number_reviews_from_offsets(
        dump, review_offsets(dump.records, scope), first_id
    )


def review_offsets(records: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return records with reviews, counting any preceding reviews in ``reviews_before``."""
    return aggregate_preceding(
        records.filter("downloaded > 0").select(*RECORD_KEY, "asin", "downloaded"),
        "reviews_before",
        F.sum,
        col("downloaded"),
        group=scope,
        order=RECORD_KEY,
        chunk=[col("file_name"), shiftright("record_no", RUN_BITS)],
    )


def number_reviews_from_offsets(
    dump: Dump, offsets: DataFrame, first_id: int = 0
) -> DataFrame:
    """Compute ``numbered_reviews`` from precomputed ``review_offsets``."""
    return (
        dump.with_records(offsets)
        .reviews("asin", "reviews_before", "downloaded")
        .withColumn("pos", expr("downloaded - reviews_left"))
        .withColumn(
            "review_id", expr(f"{first_id} + coalesce(reviews_before, 0) + (pos - 1)")
        )
        .select(*RECORD_KEY, "line_no", "pos", *REVIEWS.columns)
    )


def nested_records(dump: Dump) -> DataFrame:
    """Return one nested row per record, with similar ASINs, paths and reviews in source order."""
    paths = expr("collect_list(struct(line_no, value)) FILTER (WHERE kind = 'path')")
    reviews = expr(
        f"collect_list(struct(line_no, struct({', '.join(REVIEW_TOKENS)}) AS review))"
        " FILTER (WHERE kind = 'review')"
    )
    # Include the Id line so records without paths or reviews still get a row, with empty arrays.
    record_arrays = (
        dump.lines.filter("kind IN ('Id', 'path', 'review')")
        .groupBy("record_no", "file_name")
        .agg(sort_array(paths).alias("paths"), sort_array(reviews).alias("reviews"))
    )
    return dump.records.join(record_arrays, ["record_no", "file_name"]).select(
        *_PRODUCT_COLUMNS,
        "similar_asins",
        transform("paths.value", path_nodes).alias("paths"),
        col("reviews.review").alias("reviews"),
    )
