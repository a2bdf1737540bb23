"""Parse a dump into records with their attributes and validation errors.

Category paths and reviews remain one row per line, and each record is aggregated to a
fixed-width row, so records can be arbitrarily long.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    when,
)

from shelfwork.dump.framing import RECORD_KEY, frame_lines
from shelfwork.dump.lines import (
    LABELS,
    REVIEW_TOKENS,
    parse_similar_codes,
    classify_lines,
)
from shelfwork.functions.text import null_if_empty, token, tokens
from shelfwork.functions.values import to_count, to_integer, to_number, to_record_id
from shelfwork.storage.scratch import materialize

# Lines needed to build a record's row. Excludes valid paths and all valid reviews except the last.
_AFFECTS_RECORD = "kind NOT IN ('path', 'review') OR fault IS NOT NULL OR is_bad_review OR reviews_left = 0"


@dataclass(frozen=True)
class Dump:
    """A parsed dump: its records, possibly filtered, and the classified lines of all records."""

    records: DataFrame
    lines: DataFrame

    def with_records(self, records: DataFrame) -> Dump:
        return replace(self, records=records)

    def well_formed(self) -> Dump:
        return self.with_records(well_formed(self.records))

    def paths(self) -> DataFrame:
        """Return one row per category path in the records, as raw text."""
        paths = self.lines.filter("kind = 'path'").selectExpr(
            *RECORD_KEY, "line_no", "value AS path"
        )
        return paths.join(self.records.select(*RECORD_KEY, "asin"), list(RECORD_KEY))

    def reviews(self, *record_columns: str) -> DataFrame:
        """Return one row per review in the records, joined to the given columns of its record."""
        return (
            self.lines.filter("kind = 'review'")
            .select(*RECORD_KEY, "line_no", "reviews_left", *REVIEW_TOKENS)
            .join(self.records.select(*RECORD_KEY, *record_columns), list(RECORD_KEY))
        )


@dataclass(frozen=True)
class MaterializedDump(Dump):
    """A dump whose selected records and joined paths are materialized once for reuse."""

    saved_paths: DataFrame

    @classmethod
    def of(cls, dump: Dump) -> MaterializedDump:
        materialized = dump.with_records(materialize(dump.records))
        return cls(
            materialized.records, materialized.lines, materialize(materialized.paths())
        )

    def with_records(self, records: DataFrame) -> Dump:
        return Dump(records, self.lines)

    def paths(self) -> DataFrame:
        return self.saved_paths


def parse_dump(lines: DataFrame, paths: bool = True, reviews: bool = True) -> Dump:
    """Parse and materialize dump lines, optionally omitting valid path or review lines."""
    is_requested = f"({paths} AND kind = 'path') OR ({reviews} AND kind = 'review')"
    classified_lines = materialize(
        classify_lines(frame_lines(lines)).filter(
            f"{_AFFECTS_RECORD} OR {is_requested}"
        )
    )
    return Dump(materialize(_records(classified_lines)), classified_lines)


def dump_records(lines: DataFrame) -> DataFrame:
    """Return one row per record with attributes, similar ASINs, review statistics and ``faults``."""
    return _records(classify_lines(frame_lines(lines)))


def well_formed(records: DataFrame) -> DataFrame:
    """Return the records with no validation errors."""
    return records.filter("size(faults) = 0")


def record_faults(records: DataFrame) -> DataFrame:
    """Return one row per record and validation error."""
    return records.select(*RECORD_KEY, explode("faults").alias("error"), "asin")


def _records(classified_lines: DataFrame) -> DataFrame:
    is_active = ~col("discontinued")
    summary = col("summary")
    total = to_count(token(summary, 2))
    return (
        _aggregate_records(classified_lines.filter(_AFFECTS_RECORD))
        .withColumns(
            {"similar": tokens("similar_text"), "summary": tokens("reviews_text")}
        )
        .select(
            *RECORD_KEY,
            null_if_empty("asin_text").alias("asin"),
            to_record_id(col("id_text")).alias("id"),
            when(is_active, null_if_empty("title_text")).alias("title"),
            when(is_active, null_if_empty("group_text")).alias("product_group"),
            when(is_active, to_integer(col("salesrank_text"))).alias("sales_rank"),
            when(is_active, total).alias("review_total"),
            "discontinued",
            coalesce(parse_similar_codes(col("similar")), array()).alias(
                "similar_asins"
            ),
            total.alias("total"),
            to_count(token(summary, 4)).alias("downloaded"),
            to_number(token(summary, 7)).alias("declared_avg_rating"),
            _detect_faults().alias("faults"),
        )
    )


def _aggregate_records(classified_lines: DataFrame) -> DataFrame:
    """Aggregate to one row per record, with each label's first value and any line-level errors."""
    label = when(col("kind").isin(*LABELS), col("kind"))
    first_values = (
        expr(
            f"min_by(value, line_no) FILTER (WHERE kind = '{name}') AS {name.lower()}_text"
        )
        for name in LABELS
    )
    return classified_lines.groupBy("record_no", "file_name").agg(
        *first_values,
        (count(label) > size(collect_set(label))).alias("repeats_label"),
        collect_set("fault").alias("line_faults"),
        expr("count_if(kind = 'discontinued') > 0 AS discontinued"),
        expr("bool_or(is_bad_review) OR min(reviews_left) > 0 AS lacks_reviews"),
    )


def _detect_faults() -> Column:
    """Return a record's distinct error codes, or only ``merged_records`` if a label repeats."""
    errors = concat(
        col("line_faults"),
        expr("IF(asin_text != '', array(), array('missing_asin'))"),
        expr("IF(lacks_reviews, array('bad_review_line'), array())"),
    )
    return when(col("repeats_label"), lit(["merged_records"])).otherwise(
        sort_array(errors)
    )
