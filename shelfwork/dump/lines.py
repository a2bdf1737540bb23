"""Classify, parse and validate the lines of a record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    isnull,
    length,
    size,
    substr,
    substring_index,
    when,
)

from shelfwork.dump.framing import RECORD_KEY, frame_lines
from shelfwork.functions.barriers import pushdown_barrier
from shelfwork.functions.text import matches, strip, token, tokens
from shelfwork.functions.values import (
    to_count,
    parse_date,
    to_integer,
    to_record_id,
    too_long,
)
from shelfwork.model import MAX_CODE_LENGTH

# Field labels of the dump format. Each is followed by a colon and appears at most once per record.
LABELS = ("Id", "ASIN", "title", "group", "salesrank", "similar", "reviews")
DISCONTINUED_LINE = "discontinued product"

# Token position of each field in a review line. The labels between them are not validated.
REVIEW_TOKENS = {
    "review_date": 1,
    "customer_id": 3,
    "rating": 5,
    "votes": 7,
    "helpful": 9,
}

# Nodes ending in [id], each preceded by one or more pipes, with optional trailing pipes.
_PATH_PATTERN = r"(?:\|++[^|]*\[[^\[\]|]+\](?![^|]))++\|*+"
_LONG_CATEGORY_ID_PATTERN = rf"\[[^\[\]|]{{{MAX_CODE_LENGTH + 1},}}\](?![^|])"
_LONG_CODE_PATTERN = f"(?:^| )[^ ]{{{MAX_CODE_LENGTH + 1}}}"


def classify_lines(framed_lines: DataFrame) -> DataFrame:
    """Classify and parse the output of ``frame_lines``.

    ``kind`` is a label, ``discontinued``, ``path`` or ``review``, or null for an unrecognized
    line. Labels and paths have a ``value``, and reviews have their parsed fields. ``fault`` is the
    line's validation error code. ``is_bad_review`` flags a declared review that fails to parse.
    """
    text, kind = col("text"), col("kind")
    label_value = strip(substr(text, length(kind) + 2))
    classified_lines = (
        _with_review_fields(framed_lines)
        .withColumn("kind", _line_kind())
        .withColumn(
            "value", when(kind == "path", text).when(kind.isin(*LABELS), label_value)
        )
        .withColumn("similar", when(kind == "similar", tokens("value")))
        .withColumn("listed", parse_similar_codes(col("similar")))
        .withColumn("fault", _line_fault())
        .withColumn("is_bad_review", expr("is_announced AND NOT kind <=> 'review'"))
    )
    parsed_columns = pushdown_barrier(
        "kind", "value", "fault", "is_bad_review", *REVIEW_TOKENS
    )
    return classified_lines.select(
        *RECORD_KEY, "line_no", "reviews_left", parsed_columns
    )


def parse_similar_codes(similar_tokens: Column) -> Column:
    """Return the first N codes of ``N A B ...``, or null if N is invalid or there are too few."""
    count = to_count(token(similar_tokens, 1))
    return when(count < size(similar_tokens), F.slice(similar_tokens, 2, count))


def count_lines_by_kind(lines: DataFrame) -> DataFrame:
    """Return the count and first line number of non-blank record lines per file and kind."""
    return (
        classify_lines(frame_lines(lines).filter("text != ''"))
        .groupBy("file_name", expr("coalesce(kind, 'ignored') AS kind"))
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def _with_review_fields(framed_lines: DataFrame) -> DataFrame:
    raw_fields = {
        field: token("tokens", position) for field, position in REVIEW_TOKENS.items()
    }
    review_tokens = when(expr("is_announced AND indented"), tokens("text"))
    return framed_lines.withColumn("tokens", review_tokens).withColumns(
        {
            "review_date": parse_date(raw_fields["review_date"]),
            "customer_id": raw_fields["customer_id"],
            "rating": to_integer(raw_fields["rating"]),
            "votes": to_integer(raw_fields["votes"]),
            "helpful": to_integer(raw_fields["helpful"]),
        }
    )


def _line_kind() -> Column:
    text = col("text")
    label = substring_index("text", ":", 1)
    is_review = expr(
        "review_date IS NOT NULL AND rating IS NOT NULL AND votes IS NOT NULL"
        f" AND (helpful IS NOT NULL OR size(tokens) < {REVIEW_TOKENS['helpful']})"
    )
    return (
        when(is_review, "review")
        .when(text.startswith("|"), "path")
        .when(label.isin(*LABELS) & text.contains(":"), label)
        .when(text == DISCONTINUED_LINE, "discontinued")
    )


def _line_fault() -> Column:
    value = col("value")
    rules = (
        ("review", too_long("customer_id"), "too_long"),
        ("path", ~matches(value, _PATH_PATTERN), "bad_category"),
        ("path", value.rlike(_LONG_CATEGORY_ID_PATTERN), "too_long"),
        ("Id", isnull(to_record_id(value)), "bad_id"),
        ("ASIN", too_long(value), "too_long"),
        ("salesrank", isnull(to_integer(value)), "bad_sales_rank"),
        ("similar", isnull("listed"), "bad_similar_count"),
        ("similar", array_join("listed", " ").rlike(_LONG_CODE_PATTERN), "too_long"),
        ("reviews", isnull("reviews_left"), "bad_review_summary"),
    )
    return coalesce(
        *(
            when(expr(f"kind = '{kind}'") & is_invalid, error)
            for kind, is_invalid, error in rules
        )
    )
