"""Strict type conversions from text. Each returns null for invalid input.

Spark's casts alone are too lenient for input validation: they accept ``+5`` and `` 5`` as
numbers, and ``2020`` as a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, when

from shelfwork.functions.text import matches
from shelfwork.model import MAX_CODE_LENGTH


def _cast_if_matches(text: Column, pattern: str, sql_type: str) -> Column:
    return when(matches(text, pattern), text.try_cast(sql_type))


def to_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse digits with an optional minus sign, within the range of ``sql_type``."""
    return _cast_if_matches(text, r"-?\d+", sql_type)


def to_count(text: Column) -> Column:
    """Parse digits with no sign as a 32-bit integer."""
    return _cast_if_matches(text, r"\d+", "int")


def to_record_id(text: Column) -> Column:
    """Parse a record ID of 1 to 18 digits as a bigint."""
    return _cast_if_matches(text, r"\d{1,18}", "bigint")


def to_number(text: Column) -> Column:
    """Parse digits with an optional fractional part as a double."""
    return _cast_if_matches(text, r"\d+(?:\.\d+)?", "double")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-M-D format, with a one- or two-digit month and day."""
    return _cast_if_matches(text, r"(?!0000)\d{4}-\d\d?-\d\d?", "date")


def too_long(code: Column | str) -> Column:
    """Check whether a code is longer than ``MAX_CODE_LENGTH``."""
    return length(code) > MAX_CODE_LENGTH


def to_field(text: Column, field_type: str) -> Column:
    """Convert text to the given field type."""
    if field_type == "text":
        return text
    if field_type == "code":
        return when(~too_long(text), text)
    return parse_date(text) if field_type == "date" else to_integer(text, field_type)
