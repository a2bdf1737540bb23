"""Text trimming and tokenization as defined by the dump format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    contains,
    get,
    lit,
    nullif,
    regexp_extract_all,
    rlike,
    substring,
    trim,
    when,
)

# Latin-1 whitespace characters. Spark's built-in trim removes only spaces.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

# List the characters individually because Java regexes match them much faster than ranges.
WHITESPACE_PATTERN = f"[{WHITESPACE}]+"
TOKEN_PATTERN = f"[^{WHITESPACE}]+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    # Trimming by a set of characters is slow, and rarely needed once spaces are removed.
    trimmed = trim(text)
    whitespace = lit(WHITESPACE)
    first_char = substring(trimmed, 1, 1)
    last_char = substring(trimmed, -1, 1)
    needs_full_trim = contains(whitespace, first_char) | contains(whitespace, last_char)
    return when(needs_full_trim, btrim(trimmed, whitespace)).otherwise(trimmed)


def tokens(text: Column | str) -> Column:
    """Split text into whitespace-delimited tokens."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def token(all_tokens: Column | str, position: int) -> Column:
    """Return the token at a 1-based position, or null if out of range."""
    return get(all_tokens, position - 1)


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def matches(text: Column | str, pattern: str) -> Column:
    """Check for a full match. Avoids ``$``, which also accepts a trailing line break or U+0085."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))
