"""Small edge-case corpora and reference implementations of logic shared by the operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key rest details locator digest fingerprint label key count block shard size weight"
    " target taken score start length data content home offset"
).split()

_COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fold(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", fold(text))


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic nonsense text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = "ta ri mo né ku sel an Bo".split()
    lengths = rng.choices([1, 2, 3, 9], [5, 4, 3, 0.2], k=num_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text, lang, source) rows with nulls, blanks, long text, and duplicate texts and IDs."""
    base_text = generate_text(1, 400)
    long_text = generate_text(2, 180_000)
    return [
        (1, base_text, "en", "web"),
        (1, base_text, "en", "web"),
        (1, generate_text(3, 60), "en", "books"),
        (2, base_text.replace("ta", "TA"), "de", "web"),
        (3, base_text.replace("é", "É"), None, None),
        (4, base_text + " and one more", "en", "Web"),
        (None, base_text, "en", "web"),
        (None, generate_text(4, 30), None, "books"),
        (5, None, "fr", "silent"),
        (6, "", "fr", None),
        (7, " \t\r\n\v\f", "en", "web"),
        (8, "two\nwords", "en", "web"),
        (
            9,
            "no\N{NO-BREAK SPACE}break\x1fhere \0 \N{GRINNING FACE} <|endoftext|>",
            "en",
            "é",
        ),
        (-(2**63), generate_text(5, 20) + " " + base_text[:300], "en", "web"),
        (2**63 - 1, long_text, "en", "books"),
        (10, "x" * 3000 + " " + long_text[-500:], "en", "web"),
    ]


def create_documents_df(spark: SparkSession, documents: list[tuple]) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns to expose name collisions."""
    records = [dict(zip(_COLUMN_TYPES, row)) for row in documents]
    table = pa.Table.from_pylist(records, pa.schema(_COLUMN_TYPES))
    docs = spark.createDataFrame(table).repartition(3)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return Counter(rows(df, *columns))


def expected_row_counts(documents: list[tuple]) -> Counter:
    """Return the expected ``count_rows`` result for ``create_documents_df(spark, documents)``."""
    return Counter((*row, *CONFLICTING_COLUMNS) for row in documents)
