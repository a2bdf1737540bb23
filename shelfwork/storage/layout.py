"""Warehouse table layout and the manifest that lists the folders in each version.

Every table is split into *shards*, stored as Parquet partitions. In a multi-catalog warehouse,
each catalog is one shard. Otherwise, a shard is a hash bucket of the ASIN. A load writes only the
shards that it changes, and its manifest references earlier loads for the rest.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from statistics import median_low
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, left, lit, md5, pmod, regexp_replace

from shelfwork.model import (
    PRODUCT_CATEGORIES,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
    TABLES,
)
from shelfwork.session import get_shuffle_partitions

# The dataset of raw edges, including those that reference unknown products.
RAW_EDGES_TABLE = "similar_raw"

# Tables sharded by ASIN in a single-catalog warehouse. The bucketed subset supports bucketed joins.
BUCKETED_TABLES = (PRODUCTS.name, REVIEWS.name)
ASIN_SHARDED_TABLES = (
    *BUCKETED_TABLES,
    PRODUCT_CATEGORIES.name,
    SIMILAR_PRODUCTS.name,
    RAW_EDGES_TABLE,
)

# All other tables have a single shard with this name.
WHOLE_TABLE_SHARD = "all"

# Buckets are sized to keep all tasks busy, within these row count bounds.
MIN_BUCKET_ROWS = 100_000
MAX_BUCKET_ROWS = 4_000_000

# Spark's default for spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000

# A shard larger than this multiple of the median byte size is considered skewed by a hot product.
BUCKET_OVERFLOW_FACTOR = 2


class ShardPart(NamedTuple):
    """The folder that one load wrote for one shard of a table, and its size in bytes."""

    load: int
    shard: str
    size: int


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a stored table or dataset. ``buckets`` is 0 unless it is sharded by ASIN.

    ``stamp`` is regenerated on every write, so it uniquely identifies the table's state.
    """

    schema: str
    buckets: int = 0
    parts: tuple[ShardPart, ...] = ()
    stamp: str = ""

    def shards(self) -> set[str]:
        return {part.shard for part in self.parts}

    def only(self, predicate: Callable[[ShardPart], bool]) -> StoredTable:
        return replace(self, parts=tuple(filter(predicate, self.parts)))

    def without(self, shards: set[str]) -> StoredTable:
        return self.only(lambda part: part.shard not in shards)

    def compact_shards(self) -> set[str]:
        """Return the shards written entirely by a single load."""
        load_counts = Counter(part.shard for part in self.parts)
        return {shard for shard, count in load_counts.items() if count == 1}

    def crowded_shards(self) -> list[str]:
        """Return the skewed shards, which are too large to scan with one task per bucket."""
        sizes: Counter[str] = Counter()
        for part in self.parts:
            sizes[part.shard] += part.size
        median_size = median_low(
            [*sizes.values(), *[0] * (self.buckets - len(sizes))] or [0]
        )
        return sorted(
            shard
            for shard, size in sizes.items()
            if size > BUCKET_OVERFLOW_FACTOR * median_size
        )


@dataclass(frozen=True)
class Manifest:
    """Metadata for one warehouse version. Version 0 is the empty state before the first load."""

    version: int = 0
    scope: tuple[str, ...] = ()
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    last_review_id: int = -1

    def table(self, name: str) -> StoredTable:
        """Return the metadata for a table or dataset. Catalog tables are empty until loaded."""
        if name in self.tables:
            return self.tables[name]
        if name not in TABLES:
            raise FileNotFoundError(f"no load has stored {name}")
        scope_ddl = "".join(f"{column} string, " for column in self.scope)
        return StoredTable(scope_ddl + TABLES[name].schema)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        fields = json.loads(text)
        tables = {
            name: StoredTable(
                **table | {"parts": tuple(ShardPart(*part) for part in table["parts"])}
            )
            for name, table in fields["tables"].items()
        }
        return cls(**fields | {"scope": tuple(fields["scope"]), "tables": tables})


def compute_bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Return the bucket count for a catalog with ``n_rows`` products and reviews."""
    target_parallelism = min(
        get_shuffle_partitions(spark), n_rows // MIN_BUCKET_ROWS + 1
    )
    return min(max(target_parallelism, n_rows // MAX_BUCKET_ROWS + 1), MAX_BUCKETS)


def build_shard_column(scope: Sequence[str], n_buckets: int) -> Column:
    """Build the ``shard`` column: Spark's bucket id if bucketed, otherwise the catalog name.

    The name combines a readable slug of the scope values with their digest, so any value is safe.
    """
    if n_buckets:
        return pmod(F.hash("asin"), lit(n_buckets)).cast("string").alias("shard")
    slug = regexp_replace(left(concat_ws("_", *scope), lit(40)), "[^A-Za-z0-9]", "_")
    digest = md5(concat_ws(",", *(F.hex(column) for column in scope)))
    return concat_ws("-", slug, digest).alias("shard")
