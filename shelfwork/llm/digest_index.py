"""A read-only lookup table with string keys, sorted by key digest and searched in place.

Spark builds the index in shards and writes each as an Arrow file. Every executor fetches the files
once, and its Python workers memory-map them, so they share one copy and load only the pages that
their binary searches touch.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfwork.storage.folders import Folder
from shelfwork.storage.scratch import create_scratch_folder

# The seed used by Spark's xxhash64.
SEED = 42

# Target shard size. A task sorts and writes one shard at a time.
SHARD_BYTES = 1 << 25


@dataclass(frozen=True)
class DigestIndex:
    """A handle to the index's shard files. Keys are partitioned by digest modulo ``shards``."""

    files: tuple[str, ...]
    shards: int

    def find(self, keys: Sequence[str]) -> dict[str, dict]:
        """Look up ``keys`` from within a task and return the matching entries by key."""
        digests = np.array(
            [xxhash.xxh64_intdigest(key.encode(), SEED) for key in keys], np.uint64
        )
        digests = digests.view(np.int64)
        key_array = pa.array(keys, pa.string())
        matches = {}
        for path in filter(os.path.getsize, map(SparkFiles.get, self.files)):
            with pa.memory_map(path) as mapped_file:
                shard = pa.ipc.open_stream(mapped_file).read_next_batch()
                in_shard = (
                    digests % self.shards == shard["digest"][0].as_py() % self.shards
                )
                indices = probe(shard, digests[in_shard], key_array.filter(in_shard))
                matches |= {
                    entry["key"]: entry for entry in shard.take(indices).to_pylist()
                }
        return matches


def build_digest_index(entries: DataFrame, size: int) -> DigestIndex:
    """Index ``entries`` by their unique ``key`` and distribute the shards to every executor.

    ``size`` is the approximate total size of the entries in bytes.
    """
    spark = entries.sparkSession
    n_shards = size // SHARD_BYTES + 1
    folder = f"{create_scratch_folder(spark, 'index')}/shards"
    serialized = (
        entries.withColumn("digest", xxhash64("key"))
        .groupBy(pmod("digest", lit(n_shards)))
        .applyInArrow(_serialize_shard, "content binary")
    )
    # The text writer copies the bytes unchanged, and readers stop before its trailing newline.
    serialized.selectExpr("string(content)").write.option("maxRecordsPerFile", 1).text(
        folder
    )
    files = [name for name in Folder(spark, folder).names() if name.startswith("part-")]
    for name in files:
        spark.sparkContext.addFile(f"{folder}/{name}")
    return DigestIndex(tuple(files), n_shards)


def probe(shard: pa.RecordBatch, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Return the shard's row indices for ``keys``, comparing strings to rule out hash collisions."""
    shard_digests = shard["digest"].to_numpy()
    starts = shard_digests.searchsorted(digests, "left")
    ends = shard_digests.searchsorted(digests, "right")
    matches = [np.empty(0, np.int64)]
    while (active_probes := np.flatnonzero(starts < ends)).size:
        indices = starts[active_probes]
        is_match = pc.equal(shard["key"].take(indices), keys.take(active_probes))
        matches.append(indices[is_match.to_numpy(zero_copy_only=False)])
        starts += 1
    return np.concatenate(matches)


def _serialize_shard(shard: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, shard.schema) as writer:
        writer.write_table(shard.sort_by("digest").combine_chunks())
    return pa.table({"content": [sink.getvalue().to_pybytes()]})
