"""Sharded aggregations and joins for workloads with one key per few bytes of text.

Shuffling one row per key would cost many times the size of the text. Instead, a task deduplicates
the keys of a block of text and sends all keys for the same hash shard as one row: a *packet* of
binary records, stored in the ``parcel`` column. Each key is sent once per block, regardless of its
frequency.

With very many shards, packets would shrink to single records, and a hot key would reach its shard
from every block. In that case the shuffle runs in several *hops* with a bounded fan-out. Between
hops, a *relay* acts as a combiner: it merges duplicate keys from a group of senders, and holds
roughly as much data as one sender's total output.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, xxhash64

from shelfwork.llm.arrays import find_runs
from shelfwork.llm.texts import to_binary_array, get_bytes_and_offsets
from shelfwork.session import get_shuffle_partitions

# How much a task holds in memory at a time: one block of text or one shard of records.
BLOCK_BYTES = 3 << 20
SHARD_RECORDS = 1 << 20

# Maximum number of blocks, relays or shards that one task processes sequentially.
PARTS_PER_TASK = 8

# Maximum number of packets sent by one block or relay.
MAX_FAN_OUT = 1024

PACKET_SCHEMA = "shard int, block int, parcel binary"

# Reduces a table of packets to its distinct keys and one record per key.
Merge = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def count_parts(spark: SparkSession, total_size: float, max_part_size: int) -> int:
    """Return the part count needed to stay within ``max_part_size``, or up to 16x for parallelism."""
    min_parts = int(total_size // max_part_size) + 1
    return max(
        min_parts,
        min(get_shuffle_partitions(spark), int(16 * total_size // max_part_size)),
    )


def shard_of(key: str, num_shards: int) -> Column:
    """Return a column with the shard id that ``pack_by_shard`` assigns to each key."""
    return (shiftrightunsigned(key, 32) % num_shards).cast("int").alias("shard")


def pack_by_shard(
    keys: np.ndarray, records: np.ndarray, num_shards: int, block: int = 0
) -> pa.Table:
    """Pack records into ``PACKET_SCHEMA`` rows, sharded by the upper 32 bits of their keys."""
    shard_ids, order = _sort_by_shard(keys, num_shards)
    starts, _ = find_runs(shard_ids)
    return pa.table(
        {
            "shard": shard_ids[starts],
            "block": np.full(len(starts), block, np.int32),
            "parcel": to_binary_array(records[order], np.append(starts, len(records))),
        }
    )


def unpack_records(rows: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Unpack all packets into a single record array, preserving order."""
    return get_bytes_and_offsets(rows["parcel"])[0].view(record_dtype)


def _sort_by_shard(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shard ids and the indices that stably sort the keys by shard."""
    shift = np.uint64(32)
    shard_ids = (keys >> shift) % np.uint64(num_shards)
    sort_keys = np.sort((shard_ids << shift) | np.arange(len(keys), dtype=np.uint64))
    return (sort_keys >> shift).astype(np.int32), sort_keys.astype(np.uint32)


def _group_round_robin(rows: DataFrame, part_col: str, parts: int) -> GroupedData:
    """Group rows by ``part_col``, an id below ``parts``, assigning groups to tasks round-robin.

    Hash partitioning into the session's shuffle partitions would skew the load per task and let it
    grow with the corpus.
    """
    min_partitions = min(parts, get_shuffle_partitions(rows.sparkSession))
    return rows.repartitionById(
        max(min_partitions, math.ceil(parts / PARTS_PER_TASK)), part_col
    ).groupBy(part_col)


@dataclass(frozen=True)
class ShuffleRoute:
    """A shuffle plan from blocks to shards. Each hop multiplies the shard count by ``fan_out``."""

    blocks: int
    fan_out: int
    hops: int

    @classmethod
    def between(cls, blocks: int, num_shards: int) -> ShuffleRoute:
        """Return the route with the fewest hops that produces at least ``num_shards`` shards."""
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= num_shards)
        return cls(blocks, min(math.ceil(num_shards ** (1 / hops)), MAX_FAN_OUT), hops)

    def shards(self, hop: int) -> int:
        """Return the number of shards after the given hop (1-based)."""
        return self.fan_out**hop

    def deliver(self, packets_df: DataFrame, merge: Merge) -> GroupedData:
        """Shuffle first-hop packets through the remaining hops and group them by final shard."""
        for hop in range(1, self.hops):
            packets_df = self.pass_on(packets_df, hop, merge)
        return _group_round_robin(packets_df, "shard", self.shards(self.hops))

    def pass_on(self, packets_df: DataFrame, hop: int, merge: Merge) -> DataFrame:
        """Merge and repack packets for the next hop, with the relay's sender group as ``block``."""

        def merge_and_repack(group: pa.Table) -> pa.Table:
            sender_group = group["relay"][0].as_py() // self.shards(hop)
            return pack_by_shard(*merge(group), self.shards(hop + 1), sender_group)

        return self.at_relays(packets_df, hop).applyInArrow(
            merge_and_repack, PACKET_SCHEMA
        )

    def at_relays(self, rows: DataFrame, hop: int) -> GroupedData:
        """Group this hop's packets by destination relay, or the next hop's by source relay."""
        num_shards = self.shards(hop)
        num_groups = math.ceil(self.blocks / num_shards)
        relay_id = col("block") % num_groups * num_shards + col("shard") % num_shards
        return _group_round_robin(
            rows.withColumn("relay", relay_id), "relay", num_groups * num_shards
        )


class LookupBlock(Protocol):
    """A block of rows with one lookup request in ``questions`` for each distinct key.

    Keys and requests must not depend on the order of the input rows.
    """

    keys: np.ndarray
    questions: np.ndarray

    def finish(self, responses: np.ndarray) -> pa.Table:
        """Build the block's output from the response to each request."""


@dataclass(frozen=True)
class ShardedLookup:
    """A distributed lookup: blocks send requests to shards and build output from the responses.

    ``answer`` takes all of a shard's requests, followed by that shard's rows of the lookup table if
    one is given, and returns one response per request. ``combine`` takes requests sorted by key and
    the start index of each key, and returns one request per key whose response is valid for all
    requests with that key. The input rows are shuffled once and read twice.
    """

    open_block: Callable[[pa.Table], LookupBlock]
    answer: Callable[..., np.ndarray]
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    question_type: np.dtype
    answer_type: np.dtype
    schema: str

    def run(
        self,
        rows: DataFrame,
        blocks: int,
        num_shards: int,
        lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the output of all blocks. ``lookup_df`` is sharded by its ``key`` column."""
        route = ShuffleRoute.between(blocks, num_shards)

        def group_by_block() -> GroupedData:
            block_id = pmod(xxhash64(*rows.columns), lit(blocks)).cast("int")
            return _group_round_robin(
                rows.withColumn("block", block_id), "block", blocks
            )

        def build_requests(group: pa.Table) -> pa.Table:
            block = self.open_block(group)
            records = self._records(
                block.keys, block.questions, to_relay=route.hops > 1
            )
            return pack_by_shard(
                block.keys, records, route.shards(1), group["block"][0].as_py()
            )

        def finish_block(group: pa.Table, response_packets: pa.Table) -> pa.Table:
            block = self.open_block(group)
            return block.finish(
                self._answers(block.keys, response_packets, route.shards(1))
            )

        responses_df = self._replies(
            group_by_block().applyInArrow(build_requests, PACKET_SCHEMA),
            route,
            1,
            lookup_df,
        )
        cogrouped = group_by_block().cogroup(
            _group_round_robin(responses_df, "block", blocks)
        )
        return cogrouped.applyInArrow(finish_block, self.schema)

    def _replies(
        self,
        requests_df: DataFrame,
        route: ShuffleRoute,
        hop: int,
        lookup_df: DataFrame | None,
    ) -> DataFrame:
        """Return one response packet per request packet of a hop, with the same shard and block."""
        if hop == route.hops:
            return self._replies_of_shards(requests_df, route.shards(hop), lookup_df)

        def merge_requests(request_packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            records = unpack_records(request_packets, self._keyed_type)
            records = records[records["key"].argsort()]
            starts, _ = find_runs(records["key"])
            keys = records["key"][starts]
            combined = self.combine(records["question"], starts)
            return keys, self._records(keys, combined, to_relay=hop + 1 < route.hops)

        def relay_responses(
            request_packets: pa.Table, response_packets: pa.Table
        ) -> pa.Table:
            keys, inverse = np.unique(
                unpack_records(request_packets, self._keyed_type)["key"],
                return_inverse=True,
            )
            responses = self._answers(keys, response_packets, route.shards(hop + 1))
            return _pack_responses(
                request_packets, self._keyed_type, responses[inverse]
            )

        responses_df = self._replies(
            route.pass_on(requests_df, hop, merge_requests), route, hop + 1, lookup_df
        )
        cogrouped = route.at_relays(requests_df, hop).cogroup(
            route.at_relays(responses_df, hop)
        )
        return cogrouped.applyInArrow(relay_responses, PACKET_SCHEMA)

    def _replies_of_shards(
        self, requests_df: DataFrame, num_shards: int, lookup_df: DataFrame | None
    ) -> DataFrame:
        def build_responses(
            request_packets: pa.Table, *lookup_tables: pa.Table
        ) -> pa.Table:
            responses = self.answer(
                unpack_records(request_packets, self.question_type), *lookup_tables
            )
            return _pack_responses(request_packets, self.question_type, responses)

        grouped_requests = _group_round_robin(requests_df, "shard", num_shards)
        if lookup_df is None:
            return grouped_requests.applyInArrow(
                lambda group: build_responses(group), PACKET_SCHEMA
            )
        grouped_lookup = _group_round_robin(
            lookup_df.withColumn("shard", shard_of("key", num_shards)),
            "shard",
            num_shards,
        )
        return grouped_requests.cogroup(grouped_lookup).applyInArrow(
            lambda group, rows: build_responses(group, rows), PACKET_SCHEMA
        )

    @property
    def _keyed_type(self) -> np.dtype:
        return np.dtype([("key", "u8"), ("question", self.question_type)])

    def _records(
        self, keys: np.ndarray, requests: np.ndarray, to_relay: bool
    ) -> np.ndarray:
        """Build the request records to shuffle, adding keys if a relay needs them for routing."""
        if not to_relay:
            return requests
        records = np.empty(len(keys), self._keyed_type)
        records["key"], records["question"] = keys, requests
        return records

    def _answers(
        self, keys: np.ndarray, response_packets: pa.Table, num_shards: int
    ) -> np.ndarray:
        """Unpack one sender's responses in the order of its keys."""
        responses = np.empty(len(keys), self.answer_type)
        responses[_sort_by_shard(keys, num_shards)[1]] = unpack_records(
            response_packets.sort_by("shard"), self.answer_type
        )
        return responses


def _pack_responses(
    request_packets: pa.Table, record_dtype: np.dtype, responses: np.ndarray
) -> pa.Table:
    """Return the request packets with each record replaced by its response."""
    offsets = (
        get_bytes_and_offsets(request_packets["parcel"])[1] // record_dtype.itemsize
    )
    return request_packets.select(["shard", "block"]).append_column(
        "parcel", to_binary_array(responses, offsets)
    )
