from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shelfwork.llm import shards, substring_dedup, suffix_tree_model
from shelfwork.llm.documents import read_corpus_table
from shelfwork.llm.shards import (
    PACKET_SCHEMA,
    ShuffleRoute,
    pack_by_shard,
    unpack_records,
)
from tests.comparison import rows
from tests.llm.corpus import count_rows


@pytest.mark.parametrize("wanted", [1, 60, 1024, 1025, 125_000, 12_500_000])
def test_packets_per_block_are_bounded(wanted):
    route = ShuffleRoute.between(3 * wanted, wanted)
    keys = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    assert len(pack_by_shard(keys, keys, route.shards(1))) <= shards.MAX_FAN_OUT
    assert wanted <= route.shards(route.hops) <= 1.1 * wanted


def test_hot_key_is_combined_before_reaching_its_shard(spark):
    route = ShuffleRoute(blocks=64, fan_out=4, hops=3)
    hot_key = 2**62 + 12345
    blocks = np.random.default_rng(0).integers(0, 2**63, (route.blocks, 50), np.uint64)
    blocks[:, 0] = hot_key
    packets = pa.concat_tables(
        pack_by_shard(keys, keys, 4, block) for block, keys in enumerate(blocks)
    )

    def deduplicate_keys(group):
        return (np.unique(unpack_records(group, np.dtype("u8"))),) * 2

    def unpack_shard_keys(group):
        keys = unpack_records(group, np.dtype("i8"))
        return pa.table(
            {"shard": np.full(len(keys), group["shard"][0].as_py()), "key": keys}
        )

    by_shard = route.deliver(
        spark.createDataFrame(packets.to_pylist(), PACKET_SCHEMA), deduplicate_keys
    )
    shard_keys = rows(by_shard.applyInArrow(unpack_shard_keys, "shard long, key long"))
    assert set(shard_keys) == {
        ((key >> 32) % 64, key) for key in blocks.ravel().tolist()
    }
    assert sum(key == hot_key for _, key in shard_keys) == route.fan_out


def test_round_robin_gives_tasks_equal_bounded_part_counts(spark):
    parts_df = spark.range(160).selectExpr("int(id) AS part")
    assignments_df = (
        shards._group_round_robin(parts_df, "part", 160)
        .count()
        .selectExpr("spark_partition_id() AS task")
    )
    assert {size for _, size in rows(assignments_df.groupBy("task").count())} == {
        shards.PARTS_PER_TASK
    }


@pytest.mark.parametrize(
    "operator",
    [
        lambda docs: suffix_tree_model.fit_suffix_tree(docs, max_depth=1).score(
            docs, passes=1
        ),
        lambda docs: substring_dedup.remove_repeated_passages(docs).drop("spans"),
    ],
    ids=["scores", "passages"],
)
def test_multi_hop_shuffle_matches_direct_shuffle(
    spark, sample_dir, monkeypatch, operator
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    expected = count_rows(operator(docs))
    monkeypatch.setattr(shards, "MAX_FAN_OUT", 3)
    for module in (suffix_tree_model, substring_dedup):
        monkeypatch.setattr(module, "count_parts", lambda spark, amount, per_part: 20)
    assert ShuffleRoute.between(20, 20).hops == 3
    assert count_rows(operator(docs.repartition(8, "doc_id"))) == expected
