"""Test scratch storage and tables that are updated in batches."""

from __future__ import annotations

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

from shelfwork.concurrency import run_concurrently
from shelfwork.storage.batched import AppendTable, KeyedTable
from shelfwork.storage.merging import merge_sums
from shelfwork.storage.scratch import materialize, scratch_scope, tidies_scratch
from tests.comparison import assert_rows
from tests.tables import create_df

SCHEMA = "key string, value int"


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_scratch_tables_remain_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        [inner_df] = run_concurrently(spark, lambda: materialize(spark.range(0)))
        assert get_input_files(inner_df)[0].exists()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_input_files(outer_df)[0].is_relative_to(urlparse(checkpoint_dir).path)
    assert (
        get_input_files(outer_df)[0].exists()
        and not get_input_files(inner_df)[0].exists()
    )


def test_job_cleans_up_only_its_own_unreferenced_scratch_tables(spark):
    steps = [materialize(spark.range(3))]

    @tidies_scratch
    def job():
        for _ in range(2):
            steps.append(materialize(steps[-1]))
        return steps[-1].filter("id > 0")

    with scratch_scope():
        assert job().count() == 2
        assert [get_input_files(step)[0].exists() for step in steps] == [
            True,
            False,
            True,
        ]
    assert [get_input_files(step)[0].exists() for step in steps] == [True, False, False]


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows(table.read(), [])
    failing_df = spark.range(9).selectExpr(
        "'a' AS key", "int(raise_error('outage')) AS value"
    )
    with pytest.raises(Exception, match="outage"):
        table.append(1, failing_df)
    for batch_id, value in [(1, 1), (1, 2), (10, 3)]:
        table.append(batch_id, create_df(spark, SCHEMA, [("a", value)]))
    assert_rows(table.read(), [("a", 1), ("a", 3)])
    assert_rows(table.read(before=10), [("a", 1)])
    with pytest.raises(ValueError, match="cannot follow"):
        table.append(2, table.read())


def test_keyed_table_matches_dict_semantics_across_snapshots(spark, tmp_path):
    rng = Random(2)
    keys = [None, "", "a", "b", "c"]
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)
    states = [{None: 0, "a": 0, "untouched": 0}]
    table.seed(create_df(spark, SCHEMA, list(states[0].items())))
    for batch_id in range(5):
        changes = [
            (key, batch_id + 1, rng.random() < 0.4) for key in rng.sample(keys, 3)
        ]
        table.commit(batch_id, create_df(spark, f"{SCHEMA}, removed boolean", changes))
        state = states[-1] | {
            key: None if removed else value for key, value, removed in changes
        }
        states.append({key: value for key, value in state.items() if value is not None})

    for batch_id, state in enumerate(states):
        assert_rows(table.read(before=batch_id), list(state.items()))
    lookup_keys = create_df(
        spark, "key string", [(None,), ("b",), ("b",), ("untouched",)]
    )
    expected = [row for row in states[-1].items() if row[0] in (None, "b", "untouched")]
    assert_rows(table.read(matching=lookup_keys), expected)


def test_seed_is_noop_for_initialized_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(40, create_df(spark, SCHEMA, [("a", 1)]))
    table.seed(create_df(spark, SCHEMA, [("b", 2)]))
    assert_rows(table.read(), [("a", 1)])
    assert table.next_batch() == 41


def test_small_batch_reads_only_matching_snapshot_buckets(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key bigint, n bigint", ["key"], snapshot_every=2
    )
    table.seed(spark.range(70_000).selectExpr("nullif(id, 0) AS key", "1L AS n"))
    assert len(get_input_files(table.read())) == 8
    for batch_id in range(2):
        merge_sums(
            table,
            batch_id,
            create_df(spark, "key int, n bigint", [(None, 1), (7, 2)]),
            count="n",
        )
    result = table.read(matching=create_df(spark, "key int", [(None,), (7,), (-1,)]))
    assert_rows(result, [(None, 3), (7, 5)])
    assert 1 <= len(get_input_files(result)) <= 3
    assert_rows(table.read(matching=create_df(spark, "key int", [])), [])
    assert_rows(table.read().selectExpr("count(*)", "sum(n)"), [(70_000, 70_006)])
