"""Tests that dictionary encoding and skew-aware partitioning preserve results for any hot keys."""

from __future__ import annotations

from random import Random

import pytest

from shelfwork.learning.shortlists import (
    CANDIDATES_PER_PAGE,
    top_candidates,
    top_k_with_fallback,
)
from shelfwork.operators import dealing
from shelfwork.operators.dealing import (
    PartitionPlan,
    plan_partitioning,
    with_group_sizes,
)
from shelfwork.operators.dictionaries import build_dictionary
from tests.comparison import assert_rows, rows
from tests.tables import create_df


def test_dictionary_encoding_preserves_sort_order_and_nulls(spark):
    codes = ["", " a", "01", "1", "B", "a", "é"]
    df = create_df(
        spark, "code string, copy string", [(c, c) for c in [*codes[::-1], "a", None]]
    )
    dictionary = build_dictionary(df.select("code"))
    encoded_df = dictionary.encode(df, "code")
    assert [code for _, code in sorted(set(rows(encoded_df.dropna())))] == codes
    assert_rows(dictionary.decode(encoded_df, "code"), rows(df))


def test_partition_plan_scales_with_row_count_and_detects_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 3000)
    skewed_df = spark.range(90_000).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    assert plan_partitioning(skewed_df, "key") == PartitionPlan("key", 30, [0])


@pytest.mark.parametrize("hot_keys", [[], [0], [0, 1, 2]])
def test_adds_group_sizes_and_unique_group_ids(spark, hot_keys):
    df = create_df(
        spark, "key int, value int", [(0, 1), (0, 1), (0, 2), (1, 1), (1, 1), (2, 5)]
    )
    for options, expected in [
        ({}, [(0, 3)] * 3 + [(1, 2)] * 2 + [(2, 1)]),
        ({"of": "value"}, [(0, 2)] * 3 + [(1, 1)] * 2 + [(2, 1)]),
        ({"distinct": True}, [(0, 2)] * 2 + [(1, 1), (2, 1)]),
    ]:
        result_df = with_group_sizes(
            df, PartitionPlan("key", 2, hot_keys), "n", number="no", **options
        )
        actual = rows(result_df, "key", "n", "no")
        assert sorted(row[:2] for row in actual) == expected
        assert len(set(actual)) == len({group_id for *_, group_id in actual}) == 3


def test_candidate_pagination_is_consistent_for_hot_and_regular_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(dealing, "MIN_HOT_ROWS", 50)
    candidates_df = spark.range(330).selectExpr(
        "id DIV 300 AS pool", "id AS asin", "-(id DIV 3) score"
    )
    requests = [
        (0, 0, CANDIDATES_PER_PAGE),
        (1, 0, 3 * CANDIDATES_PER_PAGE),
        (2, 1, 2 * CANDIDATES_PER_PAGE),
    ]
    result_df = top_candidates(
        create_df(spark, "subject int, pool int, wanted int", requests),
        candidates_df,
        ["pool"],
    )
    expected = [
        (subject, 300 * pool + i)
        for subject, pool, limit in requests
        for i in range(limit)
    ]
    assert_rows(result_df.select("subject", "asin"), expected)


def test_top_k_matches_full_ranking_for_hot_and_regular_keys(spark):
    rng = Random(3)
    priors = [(asin, float(rng.randrange(5))) for asin in range(60)]
    scores = [(i % 3, rng.randrange(60), float(rng.randrange(6))) for i in range(40)]
    excluded = [
        (subject, asin)
        for subject in range(3)
        for asin in rng.sample(range(60), 1 + 20 * subject)
    ]
    expected = []
    for subject in range(3):
        candidates = priors + [
            (asin, score)
            for scored_subject, asin, score in scores
            if scored_subject == subject
        ]
        ranking = dict(
            sorted(candidates, key=lambda candidate: (-candidate[1], candidate[0]))
        )
        eligible_asins = [asin for asin in ranking if (subject, asin) not in excluded]
        expected += [
            (subject, rank, asin) for rank, asin in enumerate(eligible_asins[:7], 1)
        ]
    top_k_df = top_k_with_fallback(
        create_df(spark, "subject int, asin int, score double", scores),
        create_df(spark, "subject int, asin int", excluded),
        create_df(spark, "asin int, score double", priors),
        k=7,
        deal=PartitionPlan("subject", 2, [1]),
    )
    assert_rows(top_k_df, expected)
