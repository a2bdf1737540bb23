"""Test branch-and-bound bitmask search and the jobs that use it against brute-force results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from shelfwork.graph import neighborhoods
from shelfwork.operators import mask_search, overlap
from shelfwork.storage.scratch import materialize
from tests.comparison import assert_rows

SOURCE_SCHEMA = "pool int, source int, mask long, wanted int"
TARGET_SCHEMA = "pool int, target int, mask long"


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record the number of unpruned nodes at each search level, summed over all sources."""
    counts = []
    expand_children = mask_search._children_in_reach

    def expand_and_count(frontier, level):
        nodes = materialize(expand_children(frontier, level).drop("bar"))
        counts.append(nodes.count())
        return nodes

    monkeypatch.setattr(mask_search, "_children_in_reach", expand_and_count)
    return counts


def test_best_matches_equal_brute_force_ranking(spark):
    rng = random.Random(1)
    masks = [
        0,
        2**63 - 1,
        *(rng.getrandbits(rng.choice([3, 12, 63])) for _ in range(150)),
    ]
    targets = [
        (int(target % 50 == 0), target, rng.choice(masks)) for target in range(-99, 300)
    ]
    sources = [
        (pool, source, mask, rng.choice([1, 5, 20]))
        for source, mask in enumerate(masks)
        for pool in range(3)
    ]
    expected = []
    for pool, source, mask, k in sources:
        ranking = sorted(
            (-(mask & bits).bit_count(), dst)
            for dst_pool, dst, bits in targets
            if dst_pool == pool
        )
        expected += [(pool, source, target, -score) for score, target in ranking[:k]]
    result = mask_search.best_matches(
        spark.createDataFrame(sources, SOURCE_SCHEMA),
        spark.createDataFrame(targets, TARGET_SCHEMA),
    )
    assert_rows(result, expected)


def test_empty_targets_return_no_matches(spark):
    sources = spark.createDataFrame([(0, 0, 1, 1)], SOURCE_SCHEMA)
    assert mask_search.best_matches(
        sources, spark.createDataFrame([], TARGET_SCHEMA)
    ).isEmpty()


def test_search_scales_subquadratically(spark, visits):
    def count_visited_nodes(size: int) -> int:
        visits.clear()
        sets = spark.range(size).selectExpr(
            "0 AS pool",
            "id AS source",
            "id AS target",
            f"xxhash64(id) & {2**20 - 1} AS mask",
        )
        mask_search.best_matches(sets.selectExpr("*", "6 AS wanted"), sets)
        return sum(visits)

    assert count_visited_nodes(4000) < 10 * count_visited_nodes(1000)


@pytest.mark.parametrize("mask_bits", [6, 63])
def test_overlaps_are_exact_with_many_frequent_members(
    spark, monkeypatch, visits, mask_bits
):
    monkeypatch.setattr(mask_search, "MASK_BITS", mask_bits)
    rng = random.Random(mask_bits)
    probabilities = [0.5] * 10 + [0.25] * 4 + [0.01] * 40
    sets = {
        item: {
            member for member, prob in enumerate(probabilities) if rng.random() < prob
        }
        for item in range(800)
    }
    expected = []
    for item, members in sets.items():
        ranking = sorted(
            (-len(members & sets[other]), other) for other in sets if other != item
        )
        for rank, (score, other) in enumerate(ranking[:5], 1):
            expected += [(item, other, -score, rank)] * (score < -1)
    memberships = [
        (item, member) for item, members in sets.items() for member in members
    ]
    result = overlap.find_top_overlaps(
        spark.createDataFrame(memberships, "item int, member int"), k=5
    )
    assert_rows(result.select("item", "other_item", "shared", "rank"), expected)
    assert visits


@pytest.mark.parametrize("mask_bits", [9, 63])
def test_two_hop_candidates_are_exact_with_many_hubs(
    spark, monkeypatch, visits, mask_bits
):
    monkeypatch.setattr(mask_search, "MASK_BITS", mask_bits)
    monkeypatch.setattr(neighborhoods, "MAX_WANTED_BY_MASK", 15)
    rng = random.Random(mask_bits)
    products = [f"p{i}" for i in range(700)]
    hubs = products[:12]
    hub_edges = [
        edge
        for hub in hubs
        for other in products
        for edge in ((hub, other), (other, hub))
    ]
    edges = {edge for edge in hub_edges if rng.random() < 0.5}
    edges |= {tuple(rng.sample(products, 2)) for _ in range(500)}
    edges = sorted((source, target) for source, target in edges if source != target)
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    expected = []
    for source in products:
        paths = Counter(
            target for via in adjacency[source] for target in adjacency[via]
        )
        ranking = sorted(
            (-paths[dst], dst) for dst in paths.keys() - adjacency[source] - {source}
        )
        expected += [
            (source, dst, -score, rank)
            for rank, (score, dst) in enumerate(ranking[:5], 1)
        ]
    edges_df = spark.createDataFrame(edges, "asin string, similar_asin string")
    assert_rows(neighborhoods.two_hop_candidates(edges_df), expected)
    assert visits
