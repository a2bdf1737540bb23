"""Test two-hop paths between given node pairs against brute-force enumeration."""

from __future__ import annotations

from itertools import product
from random import Random

from shelfwork.operators.two_steps import MAX_COLLECTED_NEIGHBORS, find_two_hop_paths
from tests.comparison import assert_rows
from tests.tables import create_df


def test_two_hop_paths_are_exact_for_low_and_high_degree_endpoints(spark):
    rng = Random(2)
    degrees = [
        0,
        1,
        9,
        MAX_COLLECTED_NEIGHBORS,
        MAX_COLLECTED_NEIGHBORS + 1,
        2 * MAX_COLLECTED_NEIGHBORS,
    ]
    first_hops, second_hops = (
        [
            (node, via)
            for node, n in enumerate(degrees)
            for via in rng.sample(range(sum(degrees)), n)
        ]
        for _ in range(2)
    )
    pairs = [pair for pair in product(range(len(degrees)), repeat=2) if pair != (3, 5)]
    actual = find_two_hop_paths(
        create_df(spark, "source int, target int", pairs),
        create_df(spark, "source int, via int", first_hops),
        create_df(spark, "target int, via int", second_hops),
    )
    all_paths = [
        (src, dst, via)
        for (src, via), (dst, dst_via) in product(first_hops, second_hops)
        if via == dst_via
    ]
    assert_rows(actual, [path for path in all_paths if path[:2] in pairs])
