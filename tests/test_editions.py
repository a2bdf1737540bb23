"""Tests for clustering product editions into works by title similarity. Titles are synthetic."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from shelfwork.graph.editions import product_works
from shelfwork.operators.similarity import similar_set_links
from tests.comparison import assert_rows, rows
from tests.tables import create_df


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return set(components.values())


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_connected_components_match_brute_force_jaccard(spark, threshold):
    rng = Random(5)
    vocabulary = [f"w{i}" for i in range(90)]
    set_rows = []
    for size in [*range(1, 24), 40, 70] * 2:
        tokens = set(rng.sample(vocabulary, size))
        for _ in range(8):
            n_removed = rng.randrange(size // 5 + 2)
            added_tokens = rng.sample(vocabulary, rng.randint(0, n_removed))
            tokens = set(sorted(tokens)[n_removed:] + added_tokens)
            set_rows.append(
                (len(set_rows), rng.choice([None] * 5 + [""]), sorted(tokens or ["w0"]))
            )
    similar_pairs = {
        (node_a, node_b)
        for (node_a, family_a, tokens_a), (node_b, family_b, tokens_b) in combinations(
            set_rows, 2
        )
        if family_a == family_b
        and len({*tokens_a} & {*tokens_b}) >= threshold * len({*tokens_a, *tokens_b})
    }
    sets_df = spark.createDataFrame(
        set_rows, "node int, family string, members array<string>"
    )
    edges = {
        tuple(sorted(edge)) for edge in rows(similar_set_links(sets_df, threshold))
    }
    assert edges <= similar_pairs and len(similar_pairs) > 100
    assert find_connected_components(
        range(len(set_rows)), edges
    ) == find_connected_components(range(len(set_rows)), similar_pairs)


def test_large_series_avoids_quadratic_edge_count(spark):
    volumes_df = spark.range(40_000).selectExpr(
        "id AS node",
        "'Book' AS family",
        "sort_array(array(string(id))"
        " || transform(sequence(1, IF(id % 2 = 0, 8, 20)), n -> 'w' || n)) AS members",
    )
    edges_df = similar_set_links(volumes_df, Fraction(4, 5))
    assert_rows(edges_df.groupBy("target").count(), [(0, 19_999), (1, 19_999)])


def test_connected_editions_map_to_best_selling_asin(spark):
    attributes_by_asin = {
        "a": ("One, TWO three: Été four", "Book", 0),
        "b": ("four été three two", "Book", 9),
        "c": ("two three_four été (2) two", "Book", 3),
        "d": ("four ete three two", "Book", 1),
        "e": ("four été three two", None, None),
        "f": ("four été three two", None, -1),
        "g": ("?!", "Book", 1),
        "h": ("?!", "Book", 1),
        "i": (None, "Book", 1),
    }
    products_df = create_df(
        spark,
        "products",
        [(1, asin, *attributes, 0) for asin, attributes in attributes_by_asin.items()],
    )
    assert_rows(product_works(products_df), list(zip(attributes_by_asin, "cccdeeghi")))
