"""Test the iterative graph jobs against plain Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from shelfwork.definitions import definition
from shelfwork.graph import neighborhoods, queries
from shelfwork.operators import joins, overlap
from tests.comparison import assert_matches_sql, assert_rows, rows, fetch_sql_rows
from tests.tables import write_tables


def read_asins(data_dir):
    return [asin for (asin,) in fetch_sql_rows(data_dir, "SELECT asin FROM products")]


def build_adjacency_list(edges):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    return adjacency


def compute_distances(start, adjacency):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def with_component_sizes(labels):
    sizes = Counter(labels.values())
    return [(asin, label, sizes[label]) for asin, label in labels.items()]


@pytest.fixture(scope="module")
def hub_dir(tmp_path_factory):
    """Write a skewed graph: three hubs linked to and from half of 200 products, plus a chain."""
    rng = Random(3)
    asins = [f"p{i:03}" for i in range(200)]
    chain = rng.sample([f"q{i:02}" for i in range(30)], 30)
    edges = [(rng.choice(asins), rng.choice(asins)) for _ in range(250)]
    for hub in rng.sample(asins, 3):
        edges += [(hub, other) for other in rng.sample(asins, 100)]
        edges += [(other, hub) for other in rng.sample(asins, 100)]
    return write_tables(
        tmp_path_factory.mktemp("hubs"),
        products=[
            (n, asin, None, None, 999 - n, 0) for n, asin in enumerate(asins + chain)
        ],
        similar_raw=edges + list(zip(chain, chain[1:])) + [(asins[0], chain[15])],
    )


@pytest.fixture(params=["odd_dir", "hub_dir"])
def graph_dir(request, monkeypatch, configure):
    if request.param == "hub_dir":
        monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
        configure({"spark.sql.shuffle.partitions": 16})
    return request.getfixturevalue(request.param)


def test_components(spark, graph_dir):
    neighbors = build_adjacency_list(
        fetch_sql_rows(graph_dir, definition("graph/neighbors"))
    )
    labels = {
        asin: min(compute_distances(asin, neighbors)) for asin in read_asins(graph_dir)
    }
    assert_rows(
        queries.similar_components(spark, graph_dir), with_component_sizes(labels)
    )


def test_components_of_long_chains(spark, tmp_path):
    asins = Random(0).sample([f"{i:04}" for i in range(3000)], 3000)
    chains = [asins[:2000], asins[2000:2999], asins[2999:]]
    data_dir = write_tables(
        tmp_path,
        products=[(0, asin, None, None, None, None) for asin in asins],
        similar_raw=[edge for chain in chains for edge in zip(chain, chain[1:])],
    )
    expected = [(asin, min(chain), len(chain)) for chain in chains for asin in chain]
    assert_rows(queries.similar_components(spark, data_dir), expected)


def test_communities(spark, graph_dir):
    neighbors = build_adjacency_list(
        fetch_sql_rows(graph_dir, definition("graph/neighbors"))
    )
    labels = {asin: asin for asin in read_asins(graph_dir)}
    for _ in range(10):
        votes = {
            a: Counter(labels[node] for node in [a, *neighbors[a]]) for a in labels
        }
        labels = {
            a: min((-n, label) for label, n in votes[a].items())[1] for a in labels
        }
    assert_rows(
        queries.similar_communities(spark, graph_dir), with_component_sizes(labels)
    )


def test_pagerank(spark, graph_dir):
    edges = fetch_sql_rows(graph_dir, definition("graph/proper_edges"))
    targets = build_adjacency_list(edges)
    sources = build_adjacency_list(map(reversed, edges))
    asins = read_asins(graph_dir)
    scores = dict.fromkeys(asins, 1 / len(asins))
    for _ in range(20):
        base_score = (
            0.15 + 0.85 * sum(scores[a] for a in asins if not targets[a])
        ) / len(asins)
        scores = {
            a: base_score + 0.85 * sum(scores[s] / len(targets[s]) for s in sources[a])
            for a in asins
        }
    expected = [(asin, scores[asin], len(sources[asin])) for asin in asins]
    assert_rows(queries.similar_pagerank(spark, graph_dir), expected)


def expected_hops(graph_dir):
    adjacency = build_adjacency_list(
        fetch_sql_rows(graph_dir, definition("graph/proper_edges"))
    )
    top_sellers = {
        row[1]
        for row in fetch_sql_rows(graph_dir, definition("reports/top_sellers_by_group"))
    }
    expected = []
    for asin in read_asins(graph_dir):
        reachable = [
            (hops, node)
            for node, hops in compute_distances(asin, adjacency).items()
            if node in top_sellers
        ]
        expected.append((asin, *min(reachable, default=(None, None))))
    return expected


def test_hops_to_top_seller(spark, graph_dir):
    assert_rows(queries.hops_to_top_seller(spark, graph_dir), expected_hops(graph_dir))


def test_hops_on_long_chain_with_multiple_paths(spark, tmp_path):
    rng = Random(4)
    asins = rng.sample([f"{i:04}" for i in range(1500)], 1500)
    edges = [
        (n, n - step) for n in range(3, 1498) for step in (2, rng.choice([-2, 1, 2, 3]))
    ]
    data_dir = write_tables(
        tmp_path,
        products=[(n, asin, None, None, 3 - n, None) for n, asin in enumerate(asins)],
        similar_raw=[(asins[source], asins[target]) for source, target in edges],
    )
    expected = expected_hops(data_dir)
    assert max(hops or 0 for _, hops, _ in expected) > 500
    assert_rows(queries.hops_to_top_seller(spark, data_dir), expected)


def test_closure_gaps(spark, data_dir):
    closure = fetch_sql_rows(
        data_dir, "SELECT ancestor_id, descendant_id, depth FROM category_closure"
    )
    stored = {(ancestor, descendant): depth for ancestor, descendant, depth in closure}
    children = build_adjacency_list(
        pair for pair, depth in stored.items() if depth == 1
    )
    expected = [
        (
            src,
            dst,
            "other_depth" if (src, dst) in stored else "missing",
            n,
            stored.get((src, dst)),
        )
        for src in list(children)
        for dst, n in compute_distances(src, children).items()
        if n and stored.get((src, dst)) != n
    ]
    assert expected
    assert_rows(queries.category_closure_gaps(spark, data_dir), expected)


@pytest.mark.parametrize("hub_degree", [2, 64])
def test_two_hop_candidates_are_exact_around_hubs(
    spark, hub_dir, monkeypatch, hub_degree
):
    monkeypatch.setattr(neighborhoods, "HUB_DEGREE", hub_degree)
    result = queries.two_hop_similar(spark, hub_dir)
    assert_matches_sql(result, definition("graph/two_hop_similar"), hub_dir)


@pytest.mark.parametrize("name", ["better_seller_chain", "similar_triangles"])
def test_queries_match_sql_on_hubs_and_chains(spark, hub_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, hub_dir), definition(f"graph/{name}"), hub_dir
    )


def test_co_reviews_are_exact_with_many_high_volume_reviewers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(overlap, "SLICE_SIZE", 16)
    rng = Random(5)
    asins = [f"p{i:03}" for i in range(300)]
    sizes = [290, 200, 150, 90, 60, 40] + [rng.randint(1, 5) for _ in range(150)]
    reviewed = [
        (a, f"c{n}") for n, size in enumerate(sizes) for a in rng.sample(asins, size)
    ]
    data_dir = write_tables(
        tmp_path,
        products=[(0, asin, None, None, None, None) for asin in asins],
        reviews=[
            (n, asin, None, customer, 5, 0, 0)
            for n, (asin, customer) in enumerate(reviewed)
        ],
    )
    result = queries.co_reviewed_products(spark, data_dir)
    assert_matches_sql(result, definition("graph/co_reviewed_products"), data_dir)


def test_detects_injected_review_rings_without_false_positives(spark, tmp_path):
    # All accounts are synthetic.
    rng = Random(7)
    reviews = [
        (f"p{rng.randrange(300)}", rng.randrange(3000), f"c{rng.randrange(1500)}", 4)
        for _ in range(4000)
    ]
    for product in range(3):
        day = 100 * product
        reviews += [(f"p{product}", day + n, f"praise{n}", 4 + n % 2) for n in range(6)]
        reviews += [(f"p{product + 1}", day + 7 * n, f"attack{n}", 1) for n in range(2)]
        reviews += [
            (f"p{product}", day + 40, "too_late", 5),
            (f"p{product}", day, "lukewarm", 3),
        ]
        reviews += [
            (f"p{product}", day, customer, 5) for customer in ("busy", "CANONYMOUS000")
        ]
    reviews += [(f"p{product}", 4000, "busy", 5) for product in range(3, 200)]
    reviews += [("p0", day, "one_product", 5) for day in (0, 100, 200)]
    data_dir = write_tables(
        tmp_path,
        reviews=[
            (n, asin, date(2015, 1, 1) + timedelta(day), customer, rating, 0, 0)
            for n, (asin, day, customer, rating) in enumerate(reviews)
        ],
    )
    rings = queries.detect_review_rings(spark, data_dir)
    assert sorted(
        rows(rings, "ring", "customer_id", "ring_size", "products_in_step")
    ) == [
        *(("attack0", f"attack{n}", 2, 3) for n in range(2)),
        *(("praise0", f"praise{n}", 6, 3) for n in range(6)),
    ]


def test_small_ring_outranks_large_coincidental_overlap_on_best_sellers(
    spark, tmp_path
):
    # All accounts are synthetic. Two best sellers are each reviewed by 20% of them on launch day.
    rng = Random(11)
    reviews = [(f"rare{n}", n, f"c{n}") for n in range(1000)]
    for asin, day in (("hit", 0), ("sequel", 500)):
        reviews += [(asin, day, f"c{n}") for n in rng.sample(range(1000), 200)]
    reviews += [(asin, 900, f"ring{n}") for asin in ("dud", "flop") for n in range(3)]
    held_reviews = [
        (n, asin, date(2015, 1, 1) + timedelta(day), customer, 5, 0, 0)
        for n, (asin, day, customer) in enumerate(reviews)
    ]
    rings = queries.held_review_rings(
        spark, write_tables(tmp_path, held_reviews=held_reviews)
    )
    coincidental_group, ring = sorted(set(rows(rings, "ring_score", "ring_size")))
    assert coincidental_group[0] < 3 and coincidental_group[1] > 25
    assert ring[0] > 12 and ring[1] == 3
