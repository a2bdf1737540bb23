"""Test the models against baselines on holdout data and check their guarantees on edge cases."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfwork.concurrency import map_concurrently
from shelfwork.definitions import definition
from shelfwork.learning import links, queries, shortlists
from shelfwork.learning.shortlists import top_k_with_fallback
from shelfwork.learning.titles import predict_groups
from tests.comparison import assert_rows, rows, fetch_sql_rows
from tests.tables import create_df, write_tables


def collect_ranked_lists(df):
    ranked_lists = defaultdict(list)
    for subject, rank, asin in sorted(rows(df)):
        ranked_lists[subject].append(asin)
        assert rank == len(ranked_lists[subject])
    return ranked_lists


@pytest.mark.parametrize(
    ("query", "target", "usable", "bounds", "ratio"),
    [
        (
            queries.predict_ratings,
            "rating",
            "asin IS NOT NULL AND customer_id IS NOT NULL AND rating BETWEEN 1 AND 5",
            (1, 5),
            0.92,
        ),
        (
            queries.predict_review_helpfulness,
            "helpful / votes",
            "votes >= 5 AND helpful BETWEEN 0 AND votes",
            (0, 1),
            0.85,
        ),
    ],
    ids=["ratings", "helpfulness"],
)
def test_review_predictions(
    spark, data_dir, sample_dir, query, target, usable, bounds, ratio
):
    from_sql = f"FROM reviews WHERE {usable} AND review_date"
    result = query(spark, data_dir)
    holdout = fetch_sql_rows(
        data_dir, f"SELECT review_id, {target} {from_sql} >= '2024-01-01'"
    )
    assert_rows(result.select(result.columns[:2]), holdout)
    _, actual, predicted = np.array(rows(result), dtype=float).T
    assert bounds[0] <= predicted.min() and predicted.max() <= bounds[1]
    if data_dir == sample_dir:
        [(mean,)] = fetch_sql_rows(
            data_dir, f"SELECT avg({target}) {from_sql} < '2024-01-01'"
        )
        assert np.linalg.norm(actual - predicted) <= ratio * np.linalg.norm(
            actual - mean
        )


def test_recommendations(spark, data_dir, sample_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, asin, is_history in fetch_sql_rows(
        data_dir,
        """SELECT customer_id, asin, review_date < '2024-01-01'
           FROM reviews JOIN products USING (asin)
           WHERE review_date IS NOT NULL AND customer_id <> 'CANONYMOUS000'""",
    ):
        (history if is_history else holdout)[customer].add(asin)
    products = {
        asin for (asin,) in fetch_sql_rows(data_dir, "SELECT asin FROM products")
    }
    recs = collect_ranked_lists(queries.recommend_products(spark, data_dir))
    assert recs.keys() == {
        customer for customer, seen in history.items() if len(seen) >= 3
    }
    for customer, asins in recs.items():
        assert len(asins) == len(products.intersection(asins) - history[customer]) == 10

    if data_dir == sample_dir:
        reviewer_counts = Counter(asin for seen in history.values() for asin in seen)
        popular = sorted(
            reviewer_counts, key=lambda asin: (-reviewer_counts[asin], asin)
        )[:300]
        baseline = {c: [a for a in popular if a not in history[c]][:10] for c in recs}
        hits, baseline_hits = (
            sum(not holdout[c].isdisjoint(top_k[c]) for c in recs)
            for top_k in (recs, baseline)
        )
        assert hits >= 1.4 * baseline_hits


def test_suggested_links(spark, data_dir, sample_dir):
    ids = dict(fetch_sql_rows(data_dir, "SELECT asin, id FROM products"))
    suggestions = collect_ranked_lists(queries.suggest_similar_links(spark, data_dir))
    assert suggestions.keys() == {
        asin for asin, product_id in ids.items() if product_id % 5 == 0
    }
    for asin, targets in suggestions.items():
        assert len(targets) == len((ids.keys() & targets) - {asin}) == 5

    if data_dir == sample_dir:
        edges = set(fetch_sql_rows(data_dir, definition("graph/proper_edges")))
        in_degrees = Counter(
            target for source, target in edges if source not in suggestions
        )
        popular = sorted(in_degrees, key=lambda asin: (-in_degrees[asin], asin))[:6]
        baseline = {
            asin: [other for other in popular if other != asin][:5]
            for asin in suggestions
        }
        hits, baseline_hits = (
            sum((asin, other) in edges for asin in suggestions for other in top_k[asin])
            for top_k in (suggestions, baseline)
        )
        assert hits >= 10 * baseline_hits


def test_candidate_pruning_preserves_rankings(spark, odd_dir, monkeypatch):
    def collect_rankings():
        models = (queries.recommend_products, queries.suggest_similar_links)
        return map_concurrently(
            spark, lambda model: sorted(rows(model(spark, odd_dir))), models
        )

    pruned_rankings = collect_rankings()
    with_places = shortlists.with_places
    monkeypatch.setattr(links, "top_k_per_group", lambda candidates, *_: candidates)
    monkeypatch.setattr(
        shortlists,
        "with_places",
        lambda df: with_places(df.withColumn("wanted", lit(99))),
    )
    assert collect_rankings() == pruned_rankings


def test_classifier_does_not_truncate_large_vocabulary(spark):
    common = spark.range(600_000).selectExpr(
        "'w' || id DIV 2 AS title", "'Book' AS product_group"
    )
    rare = spark.range(200_000).selectExpr(
        "'r' || id AS title", "'Toy' AS product_group"
    )
    predicted = predict_groups(common.union(rare), rare.select("title"))
    assert_rows(predicted.groupBy("predicted_group").count(), [("Toy", 200_000)])


def test_returns_fewer_than_k_only_when_candidates_are_exhausted(spark):
    priors = [(f"p{i:04}", 0.0) for i in range(1500)]
    excluded = [("all", asin) for asin, _ in priors] + [
        ("most", asin) for asin, _ in priors[2:]
    ]
    result = top_k_with_fallback(
        create_df(
            spark, "subject string, asin string, score double", [("most", "p0001", 1.0)]
        ),
        create_df(spark, "subject string, asin string", excluded),
        create_df(spark, "asin string, score double", priors),
        k=3,
    )
    assert_rows(result, [("most", 1, "p0001"), ("most", 2, "p0000")])


def test_group_classifier(spark, data_dir, sample_dir):
    from_sql = "FROM products WHERE title IS NOT NULL AND"
    holdout_filter = "(id % 5 = 0 OR product_group IS NULL)"
    result = queries.classify_product_group(spark, data_dir)
    expected = fetch_sql_rows(
        data_dir, f"SELECT asin, product_group {from_sql} {holdout_filter}"
    )
    assert_rows(result.select("asin", "product_group"), expected)
    counts_sql = (
        f"SELECT product_group, count(*) {from_sql} NOT {holdout_filter} GROUP BY ALL"
    )
    train_counts = dict(fetch_sql_rows(data_dir, counts_sql))
    predictions = rows(result, "product_group", "predicted_group")
    assert {predicted for _, predicted in predictions} <= train_counts.keys()
    if data_dir == sample_dir:
        labeled = [
            (group, predicted) for group, predicted in predictions if group is not None
        ]
        majority_class = max(train_counts, key=train_counts.get)
        errors = sum(group != predicted for group, predicted in labeled)
        assert errors <= 0.7 * sum(group != majority_class for group, _ in labeled)


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        (["Straße songs", "a novel", "the novel"], ["Music", "Music", "Book", "Book"]),
        (["?", "", "!"], ["Book"] * 4),
    ],
)
def test_classifier_ignores_case_and_handles_unseen_words(spark, training, expected):
    labeled = list(zip(training, ["Music", "Book", "Book"]))
    titles = create_df(
        spark, "title string", [("straße",), ("STRASSE",), ("unheard of",), ("",)]
    )
    predicted = predict_groups(
        create_df(spark, "title string, product_group string", labeled), titles
    )
    assert [group for _, group in rows(predicted)] == expected


def test_sales_rank_fit_matches_least_squares(spark, data_dir):
    expected = []
    for group, points in fetch_sql_rows(
        data_dir,
        """SELECT product_group, list(point) FROM (
               SELECT product_group, [ln(sales_rank), 1, ln(count(*)), avg(rating)] AS point
               FROM products JOIN reviews USING (asin) WHERE sales_rank > 0 AND rating IS NOT NULL
               GROUP BY product_group, asin, sales_rank
           ) GROUP BY ALL HAVING count(*) >= 10""",
    ):
        y = np.array(points)[:, 0]
        x = np.array(points)[:, 1:]
        coefs, [rss], *_ = np.linalg.lstsq(x, y, rcond=None)
        expected.append(
            (group, len(y), *coefs.tolist(), float(1 - rss / len(y) / y.var()))
        )
    assert expected
    assert_rows(queries.fit_sales_rank_model(spark, data_dir), expected)


def test_sales_rank_fit_is_null_for_degenerate_inputs(spark, tmp_path):
    rank_and_ratings = {
        "same rank": lambda n: (7, [n] * (n % 3 + 1)),
        "same count": lambda n: (n + 1, [n] * 3),
        "same rating": lambda n: (n + 1, [1, 2, 4] * (n + 1)),
        "collinear": lambda n: (n + 1, [5] * 3 if n % 3 else [2] * 7),
    }
    products, reviews = [], []
    for group, make_sample in rank_and_ratings.items():
        for n in range(11):
            rank, ratings = make_sample(n)
            products.append((n, f"{group}{n}", None, group, rank, None))
            reviews += [
                (f"{group}{n}", None, None, rating, None, None) for rating in ratings
            ]
    reviews = [(review_id, *review) for review_id, review in enumerate(reviews)]
    data_dir = write_tables(tmp_path, products=products, reviews=reviews)
    expected = [(group, 11, None, None, None, None) for group in rank_and_ratings]
    assert_rows(queries.fit_sales_rank_model(spark, data_dir), expected)


def test_customer_segmentation(spark, data_dir, sample_dir):
    result = queries.segment_customers(spark, data_dir)
    features_sql = """SELECT customer_id, count(*), avg(rating), avg(votes) FROM reviews
                 WHERE rating BETWEEN 1 AND 5 AND votes >= 0 AND customer_id <> 'CANONYMOUS000'
                 GROUP BY ALL"""
    assert_rows(result.drop("segment"), fetch_sql_rows(data_dir, features_sql))
    count, rating, votes, segment = np.array(rows(result.drop("customer_id"))).T
    assert set(segment) <= set(range(8))
    if data_dir == sample_dir:
        points = np.column_stack([np.log(count), rating, np.log1p(votes)])
        points = (points - points.mean(0)) / points.std(0)
        assert set(segment) == set(range(8))
        centroids = np.array(
            [points[segment == segment_id].mean(0) for segment_id in range(8)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        assert (distances.argmin(1) == segment).mean() >= 0.9
        assert (
            distances[range(len(points)), segment.astype(int)].sum()
            <= 0.35 * (points**2).sum()
        )
