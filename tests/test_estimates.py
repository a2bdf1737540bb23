"""Tests comparing sketch estimates and samples with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

from shelfwork.definitions import definition
from shelfwork.estimates import queries
from shelfwork.estimates.sampling import sample_products
from shelfwork.estimates.sketches import estimate_customer_overlap
from shelfwork.sources.tables import read_catalog
from tests.comparison import assert_rows, connect, rows


def test_approx_reviewers_by_category_is_within_tolerance(spark, data_dir):
    exact_counts = dict(
        connect(data_dir).sql(f"""SELECT category_id, count(DISTINCT customer_id) AS n
                FROM ({definition("reports/category_members")})
                JOIN categories USING (category_id) JOIN reviews USING (asin)
                GROUP BY ALL HAVING n > 0""").fetchall()
    )
    estimates = dict(rows(queries.approx_reviewers_by_category(spark, data_dir)))
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[category_id] - n), n) for category_id, n in exact_counts.items()
    ]
    assert all(error <= max(0.2 * n, 5) for error, n in errors)
    assert sum(error <= max(0.05 * n, 2) for error, n in errors) >= 0.95 * len(errors)


def test_reviewer_overlap_is_exact_at_low_cardinality(spark, data_dir):
    reviewers_by_group = connect(data_dir).sql(
        """SELECT product_group, list(customer_id) FROM reviews JOIN products USING (asin)
           WHERE product_group IS NOT NULL AND customer_id <> 'CANONYMOUS000' GROUP BY ALL"""
    )
    expected = [
        (group_a, group_b, len({*ids_a, *ids_b}), len({*ids_a} & {*ids_b}))
        for (group_a, ids_a), (group_b, ids_b) in combinations(
            sorted(reviewers_by_group.fetchall()), 2
        )
    ]
    assert_rows(queries.approx_reviewer_overlap(spark, data_dir), expected)


def test_reviewer_overlap_is_within_tolerance_at_high_cardinality(spark):
    reviews_df = spark.range(400_000).selectExpr(
        "IF(id < 200000, 'a', 'b') AS asin", "string(id % 300000) AS customer_id"
    )
    products_df = spark.sql(
        "SELECT * FROM VALUES ('a', 'A'), ('b', 'B') AS t(asin, product_group)"
    )
    [(_, _, union_size, intersection_size)] = rows(
        estimate_customer_overlap(reviews_df, products_df)
    )
    assert abs(union_size - 300_000) <= 0.05 * 300_000
    assert abs(intersection_size - 100_000) <= 0.03 * 300_000


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    grouped_values = connect(data_dir).sql(
        """SELECT product_group, measure, list(value ORDER BY value) FROM (
               SELECT product_group, 'sales_rank' AS measure, sales_rank AS value
               FROM products WHERE sales_rank > 0
               UNION ALL
               SELECT product_group, unnest(['votes', 'helpful']), unnest([votes, helpful])
               FROM reviews JOIN products USING (asin)
           ) WHERE value IS NOT NULL GROUP BY ALL"""
    )
    values_by_key = {
        (g, m, p): values
        for g, m, values in grouped_values.fetchall()
        for p in (50, 90, 99)
    }
    estimates = rows(queries.approx_group_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(values_by_key.keys())
    for group, measure, percentile, n, estimate in estimates:
        values = values_by_key[group, measure, percentile]
        assert n == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.005) * n
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.005) * n


def test_approx_frequent_keys_match_exact_counts(spark, data_dir):
    exact_counts = connect(data_dir).sql(
        """SELECT kind, code, count(*) AS n, sum(n) OVER (PARTITION BY kind) AS total
           FROM (SELECT unnest(['customer', 'product']) AS kind, unnest([customer_id, asin]) AS code
                 FROM reviews)
           WHERE code IS NOT NULL GROUP BY kind, code QUALIFY n >= 0.002 * total"""
    )
    assert_rows(queries.approx_frequent_keys(spark, data_dir), exact_counts.fetchall())


def test_stratified_sample_keeps_ten_percent_with_all_child_rows(spark, data_dir):
    sample_df = queries.sample_catalog(spark, data_dir)
    sampled_asins = [asin for (asin,) in rows(sample_df, "asin")]
    conn = connect(data_dir)
    expected = conn.execute(
        """SELECT asin, product_group,
                  (SELECT count(*) FROM reviews r WHERE r.asin = p.asin),
                  (SELECT count(*) FROM product_categories l WHERE l.asin = p.asin),
                  (SELECT count(DISTINCT similar_asin) FROM similar_raw s
                   WHERE s.asin = p.asin AND list_contains($1, similar_asin))
           FROM products p WHERE list_contains($1, asin)""",
        [sampled_asins],
    ).fetchall()
    assert_rows(sample_df, expected)
    sample_counts = Counter(group for _, group, *_ in expected)
    group_sizes = conn.sql("SELECT product_group, count(*) FROM products GROUP BY ALL")
    for group, n in group_sizes.fetchall():
        assert abs(sample_counts[group] - n / 10) <= 2 + 1.5 * n**0.5


def test_sample_is_deterministic_per_seed(spark, sample_dir):
    catalog = read_catalog(spark, sample_dir)
    sample, same_seed_sample, other_seed_sample = (
        set(rows(sample_products(catalog, seed=seed).products, "asin"))
        for seed in (1, 1, 2)
    )
    assert sample == same_seed_sample != other_seed_sample
