"""Tests for job disk and memory usage relative to input size."""

from __future__ import annotations

import pytest

from shelfwork.graph.co_reviews import co_reviewed, review_rings
from shelfwork.learning.links import suggest_links
from shelfwork.learning.recommendations import recommend
from shelfwork.operators import dealing
from shelfwork.quality.audits import profile_columns
from tests.comparison import assert_rows, rows
from tests.usage import measured

PRODUCTS, REVIEWS = 10_000, 60_000


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def code(id_expr: str) -> str:
    return f"left(md5(string({id_expr})), 12)"


@pytest.fixture
def products(spark):
    return spark.range(PRODUCTS, numPartitions=2).selectExpr(f"{code('id')} AS asin")


@pytest.fixture
def reviews(spark):
    # All accounts are synthetic. Five have 200 reviews each, and the rest have ten each.
    return spark.range(REVIEWS, numPartitions=2).selectExpr(
        f"{code(f'pmod(hash(id), {PRODUCTS})')} AS asin",
        f"{code('IF(id < 1000, -1 - id % 5, id % 5900)')} AS customer_id",
        "DATE '2020-01-01' + pmod(hash(id, 1), 60) AS review_date",
        "5 AS rating",
    )


def test_recommendations_disk_usage(spark, tmp_path, reviews, products):
    with measured(spark, tmp_path / "log") as usage:
        assert len(rows(recommend(reviews, products))) == 5905 * 10
    assert 0 < usage.disk / REVIEWS < 550


def test_suggested_links_disk_usage(spark, tmp_path, products):
    entries = spark.range(5 * PRODUCTS, numPartitions=2).selectExpr(
        f"{code('id DIV 5')} AS asin",
        f"{code(f'(id DIV 5 + 1 + pmod(hash(id), 40)) % {PRODUCTS}')} AS similar_asin",
        f"{code('id DIV 100 + id % 5')} AS category_id",
        "id DIV 5 % 5 = 0 AS is_wanted",
    )
    edges = entries.filter("NOT is_wanted").select("asin", "similar_asin")
    query_asins = entries.filter("is_wanted").select("asin").distinct()
    with measured(spark, tmp_path / "log") as usage:
        suggestions = suggest_links(
            edges, products, entries.select("asin", "category_id"), query_asins
        )
        assert len(rows(suggestions)) == PRODUCTS
    assert 0 < usage.disk / PRODUCTS < 4000


def test_review_rings_disk_usage(spark, tmp_path, reviews):
    # The accounts in the review ring are synthetic.
    ring = spark.range(6).selectExpr(
        "'p' || id % 2", "'c' || id % 3", "DATE '2020-01-01'", "1"
    )
    with measured(spark, tmp_path / "log") as usage:
        actual = rows(review_rings(reviews.union(ring)), "ring", "customer_id")
        assert sorted(actual) == [("c0", "c0"), ("c0", "c1"), ("c0", "c2")]
    assert 0 < usage.disk / REVIEWS < 550


def test_profiling_task_memory_stays_bounded_as_row_count_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100_000)

    def measure_task_memory(n_rows: int) -> int:
        df = spark.range(n_rows, numPartitions=1).selectExpr(
            "id", "IF(id % 2 = 0, 'ab', NULL) s"
        )
        expected = [
            ("t", "id", n_rows, 0, n_rows, None),
            ("t", "s", n_rows, n_rows // 2, 1, n_rows),
        ]
        with measured(spark, tmp_path / str(n_rows)) as usage:
            assert_rows(profile_columns({"t": df}), expected)
        return usage.task_memory

    assert measure_task_memory(2_000_000) < 1.25 * measure_task_memory(400_000)


def test_co_reviews_disk_usage(spark, tmp_path, reviews, products):
    similar_products = products.selectExpr("asin", "asin AS similar_asin")
    with measured(spark, tmp_path / "log") as usage:
        assert rows(co_reviewed(reviews, products, similar_products))
    assert 0 < usage.disk / REVIEWS < 400
