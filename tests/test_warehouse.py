"""Tests for versioning, bucketing and sharding in a single-catalog warehouse."""

from __future__ import annotations

import re
from dataclasses import replace
from shutil import rmtree
from threading import Event
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr, udf

from shelfwork.concurrency import run_concurrently
from shelfwork.model import PRODUCTS, REVIEWS, TABLES, Catalog
from shelfwork.plans.publishing import count_relation_rows
from shelfwork.plans.recrawls import copy_catalog, merge_dump
from shelfwork.quality.constraints import (
    IntegrityError,
    find_key_integrity_violations,
    find_constraint_violations,
)
from shelfwork.reports import dashboard
from shelfwork.storage.warehouse import Warehouse
from tests.comparison import assert_rows, rows
from tests.tables import get_file_mtimes, create_df
from tests.test_scale import get_final_plan


def make_synthetic_catalog(spark, n_products: int, n_reviews: int) -> Catalog:
    """Build a skewed catalog in which product 0 has a third of the reviews.

    Each product lists the next as similar, and the last references an unknown ASIN.
    """
    product_keys = spark.range(n_products, numPartitions=1).selectExpr(
        "id", "string(id) AS asin"
    )
    attributes = ["asin AS title", "string(id % 2) AS product_group", "1 AS sales_rank"]
    return Catalog(
        products=product_keys.selectExpr("*", *attributes, "0 AS review_total"),
        categories=create_df(spark, "categories", [("Books", "1")]),
        product_categories=product_keys.selectExpr("asin", "'1' AS category_id"),
        category_closure=create_df(spark, "category_closure", [("1", "1", 0)]),
        reviews=spark.range(n_reviews, numPartitions=4).selectExpr(
            "id AS review_id",
            f"string(IF(id % 3 = 0, 0, id % {n_products})) AS asin",
            "DATE '2020-01-01' AS review_date",
            "md5(string(id DIV 7)) AS customer_id",
            *(f"3 AS {column}" for column in ("rating", "votes", "helpful")),
        ),
        similar_products=product_keys.selectExpr(
            "asin", "string(id + 1) AS similar_asin"
        ),
    )


@pytest.fixture(scope="module")
def bucketed(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("bucketed")), buckets=8)
    copy_catalog(make_synthetic_catalog(spark, 1000, 30_000), warehouse)
    return warehouse


def test_bucketed_join_avoids_shuffle_except_for_skewed_shard(
    spark, bucketed, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    snapshot = bucketed.snapshot(1)
    source = make_synthetic_catalog(spark, 1000, 30_000)
    assert len(snapshot.manifest.table("reviews").crowded_shards()) == 1
    snapshot.serve_as("bucketed")
    for joined in (
        snapshot.table("product_reviews"),
        spark.table("bucketed.product_reviews"),
    ):
        plan = get_final_plan(joined.select("product_group", "rating"))
        _, bucketed_plan, skewed_plan = re.split("SortMergeJoin", plan)
        assert (
            bucketed_plan.count("Bucketed: true") == 2
            and "Exchange" not in bucketed_plan
        )
        assert "Bucketed: true" not in skewed_plan
    expected = dashboard.top_reviewers_by_group(source.reviews, source.products)
    assert rows(dashboard.top_reviewers(joined)) == rows(expected)


def test_review_lookup_by_asin_reads_one_bucket(bucketed):
    reviews = dashboard.filter_reviews_by_asin(
        bucketed.snapshot(1).table("reviews"), "7"
    )
    assert reviews.count() == 20 and "Exchange" not in get_final_plan(reviews)


def test_single_product_recrawl_rewrites_only_affected_files(spark, bucketed):
    record = ["", "", "Id: 1", "ASIN: 1000", "similar: 2 5 gone", "|Books[1]|New[2]"]
    record += ["reviews: t 1 d 1", "   2020-1-1 c C r 5 v 0"]
    lines = create_df(
        spark, "dump_lines", [(n, "crawl", line) for n, line in enumerate(record)]
    )
    before = bucketed.served()
    actions = merge_dump(lines, bucketed)
    after = bucketed.served()

    assert_rows(actions.groupBy("action").count(), [("kept", 1000), ("inserted", 1)])
    for name in [*TABLES, "similar_raw"]:
        old_files, new_files = (
            set(snapshot.dataset(name).inputFiles()) for snapshot in (before, after)
        )
        assert len(old_files - new_files) == (0 if name.startswith("categor") else 1)
        assert 1 <= len(new_files - old_files) <= 2
    # The dangling edge to the new product is resolved, regardless of its source's shard.
    edges = after.table("similar_products").filter("'1000' IN (asin, similar_asin)")
    assert_rows(edges, [("999", "1000"), ("1000", "5")])
    assert_rows(after.row_counts(), list(zip(TABLES, [1001, 2, 1001, 3, 30_001, 1001])))
    assert_rows(find_constraint_violations(after.catalog()), [])


def test_version_switches_are_atomic_and_snapshots_stay_readable(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="switching")
    first_snapshot = warehouse.load(make_synthetic_catalog(spark, 2, 2))
    warehouse.load(make_synthetic_catalog(spark, 3, 3))
    assert first_snapshot.table("products").count() == 2
    with pytest.raises(OSError, match="cannot move"):
        warehouse.update(first_snapshot, {PRODUCTS: first_snapshot.table("products")})
    mtimes_before = get_file_mtimes(tmp_path)
    done = Event()

    def alternate_versions():
        try:
            for version in (1, 2, 1, 2, 1, 2, 1):
                warehouse.roll_back(version)
        finally:
            done.set()

    def assert_consistent_reads():
        query = " UNION ALL ".join(f"SELECT 1 FROM switching.{name}" for name in TABLES)
        while not done.is_set():
            assert (
                len(set(re.findall(r"/load_\d+/", str(spark.sql(query).inputFiles()))))
                == 1
            )

    run_concurrently(
        spark, alternate_versions, assert_consistent_reads, assert_consistent_reads
    )
    assert warehouse.history() == [1, 2, 1, 2, 1, 2, 1, 2, 1]
    written_files = {
        path.name
        for path, _ in get_file_mtimes(tmp_path).items() - mtimes_before.items()
    }
    assert written_files <= {"manifest.json", ".manifest.json.crc"}
    reopened = Warehouse.open(spark, str(tmp_path))
    row_counts = rows(
        count_relation_rows(spark, reopened.database), "version", "row_count"
    )
    assert row_counts == [(1, count) for count in (2, 1, 2, 1, 2, 2, 2, 2, 2)]
    with pytest.raises(ValueError, match="no version 3"):
        warehouse.roll_back(3)


def test_load_validates_values_without_recomputing_reviews(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_calls(asin):
        call_count.add(1)
        return asin

    catalog = make_synthetic_catalog(spark, 2, 9)
    warehouse = Warehouse(spark, str(tmp_path))
    reviews = catalog.reviews.withColumns(
        {
            "asin": count_calls("asin"),
            "customer_id": expr("repeat('c', int(44 + review_id))"),
        }
    )
    products = catalog.products.withColumn("asin", expr("nullif(asin, '1')"))
    with pytest.raises(
        IntegrityError, match="'products.null_key': 1, 'reviews.bad_value': 2"
    ):
        warehouse.load(
            replace(catalog, products=products, reviews=reviews), pytest.fail, n_rows=11
        )
    assert call_count.value == 9 and warehouse.history() == []
    assert_rows(
        find_key_integrity_violations(catalog, [REVIEWS]),
        [("products", "2", None, "missing_key")],
    )


def test_only_unreferenced_folders_are_deletable_after_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    catalog = make_synthetic_catalog(spark, 2, 6)
    first_batch, second_batch = (
        catalog.reviews.filter(f"review_id % 2 = {parity}") for parity in (0, 1)
    )
    first_snapshot = warehouse.replace(
        {PRODUCTS: catalog.products, REVIEWS: first_batch}
    )
    warehouse.update(first_snapshot, {REVIEWS: second_batch})
    assert warehouse.unused_folders(keep=1) == []
    assert [warehouse.compact().version for _ in range(2)] == [3, 3]
    assert warehouse.unused_folders(keep=2) == []

    unused = warehouse.unused_folders(keep=1)
    assert unused == [
        f"{warehouse.folder}/load_{load}/reviews/shard=0" for load in (1, 2)
    ]
    for folder in unused:
        rmtree(urlparse(folder).path)
    assert len(warehouse.table("reviews").inputFiles()) == 1
    assert_rows(
        warehouse.table("product_reviews").select(REVIEWS.columns),
        rows(catalog.reviews),
    )
    with pytest.raises(FileNotFoundError, match="version 2"):
        warehouse.roll_back(2)
