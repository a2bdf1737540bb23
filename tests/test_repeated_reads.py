"""Test that jobs avoid redundant scans of large inputs. All data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from shelfwork.dump.records import MaterializedDump, parse_dump
from shelfwork.plans.catalog_loads import estimate_catalog_rows
from shelfwork.plans.dump_loads import prepare_load
from shelfwork.plans.publishing import count_relation_rows
from shelfwork.plans.recrawls import copy_catalog, merge_dump
from shelfwork.storage.warehouse import Warehouse
from shelfwork.streaming.catalog_sync import CatalogSync, union_feeds
from tests.comparison import assert_rows, rows
from tests.tables import create_df
from tests.test_streaming import make_review_event
from tests.test_warehouse import make_synthetic_catalog
from tests.usage import measured

N_REVIEWS = 5000


def review(review_id, asin):
    return (review_id, asin, None, None, 5, 0, 0)


def make_synthetic_dump(spark):
    """Build a dump with a large record, a duplicate ASIN, a missing ASIN and a valid record."""
    lines = ["", "", "Id: 1", "ASIN: 3", "similar: 3 0 0 gone", *["|Books[1]|[2]"] * 2]
    lines += [
        f"reviews: t {N_REVIEWS} d {N_REVIEWS}",
        *["   2020-1-1 c C r 5 v 0"] * N_REVIEWS,
    ]
    lines += ["Id: 2", "ASIN: 3", "|Repeated[8]", "Id: 3", "|Nameless[9]"]
    lines += ["Id: 4", "ASIN: 0", "|Books[1]"]
    return create_df(
        spark, "dump_lines", [(n, "crawl", line) for n, line in enumerate(lines)]
    )


def test_table_and_view_are_counted_in_one_scan(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "catalog"), buckets=4)
    warehouse.load(make_synthetic_catalog(spark, 100, N_REVIEWS))
    with measured(spark, tmp_path / "log") as usage:
        counts = [
            row.row_count
            for row in count_relation_rows(spark, warehouse.database).collect()
        ]
    assert counts == [100, 1, 100, 1, N_REVIEWS, 100, 100, 100, 100]
    assert usage.rows_read <= sum(counts[:6])


def test_row_counts_include_null_keys_duplicates_and_empty_tables(spark, tmp_path):
    catalog = replace(
        make_synthetic_catalog(spark, 2, 0),
        categories=create_df(spark, "categories", []),
        product_categories=create_df(spark, "product_categories", []),
        reviews=create_df(
            spark, "reviews", [review(1, "0"), review(2, None), review(3, "gone")] * 2
        ),
        similar_products=create_df(
            spark, "similar_raw", [(None, None), ("0", None)] * 2
        ),
    )
    assert estimate_catalog_rows(catalog) == 8
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(catalog)
    assert rows(count_relation_rows(spark, warehouse.database)) == [
        ("products", 1, 2),
        ("categories", 1, 0),
        ("product_categories", 1, 0),
        ("category_closure", 1, 1),
        ("reviews", 1, 6),
        ("similar_products", 1, 4),
        ("similar_count", 1, 2),
        ("category_count", 1, 0),
        ("rating_count", 1, 3),
    ]


def test_load_extracts_category_paths_once(spark, tmp_path):
    with measured(spark, tmp_path / "log") as usage:
        load = prepare_load(make_synthetic_dump(spark))
    # The parsed lines are scanned twice: for records and for category paths.
    assert usage.rows_read < 2.5 * N_REVIEWS
    assert_rows(load.catalog.product_categories, [("3", "2", 2), ("0", "1", 1)])
    assert_rows(load.catalog.categories, [("1", "Books"), ("2", None)])
    assert_rows(
        load.quarantine["quarantined_records"].select("id", "asin"),
        [(2, "3"), (3, None)],
    )


def test_filtering_materialized_dump_also_filters_category_paths(spark):
    dump = MaterializedDump.of(parse_dump(make_synthetic_dump(spark)))
    assert (dump.paths().count(), dump.well_formed().paths().count()) == (5, 4)


def test_merge_extracts_paths_once_and_preserves_existing_invalid_rows(spark, tmp_path):
    retained_edges = [("2", "3"), ("2", "3"), ("gone", "3"), (None, "3"), ("1", None)]
    existing_catalog = replace(
        make_synthetic_catalog(spark, 3, 0),
        reviews=create_df(
            spark, "reviews", [review(1, "0"), review(2, None), review(2, None)]
        ),
        similar_products=create_df(spark, "similar_raw", [("0", "3"), *retained_edges]),
    )
    warehouse = Warehouse(spark, str(tmp_path / "catalog"))
    copy_catalog(existing_catalog, warehouse)
    with measured(spark, tmp_path / "log") as usage:
        actions = merge_dump(make_synthetic_dump(spark), warehouse)

    assert_rows(
        actions, [("0", "replaced"), ("1", "kept"), ("2", "kept"), ("3", "inserted")]
    )
    assert_rows(warehouse.table("similar_products"), [("2", "3"), ("3", "0")])
    crawled_edges = [("3", "0"), ("3", "0"), ("3", "gone")]
    assert_rows(warehouse.dataset("similar_raw"), retained_edges + crawled_edges)
    links = [("0", "1"), ("1", "1"), ("2", "1"), ("3", "2")]
    assert_rows(warehouse.table("product_categories"), links)
    assert_rows(
        warehouse.table("reviews").groupBy("asin").count(),
        [(None, 2), ("3", N_REVIEWS)],
    )
    # The parsed lines are scanned three times: for records, category paths and reviews.
    assert usage.rows_read < 3.5 * N_REVIEWS


def test_sync_scans_existing_reviews_once_per_table_and_not_on_restart(spark, tmp_path):
    catalog = make_synthetic_catalog(spark, 100, N_REVIEWS)
    job_dir = tmp_path / "job"
    tables = catalog.products.filter("asin != '1'"), catalog.reviews
    with measured(spark, tmp_path / "start") as start_usage:
        CatalogSync(*tables, str(job_dir))
    with measured(spark, tmp_path / "restart") as restart_usage:
        job = CatalogSync(*tables, str(job_dir))
    assert_rows(
        job.result().groupBy("status").count(),
        [("live", N_REVIEWS - 34), ("waiting", 34)],
    )
    assert (job_dir / "live/snapshots/batch_-1/buckets_2").exists()
    assert start_usage.rows_read < 2.5 * N_REVIEWS and restart_usage.rows_read == 0


def test_sync_preserves_null_keys_and_duplicates(spark, tmp_path):
    products = [(1, asin, None, None, None, None) for asin in ("twice", "twice", None)]
    reviews = [
        review(1, "twice"),
        review(2, None),
        review(None, "new"),
        *[review(3, "new")] * 2,
    ]
    job = CatalogSync(
        create_df(spark, "products", products),
        create_df(spark, "reviews", reviews),
        str(tmp_path),
    )
    live = [(1, "twice"), (1, "twice"), (2, None)]
    waiting = [(None, "new"), (3, "new"), (3, "new")]
    assert_rows(job.live.read().select("review_id", "asin"), live)
    assert_rows(job.waiting.read().select("review_id", "asin"), waiting)

    day = datetime(2025, 1, 1)
    product_events = [
        (n, n, asin, *[None] * 4, day, day) for n, asin in enumerate(["new", None])
    ]
    review_events = [
        make_review_event(n, n, asin)
        for n, asin in enumerate([None, "never", "new"], 4)
    ]
    feeds = create_df(spark, "product_feed", product_events * 2), create_df(
        spark, "review_feed", review_events * 2
    )
    job.process(union_feeds(*feeds), 0)
    live += [*waiting, (4, None), (6, "new")]
    assert_rows(job.live.read().select("review_id", "asin"), live)
    assert_rows(job.waiting.read().select("review_id", "asin"), [(5, "never")])


def test_sync_starts_from_empty_tables(spark, tmp_path):
    for existing_reviews, expected in (
        ([], []),
        ([review(1, "new")], [(1, "waiting")]),
    ):
        tables = create_df(spark, "products", []), create_df(
            spark, "reviews", existing_reviews
        )
        job = CatalogSync(*tables, str(tmp_path / str(len(existing_reviews))))
        feeds = (create_df(spark, feed, []) for feed in ("product_feed", "review_feed"))
        job.process(union_feeds(*feeds), 0)
        assert_rows(job.result().select("review_id", "status"), expected)
