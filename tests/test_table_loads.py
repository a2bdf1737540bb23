"""Tests for jobs that load, export, archive or update stored tables."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, lit

from shelfwork.definitions import definition
from shelfwork.model import CATEGORY_CLOSURE, TABLES
from shelfwork.plans import (
    catalog_loads,
    csv_loads,
    queries,
    review_archive,
    review_updates,
)
from shelfwork.quality.constraints import IntegrityError, find_constraint_violations
from shelfwork.sources.csv_files import (
    export_catalog,
    import_catalog,
    read_csv,
    read_export_files,
)
from shelfwork.sources.feeds import split_by_arrival_time
from shelfwork.sources.tables import read_catalog, read_tables
from shelfwork.storage.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_rows, rows, fetch_sql_rows
from tests.tables import get_file_mtimes, create_df


def test_csv_round_trip_changes_only_empty_strings(spark, odd_dir, tmp_path):
    catalog = read_catalog(spark, odd_dir)
    imported = import_catalog(spark, export_catalog(catalog, str(tmp_path)))
    for table in TABLES.values():
        assert_rows(imported[table], rows(catalog[table].replace("", None)))


def test_read_csv_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "closure.csv").write_text("a,b,c\n1,2,deep\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), CATEGORY_CLOSURE).collect()


def test_export_files_are_loaded_or_quarantined(spark, tmp_path):
    # The invalid bytes and lines are synthetic test data.
    export_dir = tmp_path / "in" / "spring sale"
    export_dir.mkdir(parents=True)
    (export_dir / "products.csv").write_bytes(
        b'header\r\n1,a,"x\xff,",,,\r\n2,a,,,,\r\nx,b,,,,\r\n'
    )
    (export_dir / "reviews.csv").write_bytes(b"header\n1,a,2020-1-2,c,5,,\n2,b,,,,,\n")
    (export_dir / "notes.txt").write_bytes(b"not\na table\n")
    target = str(tmp_path / "out")
    csv_loads.load_with_quarantine(
        read_export_files(spark, str(tmp_path / "in")), target
    )

    warehouse = Warehouse(spark, target)
    assert_rows(
        warehouse.table("products"), [("spring sale", 1, "a", "x�,", None, None, None)]
    )
    assert_rows(warehouse.table("rating_count"), [("spring sale", "a", 1, 5.0)])
    assert_rows(
        warehouse.dataset("quarantined_lines").select("line", "outcome"),
        [("2,a,,,,", "repeated_key"), ("x,b,,,,", "bad_value"), ("2,b,,,,,", "orphan")],
    )


def test_interrupted_load_resumes_without_rewriting_files(spark, odd_dir, tmp_path):
    source = read_catalog(spark, odd_dir)
    target = Warehouse(spark, str(tmp_path))
    failing_df = source.reviews.withColumn(
        "votes", expr("IF(rating = 3, raise_error('outage'), 0)")
    )
    with pytest.raises(Exception, match="outage"):
        catalog_loads.resume_load(replace(source, reviews=failing_df), target)
    assert target.table("reviews").isEmpty()

    mtimes_after_failure = get_file_mtimes(tmp_path)
    assert catalog_loads.resume_load(source, target) == ["reviews", "similar_products"]
    mtimes_after_resume = get_file_mtimes(tmp_path)
    assert mtimes_after_failure.items() <= mtimes_after_resume.items()
    assert catalog_loads.resume_load(source, target) == []
    assert get_file_mtimes(tmp_path) == mtimes_after_resume

    expected = []
    for table, run in zip(TABLES.values(), [1, 1, 1, 1, 2, 2]):
        loaded_count = catalog_loads.drop_orphan_rows(source, table).count()
        expected.append(
            (table.name, loaded_count, source[table].count() - loaded_count, run)
        )
    assert_rows(catalog_loads.build_load_report(source, target), expected)
    violations = find_constraint_violations(target.catalog())
    source_duplicates_sql = """
        SELECT 'product_categories', asin, category_id, 'repeated_key'
        FROM product_categories JOIN products USING (asin) JOIN categories USING (category_id)
        GROUP BY ALL HAVING count(*) > 1"""
    assert_rows(
        violations.filter("problem != 'bad_value'"),
        fetch_sql_rows(odd_dir, source_duplicates_sql),
    )


@pytest.mark.parametrize(
    "name", ["load_similar_products", "publish_catalog_views", "refresh_rating_count"]
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, name):
    job = getattr(queries, name)
    job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, odd_dir, str(tmp_path)), definition(f"plans/{name}"), odd_dir
    )


def test_views_reflect_table_updates(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="named_catalog")
    warehouse.register()
    total_reviews_sql = "SELECT sum(total_reviews) FROM named_catalog.rating_count"
    assert rows(spark.sql(total_reviews_sql)) == [(None,)]
    warehouse.replace({TABLES["reviews"]: read_catalog(spark, odd_dir).reviews})
    assert rows(spark.sql(total_reviews_sql)) == [(500,)]
    with pytest.raises(ValueError, match="another folder"):
        Warehouse(
            spark, str(tmp_path / "elsewhere"), database="named_catalog"
        ).register()


def test_upserts_handle_out_of_order_and_duplicate_batches(spark, odd_dir, tmp_path):
    reviews, feed = read_tables(spark, odd_dir, "reviews", "review_feed")
    first, second, third = split_by_arrival_time(feed, 3)
    review_updates.upsert_reviews(reviews, [third, first], str(tmp_path))
    merged = review_updates.upsert_reviews(reviews, [second, third], str(tmp_path))
    assert_matches_sql(merged, definition("plans/upsert_reviews"), odd_dir)


def test_year_rebuild_leaves_other_partitions_unchanged(spark, odd_dir, tmp_path):
    reviews, products = read_tables(spark, odd_dir, "reviews", "products")
    review_archive.archive_reviews(reviews, products, str(tmp_path))
    before = get_file_mtimes(tmp_path)
    corrected = reviews.withColumn("rating", lit(9))
    review_archive.archive_reviews(corrected, products, str(tmp_path), 2024)
    after = get_file_mtimes(tmp_path)
    assert before.items() <= after.items()
    written_partitions = {
        path.parent.name for path in after.keys() - before if path.suffix == ".parquet"
    }
    assert written_partitions == {"review_year=2024"}
    archive = review_archive.read_archive(spark, str(tmp_path))
    assert archive.filter("(review_year <=> 2024) != (rating <=> 9)").isEmpty()


def test_year_rebuild_drops_stale_group_partitions(spark, tmp_path):
    asin_dates = [("moved", day) for day in (date(2024, 1, 1), date(2023, 1, 1), None)]
    asin_dates.append(("gone", date(2024, 1, 1)))
    reviews = create_df(
        spark,
        "reviews",
        [(n, *pair, None, 5, 0, 0) for n, pair in enumerate(asin_dates)],
    )

    def archive_and_read(group_by_asin, year):
        products = [
            (1, asin, None, group, None, None) for asin, group in group_by_asin.items()
        ]
        products = create_df(spark, "products", products)
        review_archive.archive_reviews(reviews, products, str(tmp_path), year)
        archive = review_archive.read_archive(spark, str(tmp_path))
        return archive.select("review_id", "product_group")

    archive_and_read({"moved": "Toy", "gone": "Music"}, None)
    assert_rows(
        archive_and_read({"moved": "Book"}, 2024), [(0, "Book"), (1, "Toy"), (2, "Toy")]
    )
    assert_rows(archive_and_read({}, 2024), [(1, "Toy"), (2, "Toy")])


def test_incremental_rating_summary_matches_full_recompute(
    spark, tmp_path, monkeypatch
):
    reviews = create_df(spark, "reviews", [(1, "a", None, None, 1, 0, 0)])

    def refresh_summary(*events):
        feed = [
            (n, *rest, None, None, n, 0, 0, *[datetime(2025, 1, n)] * 2)
            for n, *rest in events
        ]
        feed = create_df(spark, "review_feed", feed)
        review_updates.refresh_rating_summary(reviews, feed, str(tmp_path))
        return review_updates.get_rating_summary_table(
            spark, f"{tmp_path}/summary"
        ).read()

    # Each event is (day, review_id, asin). The day is also used as the event ID and rating.
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(review_updates, "merge_sums", None)
        refresh_summary((5, 1, "b"))
    assert_rows(refresh_summary((5, 1, "b"), (3, 2, "b")), [("b", 2, 8, 2)])
    assert_rows(refresh_summary((3, 2, "b"), (2, 1, "a")), [("b", 2, 8, 2)])


def test_misnamed_or_invalid_files_preserve_previous_load(spark, tmp_path):
    export_dir = tmp_path / "in" / "shop"
    target = str(tmp_path / "out")
    export_dir.mkdir(parents=True)
    (export_dir / "product.csv").write_text("header\n1,a,,,,\n")
    mapping = {"product.csv": ("shop", "products")}
    loaded = csv_loads.load_mapped_files(spark, str(export_dir), mapping, target)
    assert_rows(loaded, [("product.csv", "loaded", "shop", "products", 1)])

    unmapped = csv_loads.load_mapped_files(spark, str(export_dir), {}, target)
    assert_rows(unmapped, [("product.csv", "unmapped", None, None, None)])
    with pytest.raises(IntegrityError, match="product.csv"):
        read_export_files(spark, str(tmp_path / "in"))
    with pytest.raises(FileNotFoundError):
        read_export_files(spark, target)
    with pytest.raises(IntegrityError, match="would empty"):
        header_only_df = create_df(spark, "csv_lines", [(1, "shop", "products", "")])
        csv_loads.load_until_failure(header_only_df, target)
    assert Warehouse.open(spark, target).catalog().products.count() == 1


def test_archiving_discontinued_products_again_writes_nothing(spark, odd_dir, tmp_path):
    row_counts = queries.archive_discontinued_products(spark, odd_dir, str(tmp_path))
    assert not row_counts.filter("archived_rows > 0").isEmpty()
    before = get_file_mtimes(tmp_path)
    queries.archive_discontinued_products(spark, odd_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == before


def test_renumbered_categories_are_matched_in_stages(spark, sample_dir):
    titles, parents, previous_node = {}, {}, None
    path_entries = sorted(
        fetch_sql_rows(sample_dir, definition("dump/extract_category_paths"))
    )
    for *_, pos, _, node, title in path_entries:
        titles.setdefault(node, title)
        parents.setdefault(node, previous_node if pos > 1 else None)
        previous_node = node
    stored_titles = dict(
        fetch_sql_rows(sample_dir, "SELECT category_id, title FROM categories")
    )
    edges_sql = (
        "SELECT ancestor_id, descendant_id FROM category_closure WHERE depth = 1"
    )
    stored_edges = set(fetch_sql_rows(sample_dir, edges_sql))
    matches = {node: node for node in titles if node in stored_titles}
    stages = dict.fromkeys(matches, "id")

    def run_match_stage(stage):
        unmatched_stored_ids = stored_titles.keys() - matches.values()
        candidates = [
            (dump_id, stored_id)
            for dump_id in titles.keys() - matches.keys()
            for stored_id in unmatched_stored_ids
            if titles[dump_id] is not None
            and titles[dump_id] == stored_titles[stored_id]
            if stage == "title"
            or (matches.get(parents[dump_id]), stored_id) in stored_edges
        ]
        dump_counts, stored_counts = (
            Counter(pair[side] for pair in candidates) for side in (0, 1)
        )
        new_matches = {
            dump_id: stored_id
            for dump_id, stored_id in candidates
            if dump_counts[dump_id] == stored_counts[stored_id] == 1
        }
        matches.update(new_matches)
        stages.update(dict.fromkeys(new_matches, stage))
        return new_matches

    run_match_stage("title")
    while run_match_stage("parent"):
        pass
    assert set(stages.values()) == {"id", "title", "parent"}
    expected = [
        (key, titles[key], matches.get(key), stages.get(key, "none")) for key in titles
    ]
    assert_rows(queries.match_renumbered_categories(spark, sample_dir), expected)
