"""Tests for loading dump files into tables, views, reports and CSV exports."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from shelfwork.definitions import definition
from shelfwork.dump import framing
from shelfwork.dump.extraction import numbered_reviews
from shelfwork.dump.records import dump_records, parse_dump, record_faults
from shelfwork.model import REVIEWS, TABLES
from shelfwork.plans.dump_loads import convert_to_csv, ingest
from shelfwork.plans.publishing import dashboard_from_dump, summarize_products
from shelfwork.plans.recrawls import merge_dump, read_staged_catalog
from shelfwork.plans.strict_loads import load_faultless_files
from shelfwork.quality.audits import summarize_load_totals
from shelfwork.quality.constraints import IntegrityError, find_constraint_violations
from shelfwork.reports import dashboard
from shelfwork.sources.csv_files import read_exported_lines
from shelfwork.sources.dump_files import read_dump_files, write_dump_files
from shelfwork.sources.tables import read_table
from shelfwork.storage.warehouse import Warehouse
from tests.comparison import assert_matches_sql, assert_rows, rows
from tests.golden import GOLDEN_DUMP, P0, P1, P2, P3, P4, P5, write_dump
from tests.tables import create_df


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("golden")
    return ingest(
        spark, write_dump(base_dir / "dump.txt.gz"), str(base_dir / "it's a catalog")
    )


def test_ingest_populates_tables(golden):
    catalog = golden.catalog()
    assert_rows(
        catalog.products,
        [
            (0, P0, None, None, None, None),
            (1, P1, 'Café: "Night", Day', "Book", 500, 8),
            (2, P2, "Id: A Field Guide", "Book", 20, 1),
            (3, P3, "Strings", "Music", -1, 1),
            (4, P4, "Maze Kit", "Video Games", 500, 0),
            (5, P5, None, "Book", 20, 0),
        ],
    )
    titles = ["Books", "Subjects", "Cooking", "Travel", None, "Doe, Sam [guitar]"]
    assert_rows(catalog.categories, list(zip(titles, "123456")))
    assert_rows(catalog.product_categories, list(zip([P1, P1, P2, P3, P5], "34362")))
    pairs_by_depth = {0: "11 22 33 44 55 66", 1: "12 23 24 56", 2: "13 14"}
    expected_closure = [
        (*pair, depth)
        for depth, pairs in pairs_by_depth.items()
        for pair in pairs.split()
    ]
    assert_rows(catalog.category_closure, expected_closure)
    assert_rows(
        catalog.similar_products, [(P1, P0), (P1, P2), (P1, P3), (P1, P4), (P2, P1)]
    )
    assert_rows(
        catalog.reviews.select("review_id", "asin"),
        list(enumerate([P1] * 6 + [P2, P3])),
    )
    assert_rows(
        catalog.reviews.filter("review_id = 0"),
        [(0, P1, date(2001, 7, 4), "C1", 5, 10, 1)],
    )
    assert_rows(
        summarize_load_totals(catalog.products, catalog.reviews),
        [(6, 1, 10, 8, 0, 1, 0)],
    )


def test_ingest_creates_aggregate_views(golden):
    assert_rows(golden.table("similar_count"), [(P1, 4), (P2, 1)])
    assert_rows(golden.table("category_count"), [(P1, 2), (P2, 1), (P3, 1), (P5, 1)])
    assert_rows(
        golden.table("rating_count"), [(P1, 6, 3.5), (P2, 1, 3.0), (P3, 1, 4.0)]
    )


def test_reports_rank_by_helpful_votes(golden):
    reports = dashboard.build_all_reports(golden.catalog(), P1)
    assert [row[0] for row in rows(reports["best_reviews"])] == [2, 0, 4, 5, 1]
    assert [row[0] for row in rows(reports["worst_reviews"])] == [3, 1, 4, 5, 2]
    assert rows(reports["most_helpful_products"].drop("title")) == [
        (P3, 2),
        (P1, 10 / 6),
        (P2, 0),
    ]
    categories = rows(reports["most_helpful_categories"].drop("title"))
    assert categories == [("6", 2), ("4", 10 / 6), ("3", 10 / 7)]


def test_top_k_breaks_ties_by_smallest_key(golden):
    catalog = golden.catalog()
    assert rows(dashboard.top_sellers_by_group(catalog.products, k=1), "asin") == [
        (P2,),
        (P4,),
    ]
    top_reviewers_df = dashboard.top_reviewers_by_group(
        catalog.reviews, catalog.products, k=1
    )
    assert rows(top_reviewers_df) == [("Book", "C1", 2), ("Music", "C1", 1)]


def test_saved_reports_from_uncompressed_crlf_dump_rank_by_total_votes(spark, tmp_path):
    dump_path = write_dump(tmp_path / "dump.txt", GOLDEN_DUMP.replace("\n", "\r\n"))
    reports = dashboard_from_dump(spark, dump_path, str(tmp_path / "out"), P1)
    assert [row[0] for row in rows(reports["best_reviews"])] == [0, 2, 4, 5, 1]
    assert [row[0] for row in rows(reports["worst_reviews"])] == [3, 1, 4, 5, 0]
    assert_rows(reports["better_selling_similar"], [(P1, P2), (P1, P3)])
    expected_ratings = [
        (date(2001, 7, 4), 3.5),
        (date(2001, 12, 25), 5.0),
        (date(2002, 1, 9), 3.0),
    ]
    assert rows(reports["daily_rating"]) == expected_ratings
    top_sellers = rows(reports["top_sellers_by_group"], "asin", "rank")
    assert top_sellers == [(P2, 1), (P5, 2), (P1, 3), (P4, 1)]
    assert rows(reports["most_helpful_products"].drop("title")) == [
        (P2, 11),
        (P1, 4),
        (P3, 2),
    ]
    assert rows(reports["most_helpful_categories"].drop("title")) == [
        ("3", 5),
        ("4", 4),
        ("6", 2),
    ]
    top_reviewers = rows(reports["top_reviewers_by_group"].drop("product_group"))
    assert top_reviewers == [("C1", 2), ("C2", 2), ("C4", 2), ("C3", 1), ("C1", 1)]


def test_parse_errors_are_isolated_per_record(spark, tmp_path):
    # Each mutation deliberately corrupts a separate copy of the dump.
    mutations = [
        ("Id:   1", "Id:   x1", "bad_id"),
        (f"ASIN: {P1}", "ASIN:", "missing_asin"),
        (f"ASIN: {P1}", "ASIN: " + "x" * 51, "too_long"),
        ("salesrank: 500", "salesrank:", "bad_sales_rank"),
        ("salesrank: 500", "salesrank: abc", "bad_sales_rank"),
        ("similar: 5", "similar: x", "bad_similar_count"),
        ("similar: 5", "similar: 6", "bad_similar_count"),
        ("similar: 5", "similar: 1", None),
        ("Cooking[3]", "Cooking", "bad_category"),
        ("total: 8", "total: many", "bad_review_summary"),
        ("    2001-7-4", "2001-7-4", "bad_review_line"),
        ("2001-7-4", "2001-2-30", "bad_review_line"),
        ("downloaded: 6", "downloaded: 30", "bad_review_line"),
        ("downloaded: 6", "downloaded: 2", None),
        ("Id:   2", "  Id:2", None),
        ("Id:   2", "", "merged_records"),
    ]
    for i, (old, new, _) in enumerate(mutations):
        write_dump(tmp_path / f"{i} é+.gz", GOLDEN_DUMP.replace(old, new, 1))
    errors_df = record_faults(dump_records(read_dump_files(spark, str(tmp_path))))
    expected = [
        (f"{i} é+", 2, error) for i, (*_, error) in enumerate(mutations) if error
    ]
    assert_rows(errors_df.drop("asin"), expected)


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("salesrank: 20", "salesrank: x"),
        (f"ASIN: {P5}", f"ASIN: {P2}"),
        ("Travel[4]", "Travel[3]"),
        ("ZZZZZZZZZZ", P2),
        (GOLDEN_DUMP, "a header\nand nothing else"),
    ],
    ids=[
        "malformed",
        "repeated product",
        "repeated link",
        "repeated edge",
        "no records",
    ],
)
def test_failed_load_writes_nothing(spark, tmp_path, old, new):
    dump_path = write_dump(tmp_path / "dump.gz", GOLDEN_DUMP.replace(old, new, 1))
    with pytest.raises(IntegrityError):
        ingest(spark, dump_path, str(tmp_path / "catalog"))
    assert not (tmp_path / "catalog").exists()


def test_empty_dump_overwrites_catalog_only_with_allow_empty(spark, golden, tmp_path):
    dump_path = write_dump(tmp_path / "dump.gz", "only\na header")
    warehouse_dir = str(tmp_path / "catalog")
    Warehouse(spark, warehouse_dir).load(golden.catalog())
    with pytest.raises(IntegrityError, match="would empty"):
        ingest(spark, dump_path, warehouse_dir, "quarantine")
    assert Warehouse.open(spark, warehouse_dir).table("products").count() == 6
    assert (
        ingest(spark, dump_path, warehouse_dir, allow_empty=True)
        .table("products")
        .isEmpty()
    )


def test_reload_with_quarantine_overwrites_existing_rows(spark, golden, tmp_path):
    invalid_dump = (
        GOLDEN_DUMP.replace("ZZZZZZZZZZ", P2)
        + f"\n|x[2]\nId: 6\nASIN: {P2}\n|y[9]\nId: x"
    )
    warehouse_dir = str(tmp_path / "catalog")
    Warehouse(spark, warehouse_dir).load(golden.catalog())
    warehouse = ingest(
        spark, write_dump(tmp_path / "d.gz", invalid_dump), warehouse_dir, "quarantine"
    )
    for name in TABLES:
        assert_rows(warehouse.table(name), rows(golden.table(name)))
    assert_rows(
        warehouse.dataset("quarantined_records").select("record_no", "reasons"),
        [(7, ["repeated_key"]), (8, ["bad_id", "missing_asin"])],
    )
    assert_rows(warehouse.dataset("quarantined_links"), [(P5, "2", 1, "repeated_key")])
    assert_rows(warehouse.dataset("quarantined_edges"), [(P1, P2, 1, "repeated_key")])


def test_interrupted_load_preserves_previous_version(spark, golden):
    catalog = golden.catalog()
    failing_df = catalog.reviews.withColumn("votes", raise_error("outage"))
    with pytest.raises(Exception, match="outage"):
        golden.load(
            replace(catalog, products=catalog.products.limit(1), reviews=failing_df)
        )
    row_counts_df = Warehouse.open(spark, golden.folder).row_counts()
    assert_rows(row_counts_df, list(zip(TABLES, [6, 6, 5, 12, 8, 5])))


def test_detects_constraint_violations(spark, golden):
    catalog = golden.catalog()
    assert_rows(find_constraint_violations(catalog), [])
    invalid_rows = {
        "products": [(None, "no id", *[None] * 4), (9, "x" * 51, *[None] * 4)],
        "reviews": [(0, None, *[None] * 5), (99, "gone", *[None] * 5)],
        "category_closure": [("1", None, 0), ("1", "7", 0)],
    }
    invalid_tables = {
        name: golden.table(name).union(create_df(spark, name, invalid_rows[name]))
        for name in invalid_rows
    }
    assert_rows(
        find_constraint_violations(replace(catalog, **invalid_tables)).drop("key_2"),
        [
            ("products", "no id", "bad_value"),
            ("products", "x" * 51, "bad_value"),
            ("products", "gone", "missing_key"),
            ("reviews", "0", "repeated_key"),
            ("category_closure", "1", "null_key"),
            ("categories", "7", "missing_key"),
        ],
    )


def test_recrawl_merge_upserts_idempotently(spark, golden, tmp_path):
    recrawl_dump = (
        f"\n\nId: 9\nASIN: {P1}\ndiscontinued product\nId: 10\nASIN: NEW\nsimilar: 2 {P1} LATER\n"
        "|Renamed[1]|Fresh[7]|Subjects[2]\nreviews: t 1 d 1\n   2020-1-1 c C9 r 5 v 0"
    )
    lines_df = read_dump_files(
        spark, write_dump(tmp_path / "recrawl.txt", recrawl_dump)
    )
    warehouse = Warehouse(spark, str(tmp_path / "catalog"))
    warehouse.load(golden.catalog())
    actions_df = merge_dump(lines_df, warehouse)
    assert_rows(
        actions_df.filter("action != 'kept'"), [(P1, "replaced"), ("NEW", "inserted")]
    )
    assert_rows(
        warehouse.table("reviews").select("review_id", "asin"),
        [(6, P2), (7, P3), (8, "NEW")],
    )
    assert {("Books", "1"), ("Fresh", "7")} <= set(rows(warehouse.table("categories")))
    assert ("1", "2", 1) in rows(warehouse.table("category_closure"))
    assert ("NEW", "LATER") in rows(read_staged_catalog(warehouse).similar_products)
    assert_rows(find_constraint_violations(warehouse.catalog()), [])
    after_first_merge = rows(summarize_products(warehouse))
    merge_dump(lines_df, warehouse)
    assert_rows(summarize_products(warehouse), after_first_merge)

    warehouse.load(golden.catalog())
    assert_rows(
        read_staged_catalog(warehouse).similar_products,
        rows(golden.table("similar_products")),
    )


def test_csv_export_quotes_only_fields_with_commas_or_quotes(spark, tmp_path):
    titles = [
        f"{chr(code)}x{chr(code)}" for code in range(256) if chr(code) not in "\n\r|"
    ]
    category_path = "".join(f"|{title}[{i}]" for i, title in enumerate(titles))
    dump_path = write_dump(
        tmp_path / "d.gz",
        f"\n\nId: 1\nASIN: #1\nsimilar: 2 Z Z\n{category_path}\nId: bad",
    )
    export = convert_to_csv(spark, dump_path, str(tmp_path / "csv"))
    quoted_titles = {",x,": '",x,"', '"x"': '"""x"""'}
    assert_rows(
        read_exported_lines(spark, export).filter("table_name != 'category_closure'"),
        [
            ("categories", f"{quoted_titles.get(title, title)},{i}")
            for i, title in enumerate(titles)
        ]
        + [("products", "1,#1,,,,"), ("product_categories", f"#1,{len(titles) - 1}")]
        + [("similar_products", "#1,Z")] * 2,
    )


def test_rejects_duplicate_dump_names(spark, tmp_path):
    write_dump(tmp_path / "may" / "dump.txt")
    write_dump(tmp_path / "june" / "dump.txt.gz")
    with pytest.raises(ValueError, match="more than one dump is named dump.txt"):
        read_dump_files(spark, str(tmp_path))


def test_record_texts_groups_lines_into_records(spark, tmp_path):
    text = "Id: header\nId: header\nstray\n Id: 1 \n\n\ttitle: a\x85b Id: 2\r\nId:\n"
    records_df = framing.record_texts(
        read_dump_files(spark, write_dump(tmp_path / "a.txt.gz", text))
    )
    assert_rows(
        records_df,
        [("a.txt", 1, 2, "Id: 1\ntitle: a\x85b Id: 2"), ("a.txt", 2, 1, "Id:")],
    )


@pytest.mark.parametrize("compression", ["gzip", "bzip2", "none"])
def test_parsing_is_independent_of_part_split_and_block_boundaries(
    spark, odd_dir, tmp_path, configure, monkeypatch, compression
):
    monkeypatch.setattr(framing, "BLOCK_BITS", 2)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    write_dump_files(
        read_table(spark, odd_dir, "dump_lines"), str(tmp_path), compression
    )
    parsed_dump = parse_dump(read_dump_files(spark, str(tmp_path)))
    assert_matches_sql(
        record_faults(parsed_dump.records), definition("dump/find_malformed"), odd_dir
    )
    reviews_df = numbered_reviews(parsed_dump.well_formed()).select(REVIEWS.columns)
    assert_matches_sql(reviews_df, definition("dump/extract_reviews"), odd_dir)


def test_blank_line_is_invalid_only_within_declared_review_lines(spark):
    # Synthetic records, each with a blank line in a different position.
    summary = "  reviews: total: 2  downloaded: 2  avg rating: 5"
    review = "    2001-7-4  customer: C1  rating: 5  votes: 1  helpful: 1"
    lines = ["header", "header"]
    lines += ["Id: 1", "ASIN: BEFORE", "", summary, review, review]
    lines += ["Id: 2", "ASIN: AMONG", summary, review, "", review]
    lines += ["Id: 3", "ASIN: SPACES", summary, "    ", review, review]
    lines += ["Id: 4", "ASIN: AFTER", summary, review, review, ""]
    line_rows = [(line_id, "dump", line) for line_id, line in enumerate(lines)]
    lines_df = create_df(
        spark, "line_id bigint, file_name string, line string", line_rows
    )
    expected = [
        ("dump", 2, "bad_review_line", "AMONG"),
        ("dump", 3, "bad_review_line", "SPACES"),
    ]
    assert_rows(record_faults(dump_records(lines_df)), expected)


def test_strict_load_preserves_existing_rows_of_unrelated_and_rejected_files(
    spark, tmp_path
):
    def load_files(**files):
        lines = [
            (name, line) for name, record in files.items() for line in ["", "", *record]
        ]
        lines_df = create_df(
            spark, "dump_lines", [(i, *line) for i, line in enumerate(lines)]
        )
        return load_faultless_files(lines_df, str(tmp_path))

    old_record = ["Id: 1", "ASIN: old"]
    new_record = ["Id: 1", "ASIN: new"]
    load_files(a=old_record, b=old_record, c=old_record)
    status_df = load_files(a=new_record, b=["Id: x"]).select(
        "file_name", "status", "n_products"
    )
    assert_rows(status_df, [("a", "loaded", 1), ("b", "malformed", 0)])
    products_df = (
        Warehouse(spark, str(tmp_path)).table("products").select("file_name", "asin")
    )
    assert_rows(products_df, [("a", "new"), ("b", "old"), ("c", "old")])
