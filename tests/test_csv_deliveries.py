"""Tests for large CSV reads and incremental warehouse loads. Malformed lines are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfwork.model import CATEGORIES, TABLES
from shelfwork.plans.csv_loads import (
    append_delivery,
    load_until_failure,
    load_with_quarantine,
)
from shelfwork.quality.constraints import IntegrityError
from shelfwork.sources import csv_records
from shelfwork.sources.csv_files import read_csv
from shelfwork.storage.warehouse import Warehouse
from tests.comparison import assert_rows, rows
from tests.odd_data import TITLES
from tests.tables import get_file_mtimes, create_df

# Export names that are invalid as raw directory names, or that Spark would read back as null.
LONG_NAME, EMPTY_NAME = "é/:%" * 100, ""


def create_delivery_df(spark, exports: dict[str, dict[str, list[str]]]):
    lines = [
        (export, table, line)
        for export, lines_by_table in exports.items()
        for table, data_lines in lines_by_table.items()
        for line in ["header", *data_lines]
    ]
    return create_df(
        spark, "csv_lines", [(line_id, *line) for line_id, line in enumerate(lines)]
    )


def products(*asins: str) -> list[str]:
    return [f"1,{asin},,,," for asin in asins]


def group_by_export(status_df, *columns: str) -> dict[str, list]:
    """Map each export to the selected column values for its tables, in load order."""
    values_by_key = {
        row[:2]: row[2:]
        for row in rows(status_df, "export_name", "table_name", *columns)
    }
    return {
        export: [values_by_key[export, table] for table in TABLES]
        for export, _ in values_by_key
    }


def test_reload_preserves_unrelated_and_rolled_back_exports(spark, tmp_path):
    valid_reviews = ["1,a,,,5,,"]
    invalid_reviews = ["2,a,,,five,,"]
    warehouse_dir = str(tmp_path)
    first_batch = {
        "failing": {"products": products("a"), "reviews": valid_reviews},
        "failing later": {"products": products("a", "b")},
        "half loaded": {"products": products("a"), "reviews": invalid_reviews},
        LONG_NAME: {"products": products("a"), "reviews": valid_reviews},
        EMPTY_NAME: {"products": products("a"), "reviews": valid_reviews},
    }
    load_until_failure(create_delivery_df(spark, first_batch), warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    files_before = warehouse.catalog(EMPTY_NAME).reviews.inputFiles()

    second_batch = {
        name: {"products": products("a", "c"), "reviews": invalid_reviews}
        for name in list(first_batch)[:3]
    }
    second_batch[LONG_NAME] = {"products": products("c")}
    status_df = load_until_failure(
        create_delivery_df(spark, second_batch), warehouse_dir
    )
    failure_statuses = [("failed", 0), ("skipped", 0)]
    assert group_by_export(status_df, "status", "rows_loaded") == {
        "failing": [("rolled_back", 0)] * 4 + failure_statuses,
        "failing later": [("rolled_back", 0)] * 4 + failure_statuses,
        "half loaded": [("loaded", 2)] + [("loaded", 0)] * 3 + failure_statuses,
        LONG_NAME: [("loaded", 1)] + [("loaded", 0)] * 5,
    }
    expected_asins = dict(zip(first_batch, ["a", "ab", "ac", "c", "a"]))
    assert_rows(
        spark.table(f"{warehouse.database}.products").select("export_name", "asin"),
        [(export, asin) for export, asins in expected_asins.items() for asin in asins],
    )
    reviews_df = warehouse.table("reviews").select("export_name", "review_id")
    assert_rows(reviews_df, [("failing", 1), (EMPTY_NAME, 1)])
    assert warehouse.catalog(EMPTY_NAME).reviews.inputFiles() == files_before


def test_load_preserves_rows_and_quarantine_of_other_exports(spark, tmp_path):
    first_batch = {
        name: {"products": [*products("a"), "bad"]} for name in ("shop", "other")
    }
    for batch in (first_batch, {"other": {"products": products("b")}}):
        load_with_quarantine(create_delivery_df(spark, batch), str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    products_df = warehouse.table("products").select("export_name", "asin")
    assert_rows(products_df, [("shop", "a"), ("other", "b")])
    assert rows(warehouse.dataset("quarantined_lines"), "export_name", "line") == [
        ("shop", "bad")
    ]


def test_append_validates_against_existing_rows_without_modifying_them(spark, tmp_path):
    base_tables = {"products": products("a"), "reviews": ["1,a,,,5,,"]}
    first_batch = dict.fromkeys(["grows", "repeats", "rests"], base_tables)
    append_delivery(create_delivery_df(spark, first_batch), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    second_batch = {
        "grows": {"reviews": ["2,a,,,1,,"], "similar_products": ["a,a", "a,b", "a,b"]},
        "repeats": {"products": products("b"), "reviews": ["01,a,,,5,,", "2,b,,,5,,"]},
        "stranger": {"reviews": ["1,a,,,5,,"]},
    }
    status_df = append_delivery(create_delivery_df(spark, second_batch), str(tmp_path))
    loaded_empty = ("loaded", 0, 0)
    skipped = ("skipped", 0, 0)
    assert group_by_export(status_df, "status", "rows_added", "rows_stored") == {
        "grows": [
            ("loaded", 0, 1),
            *[loaded_empty] * 3,
            ("loaded", 1, 2),
            ("loaded", 1, 1),
        ],
        "repeats": [("loaded", 1, 2), *[loaded_empty] * 3, ("failed", 0, 1), skipped],
        "stranger": [*[loaded_empty] * 4, ("failed", 0, 0), skipped],
    }
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    ratings_df = spark.table(f"{Warehouse(spark, str(tmp_path)).database}.rating_count")
    assert_rows(
        ratings_df,
        [("grows", "a", 2, 3.0), ("repeats", "a", 1, 5.0), ("rests", "a", 1, 5.0)],
    )


@pytest.fixture
def small_splits(configure, monkeypatch):
    monkeypatch.setattr(csv_records, "BLOCK_BITS", 3)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": 0,
        }
    )


def write_categories(path: Path, titles: list[str | None]) -> list[tuple]:
    categories = [(title or None, f"{path.stem}{i}") for i, title in enumerate(titles)]
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
            categories
        )
    return categories[1:]


@pytest.mark.parametrize("has_breaks", [True, False])
def test_large_file_is_read_into_multiple_partitions(
    spark, tmp_path, small_splits, has_breaks
):
    # The first title is the header. The longest spans several input splits and mimics CSV records.
    titles = [
        "two\nlines",
        *TITLES,
        *["plain"] * 300,
        'a,1\n\n"b",2\n' * 600,
        "\n",
        *TITLES,
    ]
    titles = [title for title in titles if has_breaks or "\n" not in (title or "")]
    expected = write_categories(tmp_path / "large.csv", titles)
    expected += write_categories(tmp_path / "small.csv", ["header", "x\ny"])
    categories_df = read_csv(spark, str(tmp_path), CATEGORIES)
    assert_rows(categories_df, expected)
    assert len(set(rows(categories_df.select(spark_partition_id())))) > 3


@pytest.mark.parametrize(
    ("last_line", "error", "message"),
    [
        ('"open,1', IntegrityError, "within quotes"),
        ("a,1,surplus", Exception, "MALFORMED_RECORD"),
    ],
)
def test_malformed_record_in_large_file_raises(
    spark, tmp_path, small_splits, last_line, error, message
):
    (tmp_path / "large.csv").write_text('"a\nb",1\n' * 300 + last_line)
    with pytest.raises(error, match=message):
        read_csv(spark, str(tmp_path), CATEGORIES).select("title").collect()
