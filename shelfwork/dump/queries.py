"""Queries over the ``dump_lines`` table in a data directory.

Queries that extract or build rows use only well-formed records and do not deduplicate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.dump import categories, extraction
from shelfwork.dump.framing import RECORD_KEY
from shelfwork.dump.lines import count_lines_by_kind
from shelfwork.dump.records import (
    Dump,
    dump_records,
    parse_dump,
    record_faults,
    well_formed,
)
from shelfwork.model import REVIEWS
from shelfwork.sources.tables import read_table
from shelfwork.storage.datasets import publish_datasets
from shelfwork.storage.scratch import create_scratch_folder


def parse_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each record as one nested, typed row and return the written dataset."""
    records = extraction.nested_records(_load_dump(spark, data_dir))
    output_dir = output_dir or create_scratch_folder(spark, "records")
    return publish_datasets(spark, output_dir, "parsed", records=records)["records"]


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One product row per record. A discontinued product keeps only its id and asin."""
    return extraction.product_rows(_records(spark, data_dir))


def discontinued_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of discontinued products, which remain valid edge targets."""
    return (
        _records(spark, data_dir)
        .filter("discontinued")
        .select(*RECORD_KEY, "asin", "id")
    )


def extract_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw edges from each product to the ASINs it lists as similar."""
    return extraction.listed_edges(_records(spark, data_dir)).select(
        "asin", "similar_asin"
    )


def extract_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's declared review statistics and the mean rating of its reviews."""
    return extraction.review_summaries(_load_dump(spark, data_dir, paths=False))


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all reviews, numbered from 0 in dump order."""
    reviews = extraction.numbered_reviews(_load_dump(spark, data_dir, paths=False))
    return reviews.select(REVIEWS.columns)


def review_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review lineage, mapping each review id to its source line in the dump."""
    reviews = extraction.numbered_reviews(_load_dump(spark, data_dir, paths=False))
    return reviews.select("review_id", "asin", "pos", *RECORD_KEY, "line_no")


def extract_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every category path into its nodes, from root to leaf."""
    return categories.explode_path_nodes(_load_dump(spark, data_dir, reviews=False))


def extract_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each product to the leaf category of each of its paths."""
    links = categories.category_links(_load_dump(spark, data_dir, reviews=False))
    return links.select("asin", "category_id")


def build_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category table, keeping the first title seen for each id."""
    return categories.first_seen_categories(_load_category_paths(spark, data_dir))


def build_category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category closure table of ancestor-descendant pairs and their depths."""
    return categories.closure_pairs(_load_category_paths(spark, data_dir))


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories with multiple names or parents, which first-seen deduplication would hide."""
    return categories.conflicting_categories(_load_category_paths(spark, data_dir))


def find_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors for each malformed record."""
    return record_faults(dump_records(read_table(spark, data_dir, "dump_lines")))


def count_line_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count record lines by file and kind. Many ignored lines indicate a format change."""
    return count_lines_by_kind(read_table(spark, data_dir, "dump_lines"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_formed(dump_records(read_table(spark, data_dir, "dump_lines")))


def _load_dump(
    spark: SparkSession, data_dir: str, paths: bool = True, reviews: bool = True
) -> Dump:
    return parse_dump(
        read_table(spark, data_dir, "dump_lines"), paths, reviews
    ).well_formed()


def _load_category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.distinct_paths(_load_dump(spark, data_dir, reviews=False))
