"""Data quality queries over the CSV exports and stored catalog in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.quality import audits, constraints, csv_checks
from shelfwork.sources.csv_files import parse_data_lines
from shelfwork.sources.tables import STORED_NAMES, read_catalog, read_table, read_tables


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate keys that would cause a CSV load to fail."""
    return csv_checks.find_key_violations(
        parse_data_lines(read_table(spark, data_dir, "csv_lines"))
    )


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV lines and fields that violate their declared structure, type or length."""
    return csv_checks.find_domain_violations(
        parse_data_lines(read_table(spark, data_dir, "csv_lines"))
    )


def find_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that are duplicated within a CSV file."""
    return csv_checks.find_duplicate_lines(
        parse_data_lines(read_table(spark, data_dir, "csv_lines"))
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the stored catalog that reference a missing product or category."""
    stored_names = {table.name: name for table, name in STORED_NAMES.items()}
    orphans = constraints.find_orphan_foreign_keys(read_catalog(spark, data_dir))
    return orphans.replace(stored_names, subset=["table_name"])


def audit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the stored products, comparing declared and actual review counts."""
    return audits.summarize_load_totals(
        *read_tables(spark, data_dir, "products", "reviews")
    )


def reconcile_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose declared review count differs from the actual count."""
    return audits.find_review_total_mismatches(
        *read_tables(spark, data_dir, "products", "reviews")
    )


def dedup_reviews_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews with identical content, keeping the first occurrence."""
    return audits.deduplicate_reviews(read_table(spark, data_dir, "reviews"))
