"""Load and merge jobs for the tables in a data directory.

Each job writes to ``target`` and returns rows read back from its output. If ``target`` is omitted,
it writes to a scratch folder that exists for the lifetime of the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwork.dump.categories import distinct_paths
from shelfwork.dump.records import parse_dump
from shelfwork.model import EXAMPLE_PRODUCT, PRODUCT_ATTRIBUTES, PRODUCTS
from shelfwork.plans import (
    catalog_loads,
    category_matching,
    category_migration,
    csv_loads,
    product_documents,
    publishing,
    recrawls,
    retirement,
    review_archive,
    review_updates,
    strict_loads,
)
from shelfwork.quality.audits import profile_columns
from shelfwork.reports.dashboard import build_overview, build_overview_by_export
from shelfwork.sources.csv_files import export_catalog, import_catalog
from shelfwork.sources.feeds import split_by_arrival_time
from shelfwork.sources.tables import STORED_NAMES, read_catalog, read_table, read_tables
from shelfwork.storage.datasets import publish_datasets
from shelfwork.storage.scratch import materialize, create_scratch_folder
from shelfwork.storage.warehouse import Warehouse


def ingest_files_strict(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load only the error-free dump files, and report why the others were rejected."""
    lines = read_table(spark, data_dir, "dump_lines")
    return strict_loads.load_faultless_files(
        lines, target or create_scratch_folder(spark, "files")
    )


def load_csv_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each CSV export table by table, stopping at its first table that fails validation."""
    lines = read_table(spark, data_dir, "csv_lines")
    return csv_loads.load_until_failure(
        lines, target or create_scratch_folder(spark, "exports")
    )


def load_csv_with_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load every valid row of the CSV exports and quarantine the rest with a reason."""
    lines = read_table(spark, data_dir, "csv_lines")
    return csv_loads.load_with_quarantine(
        lines, target or create_scratch_folder(spark, "exports")
    )


def import_products_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CSV exports' product files as typed rows, quarantining lines that fail to parse."""
    lines = read_table(spark, data_dir, "csv_lines")
    return csv_loads.import_table(
        lines, PRODUCTS, target or create_scratch_folder(spark, "products")
    )


def export_tables_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the stored tables as CSV, read them back, and profile every column."""
    target = target or create_scratch_folder(spark, "csv")
    reimported = import_catalog(
        spark, export_catalog(read_catalog(spark, data_dir), target)
    )
    return profile_columns(
        {name: reimported[table] for table, name in STORED_NAMES.items()}
    )


def load_similar_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the staged similar-product edges whose source and target products both exist."""
    warehouse = Warehouse(spark, target or create_scratch_folder(spark, "edges"))
    tables = read_tables(spark, data_dir, "similar_raw", "products")
    return catalog_loads.load_edges(*tables, warehouse)


def publish_catalog_views(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the stored catalog as tables and views, and aggregate by product group in SQL."""
    warehouse = Warehouse(spark, target or create_scratch_folder(spark, "catalog"))
    warehouse.load(catalog_loads.with_valid_edges(read_catalog(spark, data_dir)))
    return publishing.summarize_groups(warehouse)


def dashboard(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    asin: str = EXAMPLE_PRODUCT,
) -> DataFrame:
    """Save all eight reports for one product and return their rows in a single DataFrame."""
    target = target or create_scratch_folder(spark, "dashboard")
    return build_overview(
        publishing.save_dashboard(read_catalog(spark, data_dir), asin, target)
    )


def diff_dump_against_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that are new, changed or absent in the newer dump."""
    return recrawls.diff_products(
        *read_tables(spark, data_dir, "dump_lines", "products")
    )


def merge_dump_into_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the newer dump into a copy of the catalog, and report each product's merge action."""
    warehouse = Warehouse(spark, target or create_scratch_folder(spark, "catalog"))
    if not warehouse.served().version:
        recrawls.copy_catalog(read_catalog(spark, data_dir), warehouse)
    actions = recrawls.merge_dump(read_table(spark, data_dir, "dump_lines"), warehouse)
    total_columns = ("total_similar", "total_category", "total_reviews")
    merged = publishing.summarize_products(warehouse).join(actions, "asin")
    return merged.select("asin", "id", *PRODUCT_ATTRIBUTES, "action", *total_columns)


def upsert_reviews(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the review feed into a copy of the reviews, batched by arrival time."""
    reviews, feed = read_tables(spark, data_dir, "reviews", "review_feed")
    target = target or create_scratch_folder(spark, "reviews")
    return review_updates.upsert_reviews(
        reviews, split_by_arrival_time(feed, batches), target
    )


def refresh_rating_count(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the review feed to a stored rating summary, and return the affected products."""
    tables = read_tables(spark, data_dir, "reviews", "review_feed")
    target = target or create_scratch_folder(spark, "ratings")
    return review_updates.refresh_rating_summary(*tables, target)


def store_reviews_by_group_year(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rebuild_year: int = 2024,
) -> DataFrame:
    """Archive reviews by product group and year, rebuild one year, and summarize each partition."""
    tables = read_tables(spark, data_dir, "reviews", "products")
    target = target or create_scratch_folder(spark, "archive")
    review_archive.archive_reviews(*tables, target)
    review_archive.archive_reviews(*tables, target, rebuild_year)
    return review_archive.summarize_archive_partitions(spark, target)


def csv_to_dashboard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CSV exports, and save the eight reports for each export as CSV."""
    lines = read_table(spark, data_dir, "csv_lines")
    target = target or create_scratch_folder(spark, "exports")
    return build_overview_by_export(publishing.dashboards_from_csv(lines, target))


def export_product_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export one JSON document per product, with its categories, similar products and ratings."""
    target = target or create_scratch_folder(spark, "documents")
    return product_documents.export_documents(read_catalog(spark, data_dir), target)


def archive_discontinued_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Move discontinued products and their rows out of a copy of the catalog, and count both."""
    catalog = retirement.ArchivingCatalog(
        spark, target or create_scratch_folder(spark, "catalog")
    )
    catalog.seed(
        {
            name: read_table(spark, data_dir, name)
            for name in retirement.ASIN_COLUMNS_BY_TABLE
        }
    )
    catalog.archive_discontinued(read_table(spark, data_dir, "product_feed"))
    return catalog.census()


def match_renumbered_categories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save a mapping of the newer dump's categories to stored ones to avoid duplicates on merge."""
    lines, *category_tables = read_tables(
        spark, data_dir, "dump_lines", "categories", "category_closure"
    )
    paths = distinct_paths(parse_dump(lines, reviews=False).well_formed())
    mapping = category_matching.match_categories(paths, *category_tables)
    target = target or create_scratch_folder(spark, "categories")
    return publish_datasets(spark, target, "matched", mapping=mapping)["mapping"]


def migrate_category_tree(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Migrate a copy of the category tree to match the newer dump; return the new closure table."""
    lines = read_table(spark, data_dir, "dump_lines")
    paths = materialize(distinct_paths(parse_dump(lines, reviews=False).well_formed()))
    warehouse = Warehouse(spark, target or create_scratch_folder(spark, "categories"))
    snapshot = category_migration.migrate_categories(
        paths, read_catalog(spark, data_dir), warehouse
    )
    return category_migration.read_migrated_tree(snapshot)
