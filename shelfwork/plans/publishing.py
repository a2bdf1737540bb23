"""Publish dashboards and query a warehouse's registered tables and views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwork.model import TABLES, Catalog
from shelfwork.plans.csv_loads import load_with_quarantine
from shelfwork.plans.dump_loads import OnError, ingest
from shelfwork.reports.by_export import build_reports_by_export
from shelfwork.reports.dashboard import Metric, build_all_reports
from shelfwork.reports.views import CATEGORY_COUNT, RATING_COUNT, SIMILAR_COUNT, VIEWS
from shelfwork.sources.csv_files import publish_csv
from shelfwork.storage.datasets import publish_datasets
from shelfwork.storage.scratch import scratch_scope
from shelfwork.storage.snapshots import CATALOG_VERSION, PRODUCT_REVIEWS, Snapshot
from shelfwork.storage.warehouse import Warehouse

_PRODUCTS_WITH_VIEWS_SQL = """
    {database}.products
    LEFT JOIN {database}.similar_count USING (asin)
    LEFT JOIN {database}.category_count USING (asin)
    LEFT JOIN {database}.rating_count USING (asin)
"""

_PRODUCT_SUMMARIES_SQL = f"""
    SELECT asin, id, title, product_group, sales_rank, review_total,
           coalesce(total_similar, 0) AS total_similar,
           coalesce(total_category, 0) AS total_category,
           coalesce(total_reviews, 0) AS total_reviews,
           avg_rating
    FROM {_PRODUCTS_WITH_VIEWS_SQL}
"""

_GROUP_SUMMARIES_SQL = f"""
    SELECT product_group,
           count(*) AS n_products,
           coalesce(sum(total_similar), 0) AS total_similar,
           coalesce(sum(total_category), 0) AS total_category,
           coalesce(sum(total_reviews), 0) AS total_reviews,
           avg(avg_rating) AS mean_product_rating
    FROM {_PRODUCTS_WITH_VIEWS_SQL}
    GROUP BY product_group
"""

# The column of each summary view that sums to the row count of its base table.
_VIEW_TOTAL_COLUMNS = {
    SIMILAR_COUNT: "total_similar",
    CATEGORY_COUNT: "total_category",
    RATING_COUNT: "total_reviews",
}


def summarize_products(warehouse: Warehouse) -> DataFrame:
    """Return every product with its metrics from the three summary views."""
    return warehouse.spark.sql(
        _PRODUCT_SUMMARIES_SQL.format(database=warehouse.database)
    )


def summarize_groups(warehouse: Warehouse) -> DataFrame:
    """Aggregate the metrics from the three summary views by product group."""
    return warehouse.spark.sql(_GROUP_SUMMARIES_SQL.format(database=warehouse.database))


def count_relation_rows(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count and catalog version of each table and summary view, queried via SQL.

    A table that has a summary view is counted through that view, so one scan yields both counts.
    """
    sources = {name: f"1 AS total FROM {database}.{name}" for name in TABLES}
    count_exprs = {
        name: f"ifnull(sum(total) FILTER (WHERE source = '{name}'), 0)"
        for name in TABLES
    }
    for view in VIEWS:
        sources[view.table.name] = (
            f"{_VIEW_TOTAL_COLUMNS[view]} AS total FROM {database}.{view.name}"
        )
        count_exprs[view.name] = f"count_if(source = '{view.table.name}')"
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS source, {sql}" for name, sql in sources.items()
    )
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in count_exprs.items())
    counts_sql = f"SELECT stack({len(count_exprs)}, {stack_args}) AS (relation_name, row_count) FROM ({union_sql})"
    version_sql = f"(SELECT version FROM {database}.{CATALOG_VERSION}) AS version"
    return spark.sql(
        f"SELECT relation_name, {version_sql}, row_count FROM ({counts_sql})"
    )


def save_dashboard(
    source: Catalog | Snapshot,
    asin: str,
    folder: str,
    metric: Metric = "helpful",
    lengths: Mapping[str, int] | None = None,
    file_format: Literal["parquet", "csv"] = "parquet",
) -> dict[str, DataFrame]:
    """Publish the eight reports as a new ``dashboard_<n>`` under ``folder`` and read them back."""
    publish = {"parquet": publish_datasets, "csv": publish_csv}[file_format]
    catalog, product_reviews = source, None
    if isinstance(source, Snapshot):
        catalog = source.catalog()
        product_reviews = source.table(PRODUCT_REVIEWS)
    reports = build_all_reports(catalog, asin, metric, lengths, product_reviews)
    return publish(catalog.products.sparkSession, folder, "dashboard", **reports)


@scratch_scope()
def dashboards_from_csv(
    csv_lines: DataFrame,
    target: str,
    exports: Sequence[str] | None = None,
    asin: str | None = None,
    lengths: Mapping[str, int] | None = None,
) -> dict[str, DataFrame]:
    """Load CSV exports into ``target``, quarantining invalid lines, and publish their reports.

    The output of ``build_reports_by_export`` is saved as CSV under ``target``. ``csv_lines`` may
    come from ``read_export_files`` or ``read_mapped_files``. All exports are loaded; ``exports``
    selects which ones to report on.
    """
    spark = csv_lines.sparkSession
    load_with_quarantine(csv_lines, target)
    tables = Warehouse(spark, target).served().tables()
    if exports is not None:
        is_selected = col("export_name").isin(*exports)
        tables = Catalog(
            **{
                name: tables[table].filter(is_selected)
                for name, table in TABLES.items()
            }
        )
    reports = build_reports_by_export(tables, asin, lengths=lengths)
    sorted_reports = {
        name: df.sort("export_name", "position") for name, df in reports.items()
    }
    return publish_csv(spark, target, "dashboard", **sorted_reports)


def dashboard_from_dump(
    spark: SparkSession,
    path: str,
    target: str,
    asin: str,
    metric: Metric = "votes",
    on_error: OnError = "quarantine",
) -> dict[str, DataFrame]:
    """Load dump files into the warehouse at ``target`` and save their dashboard there too."""
    warehouse = ingest(spark, path, target, on_error)
    return save_dashboard(warehouse.served(), asin, target, metric)
