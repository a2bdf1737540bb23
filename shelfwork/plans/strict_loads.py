"""Load each dump file as a separate catalog, rejecting the whole file if validation fails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwork.dump.categories import category_links
from shelfwork.dump.extraction import listed_edges
from shelfwork.dump.records import Dump, parse_dump
from shelfwork.graph.edges import edges_to_products
from shelfwork.model import (
    PRODUCT_CATEGORIES,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
    TABLES,
    Table,
)
from shelfwork.operators.joins import union_all
from shelfwork.operators.repeats import count_by_key
from shelfwork.plans.dump_loads import build_catalog_from_dump
from shelfwork.storage.scratch import materialize, tidies_scratch
from shelfwork.storage.warehouse import Warehouse

_FILE_KEY = ("file_name",)

_REPORTED_COUNTS = {
    "n_products": PRODUCTS,
    "n_links": PRODUCT_CATEGORIES,
    "n_edges": SIMILAR_PRODUCTS,
    "n_reviews": REVIEWS,
}


@tidies_scratch
def load_faultless_files(lines: DataFrame, target: str) -> DataFrame:
    """Load the files with no malformed records or duplicate keys, and report on every file.

    All files are validated and loaded together, scoped by ``file_name`` in the warehouse at
    ``target``. Data previously loaded from other files, or from a file that is now rejected, is
    preserved. The report lists each file's status, record counts and written row counts.
    """
    dump = parse_dump(lines)
    file_statuses = materialize(_validate_files(lines, dump))
    valid_files = file_statuses.filter("status = 'loaded'")
    accepted_records = dump.records.join(valid_files, "file_name", "left_semi")
    catalog = build_catalog_from_dump(dump.with_records(accepted_records), _FILE_KEY)
    edges = edges_to_products(catalog.similar_products, catalog.products, _FILE_KEY)
    warehouse = Warehouse(lines.sparkSession, target, scope=_FILE_KEY)
    tables = {table: catalog[table] for table in TABLES.values()} | {
        SIMILAR_PRODUCTS: edges
    }
    loaded = warehouse.update(warehouse.served(), tables, outdated=valid_files)

    written_counts = (
        loaded.added()
        .row_counts()
        .groupBy("file_name")
        .agg(
            *(
                expr(
                    f"sum(row_count) FILTER (WHERE table_name = '{table.name}') AS {column}"
                )
                for column, table in _REPORTED_COUNTS.items()
            )
        )
    )
    return file_statuses.join(written_counts, "file_name", "left").fillna(0)


def _validate_files(lines: DataFrame, dump: Dump) -> DataFrame:
    well_formed = dump.well_formed()

    def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
        return count_by_key(df, [*_FILE_KEY, *table.key]).filter("copies > 1")

    duplicate_edges = find_duplicate_keys(
        listed_edges(well_formed.records), SIMILAR_PRODUCTS
    )
    duplicates = (
        find_duplicate_keys(well_formed.records, PRODUCTS),
        find_duplicate_keys(category_links(well_formed), PRODUCT_CATEGORIES),
        edges_to_products(duplicate_edges, well_formed.records, _FILE_KEY),
    )
    findings = union_all(
        [
            lines.selectExpr("file_name", "'line' AS finding").distinct(),
            dump.records.selectExpr(
                "file_name", "IF(size(faults) = 0, 'sound', 'malformed') AS finding"
            ),
            *(
                keys.selectExpr("file_name", "'repeated_key' AS finding")
                for keys in duplicates
            ),
        ]
    )
    return findings.groupBy("file_name").agg(
        expr(
            "CASE WHEN bool_or(finding = 'malformed') THEN 'malformed'"
            " WHEN bool_or(finding = 'repeated_key') THEN 'repeated_key'"
            " ELSE 'loaded' END AS status"
        ),
        expr("count_if(finding IN ('sound', 'malformed')) AS records"),
        expr("count_if(finding = 'malformed') AS malformed"),
    )
