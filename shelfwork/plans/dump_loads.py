"""Load a product dump into a warehouse, or convert it to CSV."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shelfwork.concurrency import run_concurrently
from shelfwork.dump import categories, extraction
from shelfwork.dump.framing import RECORD_KEY
from shelfwork.dump.records import Dump, MaterializedDump, parse_dump
from shelfwork.graph.edges import edges_to_products
from shelfwork.model import PRODUCT_CATEGORIES, REVIEWS, SIMILAR_PRODUCTS, Catalog
from shelfwork.operators.repeats import count_by_key, flag_duplicates
from shelfwork.operators.totals import total
from shelfwork.quality.constraints import (
    IntegrityError,
    find_key_integrity_violations,
    require_no_violations,
)
from shelfwork.sources.csv_files import export_catalog
from shelfwork.sources.dump_files import read_dump_files
from shelfwork.storage.layout import RAW_EDGES_TABLE
from shelfwork.storage.scratch import materialize, scratch_scope
from shelfwork.storage.snapshots import Snapshot
from shelfwork.storage.warehouse import Warehouse

OnError = Literal["fail", "quarantine"]


@dataclass(frozen=True)
class DumpLoad:
    """The datasets to load from a dump. ``n_rows`` is the total number of products and reviews."""

    catalog: Catalog
    n_rows: int
    listed_edges: DataFrame
    quarantine: dict[str, DataFrame]

    def publish(self, warehouse: Warehouse) -> Snapshot:
        """Stage the rows and publish them only after validation (write-audit-publish)."""
        datasets = {RAW_EDGES_TABLE: self.listed_edges, **self.quarantine}
        return warehouse.load(self.catalog, _check_keys, self.n_rows, **datasets)


@scratch_scope()
def ingest(
    spark: SparkSession,
    path: str,
    target: str,
    on_error: OnError = "fail",
    database: str | None = None,
    allow_empty: bool = False,
) -> Warehouse:
    """Load the dump files at ``path`` into the warehouse at ``target``, overwriting its rows.

    Malformed records and duplicate asins, links or edges either fail the load before anything is
    written or are quarantined, depending on ``on_error``. Edges to products that are not in the
    dump are expected. They are stored only in the ``similar_raw`` dataset, in case a later crawl
    adds their target.

    Keys, foreign keys and types are validated on the written rows before publishing. A dump with
    no valid records does not overwrite a catalog that has products, unless ``allow_empty`` is set.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    load = prepare_load(read_dump_files(spark, path))
    if on_error == "fail":
        for rejected_rows in load.quarantine.values():
            require_no_violations(
                rejected_rows, "the dump has rows that cannot be loaded"
            )
        if not allow_empty and not load.n_rows:
            raise IntegrityError(f"there are no records at {path}")
    warehouse = Warehouse(spark, target, database, allow_empty=allow_empty)
    load.publish(warehouse)
    return warehouse


def prepare_load(lines: DataFrame) -> DumpLoad:
    """Parse dump lines into the rows that ``ingest`` loads and the rows that it quarantines.

    Reviews make up most of a dump and are computed only once, at write time; their count comes
    from the records. Links and edges are materialized because the quarantine datasets reuse them.
    """
    accepted, rejected_records = split_records(parse_dump(lines))
    dump = MaterializedDump.of(accepted)
    listed_edges = extraction.listed_edges(dump.records).select(
        SIMILAR_PRODUCTS.columns
    )
    edge_counts = count_by_key(listed_edges, SIMILAR_PRODUCTS.key)

    def build_category_tables() -> list[DataFrame]:
        paths = materialize(categories.distinct_paths(dump))
        return [
            categories.first_seen_categories(paths),
            categories.closure_pairs(paths),
        ]

    (category_rows, closure), links, edges, reviews, n_rows = run_concurrently(
        lines.sparkSession,
        build_category_tables,
        lambda: materialize(
            count_by_key(categories.category_links(dump), PRODUCT_CATEGORIES.key)
        ),
        lambda: materialize(edges_to_products(edge_counts, dump.records)),
        lambda: extraction.number_reviews_from_offsets(
            dump, materialize(extraction.review_offsets(dump.records))
        ),
        lambda: total(dump.records, "count(*) + ifnull(sum(downloaded), 0)"),
    )
    catalog = Catalog(
        extraction.product_rows(dump.records),
        category_rows,
        links,
        closure,
        reviews,
        edges,
    )
    quarantine = {
        "quarantined_records": rejected_records,
        "quarantined_links": _count_extra_duplicates(links),
        "quarantined_edges": _count_extra_duplicates(edges),
    }
    return DumpLoad(catalog, n_rows, listed_edges, quarantine)


@scratch_scope()
def convert_to_csv(spark: SparkSession, path: str, folder: str) -> str:
    """Publish the dump at ``path`` as a new CSV export under ``folder``; return its path.

    Deduplication and pruning are left to the downstream loader. Malformed records are excluded
    and listed in ``quarantined_records`` alongside the exported tables.
    """
    dump = parse_dump(read_dump_files(spark, path))
    malformed = dump.records.filter("size(faults) > 0")
    return export_catalog(
        build_catalog_from_dump(dump.well_formed()),
        folder,
        quarantined_records=malformed.selectExpr(
            *RECORD_KEY, "id", "asin", "faults AS reasons"
        ),
    )


def split_records(dump: Dump) -> tuple[Dump, DataFrame]:
    """Return the first well-formed record per asin, and all other records with ``reasons``."""
    is_valid = expr("size(faults) = 0")
    records = flag_duplicates(dump.records, ["asin"], RECORD_KEY, among=is_valid)
    is_accepted = is_valid & ~col("is_repeat")
    rejected = records.filter(~is_accepted).selectExpr(
        *RECORD_KEY,
        "id",
        "asin",
        "IF(is_repeat, array('repeated_key'), faults) AS reasons",
    )
    return dump.with_records(records.filter(is_accepted)), rejected


def build_catalog_from_dump(
    dump: Dump, scope: Sequence[str] = (), first_review_id: int = 0
) -> Catalog:
    """Build a catalog from the dump's records, keeping duplicates and edges to unknown products."""
    paths = materialize(categories.distinct_paths(dump, scope))
    return Catalog(
        products=extraction.product_rows(dump.records),
        categories=categories.first_seen_categories(paths, scope),
        product_categories=categories.category_links(dump),
        category_closure=categories.closure_pairs(paths, scope),
        reviews=extraction.numbered_reviews(dump, scope, first_review_id),
        similar_products=extraction.listed_edges(dump.records),
    )


def _check_keys(catalog: Catalog) -> None:
    require_no_violations(
        find_key_integrity_violations(catalog, numbered=[REVIEWS]),
        "the dump breaks the catalog's keys",
    )


def _count_extra_duplicates(key_counts: DataFrame) -> DataFrame:
    return key_counts.filter("copies > 1").withColumns(
        {"copies": col("copies") - 1, "reason": lit("repeated_key")}
    )
