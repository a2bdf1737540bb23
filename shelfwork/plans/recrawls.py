"""Compare a newer dump with the stored catalog, and merge it into the catalog."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from shelfwork.dump.extraction import deduplicate_records
from shelfwork.dump.records import MaterializedDump, dump_records, parse_dump
from shelfwork.graph.edges import edges_to_products
from shelfwork.model import (
    CATEGORIES,
    CATEGORY_CLOSURE,
    PRODUCT_ATTRIBUTES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
    Catalog,
    Table,
)
from shelfwork.operators.joins import lookup_by_keys, filter_to_known_products
from shelfwork.plans.catalog_loads import with_valid_edges
from shelfwork.plans.dump_loads import build_catalog_from_dump, split_records
from shelfwork.storage.layout import RAW_EDGES_TABLE
from shelfwork.storage.scratch import materialize, tidies_scratch
from shelfwork.storage.snapshots import Snapshot
from shelfwork.storage.warehouse import Warehouse


def diff_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the products that are new, absent or changed in the dump relative to ``products``."""
    attributes = struct(*PRODUCT_ATTRIBUTES)
    incoming = deduplicate_records(dump_records(lines)).select(
        "asin", attributes.alias("new")
    )
    changed_fields_sql = ", ".join(
        f"IF(old.{a} <=> new.{a}, NULL, '{a}')" for a in PRODUCT_ATTRIBUTES
    )
    change_sql = "CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'absent' ELSE 'changed' END"
    return (
        products.select("asin", attributes.alias("old"))
        .join(incoming, "asin", "full")
        .filter("NOT old <=> new")
        .withColumn("change", expr(change_sql))
        .selectExpr(
            "asin",
            "change",
            f"IF(change = 'changed', concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields",
            "old.sales_rank AS old_rank",
            "new.sales_rank AS new_rank",
        )
    )


def read_staged_catalog(warehouse: Warehouse) -> Catalog:
    """Read the warehouse's catalog, using the raw edges if the load stored them."""
    snapshot = warehouse.served()
    return replace(snapshot.catalog(), similar_products=_read_listed_edges(snapshot))


def copy_catalog(source: Catalog, warehouse: Warehouse) -> Snapshot:
    """Load a catalog with its raw edges so dumps can be merged into it. Orphan rows are kept."""
    links = source.product_categories.distinct()
    raw_edges = source.similar_products
    catalog = replace(with_valid_edges(source), product_categories=links)
    return warehouse.load(catalog, **{RAW_EDGES_TABLE: raw_edges})


@tidies_scratch
def merge_dump(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a dump into the warehouse's catalog in a single load; return each asin's ``action``.

    An incoming product replaces the existing one, including its links, edges and reviews. Only the
    buckets containing incoming products are rewritten. Categories and closure pairs are
    insert-only. Inserted reviews get new ids; ids are never reused. Dangling edges remain in the
    raw edges dataset and are loaded once a later crawl adds their target product.
    """
    snapshot = warehouse.served()
    if snapshot.manifest.scope:
        raise ValueError(
            f"{warehouse.folder} holds CSV exports; dumps merge only into one catalog"
        )
    accepted, rejected = split_records(parse_dump(lines))
    dump = MaterializedDump.of(accepted)
    existing = snapshot.catalog()
    incoming = build_catalog_from_dump(
        dump, first_review_id=snapshot.manifest.last_review_id + 1
    )
    incoming_asins = incoming.products.select("asin")
    raw_edges = incoming.similar_products.select(SIMILAR_PRODUCTS.columns)

    referenced_asins = incoming_asins.union(raw_edges.select("similar_asin"))
    known_asins = materialize(
        lookup_by_keys(existing.products.select("asin"), "asin", referenced_asins)
    )
    new_asins = materialize(incoming_asins.join(known_asins, "asin", "left_anti"))
    edges_to_new_asins = lookup_by_keys(
        _read_listed_edges(snapshot), "similar_asin", new_asins
    )
    pending_edges = materialize(
        edges_to_new_asins.join(incoming_asins, "asin", "left_anti")
    )
    source_products = lookup_by_keys(
        existing.products, "asin", pending_edges.select("asin")
    )
    edges = edges_to_products(raw_edges, known_asins.union(new_asins))

    def find_new_rows(table: Table) -> DataFrame:
        return incoming[table].join(existing[table], list(table.key), "left_anti")

    tables = {
        PRODUCTS: incoming.products,
        CATEGORIES: find_new_rows(CATEGORIES),
        PRODUCT_CATEGORIES: incoming.product_categories.distinct(),
        CATEGORY_CLOSURE: find_new_rows(CATEGORY_CLOSURE),
        REVIEWS: incoming.reviews,
        SIMILAR_PRODUCTS: edges.unionByName(
            filter_to_known_products(pending_edges, source_products)
        ).distinct(),
    }
    retained_edges = _read_listed_edges(snapshot).join(
        incoming_asins, "asin", "left_anti"
    )
    datasets = {
        RAW_EDGES_TABLE: (
            raw_edges
            if snapshot.has(RAW_EDGES_TABLE)
            else raw_edges.union(retained_edges)
        ),
        "quarantined_records": rejected,
    }
    warehouse.update(snapshot, tables, outdated=incoming_asins, **datasets)
    return (
        existing.products.select("asin")
        .join(incoming_asins.withColumn("action", lit("replaced")), "asin", "left")
        .fillna("kept", ["action"])
        .union(new_asins.withColumn("action", lit("inserted")))
    )


def _read_listed_edges(snapshot: Snapshot) -> DataFrame:
    return snapshot.dataset(
        RAW_EDGES_TABLE if snapshot.has(RAW_EDGES_TABLE) else SIMILAR_PRODUCTS.name
    )
