"""Load a stored, unvalidated catalog into tables with referential integrity."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfwork.graph.edges import edges_to_products, known_edges
from shelfwork.model import SIMILAR_PRODUCTS, TABLES, Catalog, Table
from shelfwork.operators.joins import union_all
from shelfwork.operators.repeats import count_by_key
from shelfwork.storage.scratch import materialize
from shelfwork.storage.warehouse import Warehouse


def with_valid_edges(catalog: Catalog) -> Catalog:
    """Return the catalog with its staged edges deduplicated and restricted to known products."""
    return replace(
        catalog, similar_products=drop_orphan_rows(catalog, SIMILAR_PRODUCTS)
    )


def drop_catalog_orphans(catalog: Catalog) -> Catalog:
    """Apply ``drop_orphan_rows`` to all six tables."""
    return Catalog(
        **{name: drop_orphan_rows(catalog, table) for name, table in TABLES.items()}
    )


def estimate_catalog_rows(catalog: Catalog) -> int:
    """Count products and reviews, including orphans, to estimate the load size without a join."""
    return catalog.products.select("asin").union(catalog.reviews.select("asin")).count()


def drop_orphan_rows(catalog: Catalog, table: Table) -> DataFrame:
    """Drop rows whose foreign keys reference a missing parent. Null foreign keys are allowed."""
    if table == SIMILAR_PRODUCTS:
        return known_edges(catalog.similar_products, catalog.products)
    df = catalog[table]
    for column, parent in table.foreign_keys:
        parent_keys = catalog[parent].selectExpr(
            f"{parent.key[0]} AS {column}", "true AS found"
        )
        df = (
            df.join(parent_keys, column, "left")
            .filter(f"found OR {column} IS NULL")
            .drop("found")
        )
    return df


def load_edges(
    raw_edges: DataFrame, products: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the warehouse's edges with the staged edges between known products; return them.

    Edges to unknown products are dropped. Edges from unknown products and duplicate edges are
    quarantined, with the number of rejected rows in ``copies``.
    """
    edge_counts = count_by_key(raw_edges, SIMILAR_PRODUCTS.key)
    known_sources = products.selectExpr("asin", "true AS known")
    staged = materialize(
        edges_to_products(edge_counts, products).join(known_sources, "asin", "left")
    )
    rejected = staged.filter("known IS NULL OR copies > 1").selectExpr(
        *SIMILAR_PRODUCTS.key,
        "IF(known, copies - 1, copies) AS copies",
        "IF(known, 'repeated_key', 'unknown_source') AS reason",
    )
    tables = {SIMILAR_PRODUCTS: staged.filter("known")}
    return warehouse.replace(tables, quarantined_edges=rejected).table(
        SIMILAR_PRODUCTS.name
    )


def resume_load(source: Catalog, warehouse: Warehouse) -> list[str]:
    """Load the tables that earlier runs have not finished, parents first; return their names.

    Each table is committed separately, along with a checkpoint of all finished tables, so a run
    that is interrupted at any point can be resumed by calling this again.
    """
    checkpoint = finished_tables(warehouse)
    run_id = max(checkpoint.values(), default=0) + 1
    pending_tables = [name for name in TABLES if name not in checkpoint]
    for name in pending_tables:
        checkpoint[name] = run_id
        select_list = ", ".join(
            f"{table_run_id} AS {table}" for table, table_run_id in checkpoint.items()
        )
        warehouse.replace(
            {TABLES[name]: drop_orphan_rows(source, TABLES[name])},
            finished_tables=warehouse.spark.sql(f"SELECT {select_list}"),
        )
    return pending_tables


def finished_tables(warehouse: Warehouse) -> dict[str, int]:
    """Map each table that ``resume_load`` has finished to the id of the run that wrote it."""
    snapshot = warehouse.served()
    if not snapshot.has("finished_tables"):
        return {}
    return snapshot.dataset("finished_tables").first().asDict()


def build_load_report(source: Catalog, warehouse: Warehouse) -> DataFrame:
    """Report each table's loaded and excluded row counts, and the run that wrote it, if any."""
    snapshot = warehouse.register()
    run_ids = finished_tables(warehouse)
    return union_all(
        snapshot.dataset(name)
        .selectExpr("true AS written")
        .union(source[table].selectExpr("false"))
        .selectExpr(
            f"'{name}' AS table_name",
            "count_if(written) AS row_count",
            "count_if(NOT written) - count_if(written) AS left_out",
        )
        .withColumn("written_by_run", lit(run_ids.get(name)).cast("int"))
        for name, table in TABLES.items()
    )
