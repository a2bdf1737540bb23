"""Migrate the stored category tree to match a newer dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from shelfwork.graph.hierarchy import shortest_depths
from shelfwork.model import CATEGORIES, CATEGORY_CLOSURE, PRODUCT_CATEGORIES, Catalog
from shelfwork.plans.category_matching import (
    extract_crawled_categories,
    match_categories,
)
from shelfwork.storage.scratch import materialize, scratch_scope
from shelfwork.storage.snapshots import Snapshot
from shelfwork.storage.warehouse import Warehouse


@scratch_scope()
def migrate_categories(
    paths: DataFrame, stored: Catalog, warehouse: Warehouse
) -> Snapshot:
    """Upsert the ids, titles and parents of a dump's ``distinct_paths`` into ``stored`` in one load.

    Stored categories matched by ``match_categories`` take the id, title and single parent from the
    dump, and the dump's remaining categories are inserted. Unmatched stored categories keep their
    id, their title and any parents that existed as categories. Product links are remapped to the
    new ids, and the closure table is rebuilt from the parent edges alone.

    The three tables are updated atomically and can be rolled back together. The ``former_ids``
    dataset records each category's ``stored_id`` for consumers that still use the old ids.
    """
    mapping = match_categories(paths, stored.categories, stored.category_closure)
    crawled = materialize(mapping.select("category_id", "title", "stored_id"))
    existing = stored.categories.selectExpr(
        "category_id", "title", "category_id AS stored_id"
    )
    unmatched = existing.join(crawled, "stored_id", "left_anti")
    categories = materialize(crawled.unionByName(unmatched))
    id_mapping = categories.filter("stored_id IS NOT NULL").select(
        "category_id", "stored_id"
    )

    inherited_parents = (
        stored.category_closure.filter("depth = 1")
        .join(
            unmatched.selectExpr("category_id AS descendant_id"),
            "descendant_id",
            "left_semi",
        )
        .join(id_mapping.toDF("new_id", "ancestor_id"), "ancestor_id")
        .selectExpr("new_id AS ancestor_id", "descendant_id")
    )
    crawled_parents = extract_crawled_categories(paths).select("parent", "category_id")
    ancestors = shortest_depths(materialize(inherited_parents.union(crawled_parents)))
    self_links = categories.selectExpr(
        "category_id", "category_id AS descendant_id", "0"
    )

    changed_ids = id_mapping.filter("category_id != stored_id").toDF(
        "new_id", "category_id"
    )
    product_links = stored.product_categories.join(
        changed_ids, "category_id", "left"
    ).selectExpr("asin", "coalesce(new_id, category_id) AS category_id")
    tables = {
        CATEGORIES: categories,
        PRODUCT_CATEGORIES: product_links.distinct(),
        CATEGORY_CLOSURE: ancestors.union(self_links).toDF(*CATEGORY_CLOSURE.columns),
    }
    return warehouse.replace(tables, former_ids=id_mapping)


def read_migrated_tree(snapshot: Snapshot) -> DataFrame:
    """Return the migrated closure with each descendant's title, former id and product link count."""
    links_by_category = snapshot.table("product_categories").groupBy("category_id")
    descendants = (
        snapshot.table("categories")
        .join(snapshot.dataset("former_ids"), "category_id", "left")
        .join(links_by_category.agg(count("*").alias("n_links")), "category_id", "left")
        .fillna(0, ["n_links"])
        .withColumnRenamed("category_id", "descendant_id")
    )
    closure = snapshot.table("category_closure").join(descendants, "descendant_id")
    return closure.select(*CATEGORY_CLOSURE.columns, "title", "stored_id", "n_links")
