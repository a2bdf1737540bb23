"""Export the catalog as one nested JSON document per product, for a storefront or search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, expr

from shelfwork.model import Catalog
from shelfwork.storage.folders import NumberedFolders

_STAR_RATINGS = range(1, 6)


def build_product_documents(catalog: Catalog) -> DataFrame:
    """Denormalize each product with its known categories and similar products, and rating summary.

    Each category includes its ancestors, ordered by descending depth. Reviews are aggregated
    rather than embedded, so document size does not grow with the number of reviews.
    """
    ancestors = (
        catalog.category_closure.filter("ancestor_id != descendant_id")
        .groupBy(col("descendant_id").alias("category_id"))
        .agg(
            expr(
                "collect_set(struct(depth IS NULL, -bigint(depth), ancestor_id)) AS above"
            )
        )
    )
    category_details = catalog.categories.join(
        ancestors, "category_id", "left"
    ).selectExpr(
        "category_id",
        "title",
        "ifnull(sort_array(above).ancestor_id, array()) AS ancestor_ids",
    )
    categories = (
        catalog.product_categories.distinct()
        .join(category_details, "category_id")
        .groupBy("asin")
        .agg(
            expr(
                "sort_array(collect_list(struct(category_id, title, ancestor_ids))) AS linked"
            )
        )
    )
    similar_products = (
        catalog.similar_products.distinct()
        .toDF("lister", "asin")
        .join(catalog.products, "asin")
        .groupBy("lister")
        .agg(
            expr("sort_array(collect_list(struct(asin, title, sales_rank))) AS listed")
        )
        .withColumnRenamed("lister", "asin")
    )
    ratings = catalog.reviews.groupBy("asin").agg(
        count("*").alias("total_reviews"),
        avg("rating").alias("avg_rating"),
        array([count_if(col("rating") == stars) for stars in _STAR_RATINGS]).alias(
            "stars"
        ),
    )
    return (
        catalog.products.join(categories, "asin", "left")
        .join(similar_products, "asin", "left")
        .join(ratings, "asin", "left")
        .selectExpr(
            "asin",
            "title",
            "product_group",
            "sales_rank",
            "ifnull(linked, array()) AS categories",
            "ifnull(listed, array()) AS similar_products",
            "ifnull(total_reviews, 0) AS total_reviews",
            "avg_rating",
            f"ifnull(stars, array_repeat(0L, {len(_STAR_RATINGS)})) AS stars",
        )
    )


def export_documents(catalog: Catalog, folder: str) -> DataFrame:
    """Publish the documents as JSON Lines in a new ``documents_<n>``, and read them back."""
    documents = build_product_documents(catalog)
    versions = NumberedFolders(documents.sparkSession, folder, "documents")
    with versions.publishing() as staging_path:
        documents.write.json(staging_path, ignoreNullFields=False)
    reader = documents.sparkSession.read.schema(documents.schema)
    return reader.json(versions.latest(), mode="FAILFAST")
