"""Sync products and reviews from both feeds while preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, lit

from shelfwork.model import PRODUCTS, REVIEWS
from shelfwork.operators.joins import null_safe_semi_join, null_safe_anti_join
from shelfwork.plans.review_updates import get_review_table
from shelfwork.storage.batched import KeyedTable
from shelfwork.storage.merging import EVENT_COLUMNS, upsert_latest
from shelfwork.storage.scratch import materialize, scratch_scope
from shelfwork.streaming.job import StreamJob


def union_feeds(product_events: DataFrame, review_events: DataFrame) -> DataFrame:
    """Union the product and review streams into the input for ``CatalogSync``."""
    return product_events.unionByName(review_events, allowMissingColumns=True)


class CatalogSync(StreamJob):
    """Upsert ``products`` and route reviews to ``live``, or ``waiting`` until their product arrives.

    Each batch writes products first, so a live review never references a missing product. Waiting
    reviews are written last, and the result is read as of the last batch that committed them.
    """

    def __init__(self, products: DataFrame, reviews: DataFrame, folder: str):
        super().__init__(folder)
        spark = products.sparkSession
        schema = f"{PRODUCTS.schema}, {EVENT_COLUMNS}"
        self.products = KeyedTable(spark, f"{folder}/products", schema, PRODUCTS.key)
        self.live = KeyedTable(spark, f"{folder}/live", REVIEWS.schema, REVIEWS.key)
        self.waiting = KeyedTable(
            spark, f"{folder}/waiting", REVIEWS.schema, REVIEWS.key
        )
        self._newest_events = get_review_table(spark, f"{folder}/events")

        self.products.seed(products)
        if not (self.live.has_begun() and self.waiting.has_begun()):
            self._seed_reviews(_with_is_live(reviews, products))

    @scratch_scope()
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Filters are not pushed down to a micro-batch's files, so each use fully scans both feeds.
        product_events = batch_df.filter("review_id IS NULL AND asin IS NOT NULL")
        product_events = materialize(product_events.select(self.products.columns))
        upsert_latest(self.products, batch_id, product_events)
        upsert_latest(
            self._newest_events, batch_id, batch_df.filter("review_id IS NOT NULL")
        )

        changed = self._newest_events.changed_in(batch_id).select(REVIEWS.columns)
        still_waiting = null_safe_anti_join(
            self.waiting.read(before=batch_id), changed, REVIEWS.key
        )
        matched = null_safe_semi_join(
            still_waiting, self.products.changed_in(batch_id), PRODUCTS.key
        )
        products = self.products.read(
            before=batch_id + 1, matching=changed.select("asin")
        )
        classified_reviews = materialize(
            _with_is_live(changed, products).unionByName(
                matched.withColumn("is_live", lit(True))
            )
        )
        self.live.commit(
            batch_id, classified_reviews.withColumn("removed", ~col("is_live"))
        )
        self.waiting.commit(
            batch_id, classified_reviews.withColumn("removed", col("is_live"))
        )

    def result(self) -> DataFrame:
        """Return every review with its status and its product's current group and sales rank."""
        next_batch_id = self.waiting.next_batch()
        live = self.live.read(next_batch_id).withColumn("status", lit("live"))
        waiting = self.waiting.read(next_batch_id).withColumn("status", lit("waiting"))
        return (
            live.join(self.products.read(next_batch_id), "asin", "left")
            .unionByName(waiting, allowMissingColumns=True)
            .select(
                "review_id", "status", "asin", "rating", "product_group", "sales_rank"
            )
        )

    @scratch_scope()
    def _seed_reviews(self, classified_reviews: DataFrame) -> None:
        """Seed both review tables, counting their rows in the pass that extracts waiting reviews."""
        observation = Observation()
        counts = map(
            expr, ("count_if(is_live) AS live", "count_if(NOT is_live) AS waiting")
        )
        waiting = materialize(
            classified_reviews.observe(observation, *counts).filter("NOT is_live")
        )
        self.live.seed(classified_reviews.filter("is_live"), observation.get["live"])
        self.waiting.seed(waiting, observation.get["waiting"])


def _with_is_live(reviews: DataFrame, products: DataFrame) -> DataFrame:
    joined = reviews.join(
        products.selectExpr("asin", "true AS is_known"), "asin", "left"
    )
    return joined.selectExpr(
        *REVIEWS.columns, "ifnull(is_known, asin IS NULL) AS is_live"
    )
