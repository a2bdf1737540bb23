"""The three per-product summaries that a warehouse publishes as views."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwork.model import PRODUCT_CATEGORIES, REVIEWS, SIMILAR_PRODUCTS, Table


@dataclass(frozen=True)
class SummaryView:
    """A view that aggregates one table by ``asin``. Products with no source rows are omitted."""

    name: str
    table: Table
    aggregates: tuple[str, ...]

    def over(self, df: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
        return df.groupBy(*extra_keys, "asin").agg(*map(expr, self.aggregates))

    def sql(self, database: str, extra_keys: Sequence[str] = ()) -> str:
        keys = ", ".join([*extra_keys, "asin"])
        aggregates = ", ".join(self.aggregates)
        return f"SELECT {keys}, {aggregates} FROM {database}.{self.table.name} GROUP BY {keys}"


SIMILAR_COUNT = SummaryView(
    "similar_count", SIMILAR_PRODUCTS, ("count(*) AS total_similar",)
)
CATEGORY_COUNT = SummaryView(
    "category_count", PRODUCT_CATEGORIES, ("count(*) AS total_category",)
)
RATING_COUNT = SummaryView(
    "rating_count", REVIEWS, ("count(*) AS total_reviews", "avg(rating) AS avg_rating")
)

VIEWS = (SIMILAR_COUNT, CATEGORY_COUNT, RATING_COUNT)
