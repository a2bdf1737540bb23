"""Schemas, primary keys and foreign keys of the catalog's six tables.

Table DDL, CSV layouts and the integrity checks are all derived from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

MAX_CODE_LENGTH = 50

# The customer id shared by all anonymous reviews.
ANONYMOUS_CUSTOMER = "CANONYMOUS000"

# The default product for single-product reports.
EXAMPLE_PRODUCT = "0042000174"


@dataclass(frozen=True)
class Field:
    """A column. A ``code`` is a length-limited string; ``parent`` names the referenced table."""

    name: str
    kind: Literal["bigint", "int", "date", "code", "text"]
    parent: str | None = None
    required: bool = False

    @property
    def sql_type(self) -> str:
        return "string" if self.kind in ("code", "text") else self.kind


@dataclass(frozen=True)
class Table:
    """A table definition, with fields in CSV column order."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)

    @property
    def foreign_keys(self) -> list[tuple[str, Table]]:
        """The foreign keys, as (column name, referenced table) pairs."""
        return [
            (field.name, TABLES[field.parent]) for field in self.fields if field.parent
        ]


PRODUCTS = Table(
    "products",
    (
        Field("id", "bigint", required=True),
        Field("asin", "code"),
        Field("title", "text"),
        Field("product_group", "text"),
        Field("sales_rank", "int"),
        Field("review_total", "int"),
    ),
    key=("asin",),
)
CATEGORIES = Table(
    "categories",
    (Field("title", "text"), Field("category_id", "code")),
    key=("category_id",),
)
PRODUCT_CATEGORIES = Table(
    "product_categories",
    (
        Field("asin", "code", parent="products"),
        Field("category_id", "code", parent="categories"),
    ),
    key=("asin", "category_id"),
)
CATEGORY_CLOSURE = Table(
    "category_closure",
    (
        Field("ancestor_id", "code", parent="categories"),
        Field("descendant_id", "code", parent="categories"),
        Field("depth", "int"),
    ),
    key=("ancestor_id", "descendant_id"),
)
REVIEWS = Table(
    "reviews",
    (
        Field("review_id", "bigint"),
        Field("asin", "code", parent="products"),
        Field("review_date", "date"),
        Field("customer_id", "code"),
        Field("rating", "int"),
        Field("votes", "int"),
        Field("helpful", "int"),
    ),
    key=("review_id",),
)
SIMILAR_PRODUCTS = Table(
    "similar_products",
    (
        Field("asin", "code", parent="products"),
        Field("similar_asin", "code", parent="products"),
    ),
    key=("asin", "similar_asin"),
)

PARENT_TABLES = (PRODUCTS, CATEGORIES)
CHILD_TABLES = (PRODUCT_CATEGORIES, CATEGORY_CLOSURE, REVIEWS, SIMILAR_PRODUCTS)

# All tables by name, in load order.
TABLES = {table.name: table for table in PARENT_TABLES + CHILD_TABLES}

# Product attributes populated by a crawl. All four are null for discontinued products.
PRODUCT_ATTRIBUTES = ("title", "product_group", "sales_rank", "review_total")

# All review columns except the id.
REVIEW_CONTENT = ("asin", "review_date", "customer_id", "rating", "votes", "helpful")


@dataclass(frozen=True)
class Catalog:
    """One DataFrame for each of the six tables."""

    products: DataFrame
    categories: DataFrame
    product_categories: DataFrame
    category_closure: DataFrame
    reviews: DataFrame
    similar_products: DataFrame

    def __getitem__(self, table: Table) -> DataFrame:
        return getattr(self, table.name)
