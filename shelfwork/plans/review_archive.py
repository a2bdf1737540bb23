"""Archive reviews partitioned by product group and year, with support for rebuilding one year.

Each write is published atomically as a new ``build_<n>``, containing either ``all_years`` or one
``year_<y>``. A year is read from the latest build that covers it, so a rebuild also drops groups
that no longer have reviews in that year. The user is responsible for expiring superseded builds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from shelfwork.functions.text import null_if_empty
from shelfwork.model import REVIEWS
from shelfwork.operators.joins import union_all
from shelfwork.storage.folders import Folder, NumberedFolders

_ALL_YEARS = "all_years"
_PARTITION_COLUMNS = ("product_group", "review_year")

# An explicit schema stops partition type inference from reading a group like '007' as a number.
_SCHEMA = f"{REVIEWS.schema}, title string, sales_rank int, product_group string, review_year int"


def archive_reviews(
    reviews: DataFrame, products: DataFrame, folder: str, year: int | None = None
) -> None:
    """Write the reviews of known products, enriched with product attributes.

    If ``year`` is given, only that year is overwritten, in full. Otherwise the whole archive is.
    """
    if year is not None:
        reviews = reviews.filter(
            col("review_date").between(date(year, 1, 1), date(year, 12, 31))
        )
    attributes = products.select(
        "asin",
        "title",
        "sales_rank",
        null_if_empty("product_group").alias("product_group"),
    )
    enriched = reviews.join(attributes, "asin").withColumn(
        "review_year", F.year("review_date")
    )
    subdir = _ALL_YEARS if year is None else f"year_{year}"
    with NumberedFolders(
        reviews.sparkSession, folder, "build"
    ).publishing() as staging_path:
        # Rebalance to write each small partition as one file and split large ones across tasks.
        rebalanced = enriched.hint("rebalance", *_PARTITION_COLUMNS)
        rebalanced.write.parquet(
            f"{staging_path}/{subdir}", partitionBy=list(_PARTITION_COLUMNS)
        )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived reviews. Filters on product group or year use partition pruning."""
    builds = NumberedFolders(spark, folder, "build")
    reviews_by_year: dict[int, DataFrame] = {}
    for build_path in map(builds.path, reversed(builds.numbers())):
        (subdir,) = Folder(spark, build_path).names()
        reviews = spark.read.schema(_SCHEMA).parquet(f"{build_path}/{subdir}")
        if subdir == _ALL_YEARS:
            is_rebuilt = col("review_year").isin(*reviews_by_year).eqNullSafe(True)
            return union_all([reviews.filter(~is_rebuilt), *reviews_by_year.values()])
        reviews_by_year.setdefault(int(subdir.removeprefix("year_")), reviews)
    if not reviews_by_year:
        raise FileNotFoundError(f"there is no archive in {folder}")
    return union_all(reviews_by_year.values())


def summarize_archive_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review count, distinct product count and average rating per archive partition."""
    return (
        read_archive(spark, folder)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            count("*").alias("n_reviews"),
            count_distinct("asin").alias("n_products"),
            avg("rating").alias("avg_rating"),
        )
    )
