"""Customer profiles, activity rankings and cohort retention derived from reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trunc

from shelfwork.functions.measures import mean_partials, zero_if_null, pooled_mean
from shelfwork.model import ANONYMOUS_CUSTOMER
from shelfwork.operators.running import preceding_rows_window, number_rows
from shelfwork.reports.dashboard import (
    activity_order,
    count_reviews_by_group_and_customer,
)


def filter_identified_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews whose customer ID is neither anonymous nor null."""
    return reviews.filter(col("customer_id") != ANONYMOUS_CUSTOMER)


def customer_profiles(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize activity, ratings, helpfulness and most reviewed product group per customer ID."""
    reviews = reviews.filter("customer_id IS NOT NULL")
    return (
        _aggregate_activity(reviews)
        .join(_aggregate_interests(reviews, products), "customer_id")
        .select(
            "customer_id",
            "n_reviews",
            "n_products",
            "first_date",
            "last_date",
            "avg_rating",
            "median_votes",
            "total_helpful",
            "top_group",
        )
    )


def _aggregate_activity(reviews: DataFrame) -> DataFrame:
    """Aggregate activity per customer, computing the exact median vote count from a histogram."""
    histogram = (
        reviews.groupBy("customer_id", "votes")
        .agg(
            count("*").alias("n_reviews"),
            count("votes").alias("n_here"),
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
            F.sum("helpful").alias("helpful"),
            *mean_partials("rating"),
        )
        .withColumns(
            {
                "n_below": zero_if_null(
                    F.sum("n_here").over(
                        preceding_rows_window(["customer_id"], ["votes"])
                    )
                ),
                "n_all": F.sum("n_here").over(Window.partitionBy("customer_id")),
            }
        )
    )
    # The median falls within one histogram bin or on the boundary between two.
    is_median_bin = "n_all BETWEEN 2 * n_below AND 2 * (n_below + n_here)"
    return histogram.groupBy("customer_id").agg(
        F.sum("n_reviews").alias("n_reviews"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        pooled_mean("rating").alias("avg_rating"),
        expr(f"avg(votes) FILTER (WHERE {is_median_bin}) AS median_votes"),
        F.sum("helpful").alias("total_helpful"),
    )


def _aggregate_interests(reviews: DataFrame, products: DataFrame) -> DataFrame:
    top_group_sql = "min_by(product_group, struct(-n_reviews, product_group))"
    return (
        reviews.groupBy("customer_id", "asin")
        .count()
        .join(products.select("asin", "product_group"), "asin", "left")
        .groupBy("customer_id", "product_group")
        .agg(F.sum("count").alias("n_reviews"), count("asin").alias("n_products"))
        .groupBy("customer_id")
        .agg(
            F.sum("n_products").alias("n_products"),
            expr(
                f"{top_group_sql} FILTER (WHERE product_group IS NOT NULL) AS top_group"
            ),
        )
    )


def rank_customers_by_activity(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Rank customers by review count within each product group they have reviewed."""
    counts = count_reviews_by_group_and_customer(reviews, products)
    return number_rows(counts, "rank", group=["product_group"], order=activity_order())


def cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly reviewer retention for cohorts defined by the month of their first review."""
    active_months = (
        filter_identified_reviews(reviews)
        .filter("review_date IS NOT NULL")
        .select("customer_id", trunc("review_date", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_later"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", expr("active_customers / cohort_size"))
    )
