"""Time-series reports on reviews.

Reviews are pre-aggregated by day or month, so window partition size is bounded by the date
range rather than by a product's review count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    lag,
    lit,
    row_number,
    trunc,
    try_divide,
    unix_date,
    when,
)

from shelfwork.functions.measures import (
    mean_from_partials,
    mean_partials,
    zero_if_null,
    pooled_mean,
)
from shelfwork.operators.joins import union_all
from shelfwork.reports.dashboard import with_product_group
from shelfwork.storage.scratch import materialize


def overall_daily_rating(reviews: DataFrame) -> DataFrame:
    """Compute the daily review count and average rating across all products, sorted by date."""
    return (
        reviews.groupBy("review_date")
        .agg(count("*").alias("n_reviews"), avg("rating").alias("avg_rating"))
        .sort(asc_nulls_last("review_date"))
    )


def rating_history(reviews: DataFrame) -> DataFrame:
    """Compute daily, rolling 30-day and cumulative average ratings per product and review date."""
    cumulative_window = _day_range_window(Window.unboundedPreceding, 0)
    return _aggregate_daily(reviews.filter("rating IS NOT NULL")).select(
        "asin",
        "review_date",
        "day_reviews",
        mean_from_partials("rating").alias("day_avg"),
        _mean_rating(_day_range_window(-29, 0)).alias("avg_30d"),
        F.sum("day_reviews").over(cumulative_window).alias("total_reviews"),
        _mean_rating(cumulative_window).alias("total_avg"),
    )


def review_bursts(
    reviews: DataFrame, lookback_days: int = 28, factor: int = 5, min_reviews: int = 5
) -> DataFrame:
    """Find days when a product's review count is at least ``factor`` times its trailing average."""
    lookback_window = _day_range_window(-lookback_days, -1)
    return (
        _aggregate_daily(reviews)
        .select(
            "asin",
            "review_date",
            "day_reviews",
            zero_if_null(F.sum("day_reviews").over(lookback_window)).alias(
                "prior_reviews"
            ),
            mean_from_partials("rating").alias("day_avg_rating"),
            _mean_rating(lookback_window).alias("prior_avg_rating"),
        )
        .filter(col("day_reviews") >= min_reviews)
        .filter(lookback_days * col("day_reviews") >= factor * col("prior_reviews"))
    )


def group_month_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up dated reviews by product group and month, with group subtotals and a grand total."""
    per_customer = (
        with_product_group(reviews.filter("review_date IS NOT NULL"), products)
        .groupBy(
            "customer_id", "product_group", trunc("review_date", "month").alias("month")
        )
        .agg(
            count("*").alias("n_reviews"),
            *mean_partials("rating"),
            F.expr("sum(helpful) FILTER (WHERE votes IS NOT NULL) AS helpful"),
            F.expr("sum(votes) FILTER (WHERE helpful IS NOT NULL) AS votes"),
        )
    )
    # Flag each customer's first row per rollup level so distinct counts can be computed as sums.
    # A customer has at most one row per group and month here.
    customer_window = Window.partitionBy("customer_id").orderBy(
        "product_group", "month"
    )
    is_first = row_number().over(customer_window) == 1
    is_same_group = col("product_group").eqNullSafe(
        lag("product_group").over(customer_window)
    )
    is_new = {"month": lit(True), "group": is_first | ~is_same_group, "all": is_first}
    measures = ("n_reviews", "rating_sum", "rating_count", "helpful", "votes")
    monthly = materialize(
        per_customer.withColumns(
            {
                f"new_to_{level}": when(is_new[level], col("customer_id"))
                for level in is_new
            }
        )
        .groupBy("product_group", "month")
        .agg(
            *(F.sum(measure).alias(measure) for measure in measures),
            *(count(f"new_to_{level}").alias(f"new_to_{level}") for level in is_new),
        )
    )
    # Spark's built-in rollup would omit the grand total when there are no reviews.
    levels = {
        "month": ["product_group", "month"],
        "group": ["product_group"],
        "all": [],
    }
    return union_all(
        _compute_subtotals(monthly, level, keys) for level, keys in levels.items()
    )


def _compute_subtotals(
    monthly: DataFrame, level: str, group_keys: list[str]
) -> DataFrame:
    aggregates = {
        "n_reviews": zero_if_null(F.sum("n_reviews")),
        "n_customers": zero_if_null(F.sum(f"new_to_{level}")),
        "avg_rating": pooled_mean("rating"),
        "helpful_share": try_divide(F.sum("helpful"), F.sum("votes")),
    }
    return (
        monthly.groupBy(group_keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .selectExpr(
            f"'{level}' AS level",
            "product_group" if group_keys else "string(NULL) AS product_group",
            (
                "month AS review_month"
                if "month" in group_keys
                else "date(NULL) AS review_month"
            ),
            *aggregates,
        )
    )


def _aggregate_daily(reviews: DataFrame) -> DataFrame:
    return (
        reviews.filter("asin IS NOT NULL AND review_date IS NOT NULL")
        .groupBy("asin", "review_date")
        .agg(count("*").alias("day_reviews"), *mean_partials("rating"))
        .withColumn("day", unix_date("review_date"))
    )


def _day_range_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy("asin").orderBy("day").rangeBetween(start, end)


def _mean_rating(window: WindowSpec) -> Column:
    return try_divide(
        F.sum("rating_sum").over(window), F.sum("rating_count").over(window)
    )
