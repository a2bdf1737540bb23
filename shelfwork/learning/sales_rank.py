"""Regression of sales rank on review metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, log

from shelfwork.reports.dashboard import filter_ranked_products

# Two predictors count as collinear if their squared correlation is this close to 1.
COLLINEARITY = 1e-10


def fit_sales_rank_regressions(
    products: DataFrame, reviews: DataFrame, min_products: int = 10
) -> DataFrame:
    """Fit an OLS regression of ln(rank) on ln(rating count) and mean rating per product group.

    All groups are fitted in one aggregation, by solving the normal equations from covariances.
    A group's estimates are null if its fit is not unique or its ranks have zero variance.
    """
    predictors = (
        reviews.filter("rating IS NOT NULL")
        .groupBy("asin")
        .agg(expr("ln(count(*)) AS x"), expr("avg(rating) AS z"))
    )
    moments = (
        filter_ranked_products(products)
        .withColumn("y", log("sales_rank"))
        .join(predictors, "asin")
        .groupBy("product_group")
        .agg(
            count("*").alias("n_products"),
            *(avg(name).alias(name) for name in "xzy"),
            *(
                covar_pop(*pair).alias(pair)
                for pair in ("xx", "xz", "zz", "xy", "zy", "yy")
            ),
        )
    )
    determinant = "xx * zz - xz * xz"
    is_solvable = f"yy > 0 AND {determinant} > {COLLINEARITY} * xx * zz"
    return (
        moments.withColumn(
            "determinant", expr(f"IF({is_solvable}, {determinant}, NULL)")
        )
        .withColumn("coef_log_reviews", expr("(zz * xy - xz * zy) / determinant"))
        .withColumn("coef_rating", expr("(xx * zy - xz * xy) / determinant"))
        .selectExpr(
            "product_group",
            "n_products",
            "y - coef_log_reviews * x - coef_rating * z AS intercept",
            "coef_log_reviews",
            "coef_rating",
            "try_divide(coef_log_reviews * xy + coef_rating * zy, yy) AS r2",
        )
        .filter(col("n_products") >= min_products)
    )
