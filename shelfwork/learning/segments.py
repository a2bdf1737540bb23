"""Customer segmentation by review behavior."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, expr, lit

from shelfwork.concurrency import map_concurrently
from shelfwork.reports.customers import filter_identified_reviews
from shelfwork.storage.scratch import materialize

_FEATURES = ("ln(n_reviews)", "avg_rating", "log1p(avg_votes)")

# k-means can converge to a poor local optimum, so try several seeds and keep the best model.
KMEANS_RUNS = 3


def customer_segments(reviews: DataFrame, n_segments: int = 8) -> DataFrame:
    """Segment customers by review count, mean rating and mean votes received.

    The three features are standardized and clustered with k-means. Many customers have identical
    feature vectors, so the vectors are deduplicated and weighted by customer count.
    """
    customers = materialize(
        filter_identified_reviews(reviews)
        .filter("rating BETWEEN 1 AND 5 AND votes >= 0")
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_reviews"),
            avg("rating").alias("avg_rating"),
            avg("votes").alias("avg_votes"),
        )
    )
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    stats = customers.selectExpr(
        [f"array(avg({x}), stddev_pop({x}))" for x in _FEATURES]
    ).first()
    standardized = [
        (expr(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(_FEATURES, stats)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(standardized)))
    weighted_points = materialize(features_df.groupBy("features").count())

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=n_segments, weightCol="count", seed=seed, tol=0.01).fit(
            weighted_points
        )

    models = map_concurrently(
        reviews.sparkSession, fit_kmeans, range(KMEANS_RUNS)
    ).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.setPredictionCol("segment").transform(features_df).drop("features")
    )
