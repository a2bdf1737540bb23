"""Publish results as Parquet datasets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfwork.concurrency import map_concurrently
from shelfwork.storage.folders import NumberedFolders


def write_datasets(
    spark: SparkSession, folder: str, datasets: Mapping[str, DataFrame]
) -> None:
    """Write the datasets concurrently, each to ``folder/<name>``."""
    map_concurrently(
        spark, lambda name: datasets[name].write.parquet(f"{folder}/{name}"), datasets
    )


def publish_datasets(
    spark: SparkSession, folder: str, prefix: str, **datasets: DataFrame
) -> dict[str, DataFrame]:
    """Publish the datasets together as a new ``<prefix>_<n>`` in ``folder``, and read them back."""
    versions = NumberedFolders(spark, folder, prefix)
    with versions.publishing() as staging_path:
        write_datasets(spark, staging_path, datasets)
    published_path = versions.latest()
    return {
        name: spark.read.schema(df.schema).parquet(f"{published_path}/{name}")
        for name, df in datasets.items()
    }
