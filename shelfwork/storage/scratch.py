"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor and cuts the lineage. Unlike a checkpoint it is columnar
and has a true size, so Spark prunes its columns and broadcasts it only if it really is small.
Whatever is not discarded earlier is removed when the application ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from pathlib import Path
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from shelfwork.storage.folders import ManagedFolder

Arguments = ParamSpec("Arguments")

# The tables in the innermost scratch scope, keyed by folder name.
_SCOPE: ContextVar[dict[str, ManagedFolder]] = ContextVar("scratch_scope")


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    ``partition_by`` enables partition pruning on that column and moves it to the end of the schema.
    """
    spark = df.sparkSession
    folder = ManagedFolder(spark, _get_shared_root(spark), "shelfwork-table")
    try:
        df.write.parquet(folder.path, partitionBy=partition_by)
    finally:
        folder.remove_at_exit()
        _SCOPE.get({})[folder.name] = folder
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[dict[str, ManagedFolder]]:
    """Track the tables materialized inside the ``with`` block and delete them on exit."""
    tables: dict[str, ManagedFolder] = {}
    token = _SCOPE.set(tables)
    try:
        yield tables
    finally:
        discard_unreferenced()
        _SCOPE.reset(token)


def discard_unreferenced(*dfs: DataFrame) -> None:
    """Delete the tables in the innermost scope that are not referenced by any of ``dfs``."""
    tables = _SCOPE.get({})
    input_files = (file for df in dfs for file in df.inputFiles())
    referenced_folders = {
        folder for file in input_files for folder in file.split("/")[-3:-1]
    }
    for name in tables.keys() - referenced_folders:
        tables.pop(name).remove()


def tidies_scratch(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to run in its own scratch scope, keeping only the tables its result reads."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_tables = _SCOPE.get({})
        with scratch_scope() as tables:
            result = job(*args, **kwargs)
            discard_unreferenced(result)
            outer_tables.update(tables)
            tables.clear()
        return result

    return wrapper


def create_scratch_folder(
    spark: SparkSession, purpose: str, scoped: bool = False
) -> str:
    """Create an empty temporary folder that is deleted on application exit, and return its path.

    If ``scoped`` is true, it is cleaned up with the current scratch scope, like a materialized table.
    """
    folder = ManagedFolder(spark, _get_shared_root(spark), f"shelfwork-{purpose}")
    folder.remove_at_exit()
    if scoped:
        _SCOPE.get({})[folder.name] = folder
    return folder.path


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a temporary scratch root for local mode, where all tasks share one file system."""
    return Path(tempfile.mkdtemp(prefix="shelfwork-")).as_uri()
