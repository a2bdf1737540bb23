"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run a small number of jobs concurrently so straggler tasks do not leave the cluster idle.

    Jobs inherit the caller's job group and context. All jobs finish before any exception is raised.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` concurrently to a small number of items and return results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(func, item) for item in items)))
    )
