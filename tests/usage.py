"""Measure a job's resource usage from the task metrics in Spark's event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    """Metrics aggregated across tasks.

    Attributes:
        disk: Total shuffle write, disk spill and output bytes.
        task_memory: Highest peak execution memory of any task, in bytes.
        rows_read: Total input records read.
    """

    disk: int = 0
    task_memory: int = 0
    rows_read: int = 0


@contextmanager
def measured(spark: SparkSession, log_dir: Path) -> Iterator[ResourceUsage]:
    """Measure the resource usage of Spark jobs run inside the ``with`` block.

    The yielded object is populated on exit. The event log is written to ``log_dir``,
    which must not already exist.
    """
    log_dir.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    usage = ResourceUsage()
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield usage
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as lines:
        for metrics in filter(
            None, (json.loads(line).get("Task Metrics") for line in lines)
        ):
            usage.disk += metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            usage.disk += (
                metrics["Disk Bytes Spilled"]
                + metrics["Output Metrics"]["Bytes Written"]
            )
            usage.task_memory = max(usage.task_memory, metrics["Peak Execution Memory"])
            usage.rows_read += metrics["Input Metrics"]["Records Read"]
