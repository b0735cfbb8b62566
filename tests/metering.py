"""Collect job I/O metrics from Spark's event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Task input, output and shuffle totals, plus the physical query plans."""

    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    plans: list[str] = field(default_factory=list)


@contextmanager
def metered(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect metrics for jobs run in a ``with`` block. The yielded object is populated when the block exits."""
    spark_context = spark._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            spark_context.hadoopConfiguration(),
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.rows_written += task_metrics["Output Metrics"][
                    "Records Written"
                ]
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
            if "physicalPlanDescription" in event:
                metrics.plans.append(event["physicalPlanDescription"])
