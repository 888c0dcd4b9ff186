"""Collect per-task input, shuffle, output and memory metrics from the Spark event log."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    rows_read: int
    rows_shuffled: int
    rows_written: int
    bytes_shuffled: int
    memory: int

    @property
    def rows_held(self) -> int:
        """Number of rows that passed through a sort or hash table without being aggregated."""
        return (
            min(self.rows_read, self.rows_shuffled + self.rows_written)
            if self.memory
            else 0
        )


def _parse_task_metrics(metrics: dict) -> Task:
    shuffle_read = metrics["Shuffle Read Metrics"]
    shuffle_write = metrics["Shuffle Write Metrics"]
    return Task(
        metrics["Input Metrics"]["Records Read"] + shuffle_read["Total Records Read"],
        shuffle_write["Shuffle Records Written"],
        metrics["Output Metrics"]["Records Written"],
        shuffle_write["Shuffle Bytes Written"],
        metrics["Peak Execution Memory"],
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[Task]:
    """Run an action with a dedicated event log and return the metrics of each task."""
    context, jvm = spark._jsc.sc(), spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "tasks").read_bytes().splitlines())
    return [
        _parse_task_metrics(event["Task Metrics"])
        for event in events
        if "Task Metrics" in event
    ]
