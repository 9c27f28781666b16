"""Capture task input, shuffle and result metrics for a block of code from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@contextmanager
def logged_tasks(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list that is populated with per-task metrics when the context exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    task_metrics = []
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        sc.listenerBus().waitUntilEmpty(60_000)
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield task_metrics
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open(encoding="utf-8") as log_file:
            task_metrics.extend(
                filter(
                    None, (json.loads(line).get("Task Metrics") for line in log_file)
                )
            )
    assert task_metrics


def shuffled_bytes(task_metrics: list[dict]) -> int:
    """Return the total shuffle bytes written by the tasks."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )
