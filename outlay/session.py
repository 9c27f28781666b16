"""SparkSession helpers and tuned default settings. The jobs also run on any other session."""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every job starts with the same cleaning steps. These let jobs reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Deduplication has nearly as many groups as rows, so a small first-level hash map overflows.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Parsing costs far more than opening a file, so even a small input is worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # List a table's month partitions without a Spark job, and avoid one listing task per file.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# File listing is I/O-bound, and a cluster that is still starting reports few cores.
_MIN_LISTING_TASKS = 32

_listing_lock = threading.Lock()


def build_session(
    app_name: str = "outlay",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within the context and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to about one task per core for readers opened within the context.

    By default Spark starts one task per input path, and each returns kilobytes of metrics.
    """
    with _listing_lock:
        max_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
        num_tasks = min(int(spark.conf.get(LISTING_TASKS_SETTING)), max_tasks)
        with temporary_settings(spark, {LISTING_TASKS_SETTING: str(num_tasks)}):
            yield


def open_stream_with_current_settings(
    spark: SparkSession, read_stream: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a stream with ``read_stream``, pinning its source to the current session settings.

    A file source lists each micro-batch in the session that opened it, so the stream is opened in
    a copy of the session.
    """
    session_copy = spark.newSession()
    view_name = f"source_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - session_copy.conf.getAll.items():
        # Spark rejects changes to application-level settings, which the copy shares anyway.
        with suppress(AnalysisException):
            session_copy.conf.set(key, value)
    read_stream(session_copy).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
