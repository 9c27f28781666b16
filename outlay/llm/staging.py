"""Staging of intermediate results for jobs that shuffle an entire corpus."""

from pyspark.sql import DataFrame

from outlay.plans.checkpoints import materialize_as_table
from outlay.session import temporary_settings

_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to shared storage and let Spark clean up its upstream shuffle files.

    Downstream steps read the table, so losing an executor only affects the current step.
    """
    with temporary_settings(df.sparkSession, _SETTINGS):
        return materialize_as_table(df)
