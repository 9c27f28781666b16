"""Partitioning helpers for shuffles and output files."""

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before small ones are coalesced."""
    initial_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_count or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, with a fixed count so AQE won't coalesce small partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def rebalance_by(df: DataFrame, key: str) -> DataFrame:
    """Co-locate rows by ``key`` to write fewer files, splitting skewed keys across tasks.

    AQE splits partitions using shuffle statistics, so ``df`` is computed only once.
    """
    return df.hint("rebalance", key)
