"""Rankings and running totals that avoid moving a whole group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from outlay.plans.checkpoints import materialize
from outlay.plans.joins import join_on

_SLICE_COLUMN = "_slice"


def top(
    df: DataFrame, order_by: Sequence[Column], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, overall or ``per`` group, with their ``position``.

    Spark limits each partition to ``n`` rows per group before the shuffle, so the ranking only
    sorts those candidates.
    """
    if not per:
        df = df.orderBy(*order_by).limit(n)
    position = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a global row number, ``position``, using one distributed sort on ``order_by``."""
    id_columns = {
        _SLICE_COLUMN: spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_columns))
    preceding_count = F.sum("rows").over(Window.orderBy(_SLICE_COLUMN)) - col("rows")
    # One row per partition, with the offset that converts its row IDs to global row numbers.
    offsets_df = (
        sorted_df.groupBy(_SLICE_COLUMN)
        .agg(count("*").alias("rows"), F.min("_place").alias("first_place"))
        .select(
            _SLICE_COLUMN, (preceding_count - col("first_place") + 1).alias("_shift")
        )
    )
    position = (col("_place") + col("_shift")).alias("position")
    return sorted_df.join(broadcast(offsets_df), _SLICE_COLUMN).select(
        *df.columns, position
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    per: Sequence[str] = (),
    **measures: Column
) -> DataFrame:
    """Add a running total of each measure, ordered by ``order_by``, overall or ``per`` group.

    A running total of ``lit(1)`` gives row numbers. A plain window would sort a whole group in one
    task. Instead, rows are range-partitioned evenly and each partition is summed independently.
    A group that spans partitions is offset by its totals from the preceding ones.
    """
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*per, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    keys = [*per, _SLICE_COLUMN]
    preceding_window = (
        Window.partitionBy(*per)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            *keys,
            when(
                count("*").over(preceding_window) > 0,
                struct(
                    *[
                        F.sum(name).over(preceding_window).alias(name)
                        for name in measures
                    ]
                ),
            ).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(measure).over(running_window) + zeroifnull(col("_carried")[name])
        for name, measure in measures.items()
    }
    # Only a partition's first group can have an offset, so at most one row each is broadcast.
    joined_df = join_on(partitioned_df, broadcast(offsets_df), keys, "left")
    return joined_df.withColumns(running_totals).drop(_SLICE_COLUMN, "_carried")
