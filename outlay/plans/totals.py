"""Global aggregates added to each row without a cross join or an unpartitioned window."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def with_global_aggregates(summary_df: DataFrame, **aggs: Column) -> DataFrame:
    """Add aggregates over all of ``summary_df``, such as its grand total, to each of its rows."""
    # If the subquery read fewer columns than the outer query, column pruning would make their plans
    # differ, and Spark would aggregate the ledger twice instead of reusing one shuffle.
    pruning_guard = F.max(F.hash("*")).alias("_every_column")
    aliased_aggs = [agg.alias(name) for name, agg in aggs.items()]
    scalar_subquery = summary_df.agg(struct(*aliased_aggs, pruning_guard)).scalar()
    return summary_df.withColumn("_overall", scalar_subquery).select(
        *summary_df.columns, *[f"_overall.{name}" for name in aggs]
    )


def combine_aggregates(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine one-row aggregates with different columns into one row."""
    # After the union, each column has at most one non-null value. Inputs are computed concurrently.
    unioned_df = union_by_name(*single_row_dfs)
    return unioned_df.agg(*[F.max(name).alias(name) for name in unioned_df.columns])


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
