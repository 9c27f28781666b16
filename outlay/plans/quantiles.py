"""Exact quantiles of positive amounts per group, without sorting the groups."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, when

from outlay.plans.joins import lookup

# Each bucket has a relative width of about 0.1%; about 42,000 buckets cover every valid amount.
_BUCKETS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame, per: Sequence[str], amount: str, **quantiles: Fraction
) -> DataFrame:
    """Return one row per group, with quantile q as the ``ceil(q * n)``-th smallest of n amounts.

    The first pass builds a fine-grained logarithmic histogram to locate the bucket containing each
    target rank. The second pass sorts only the distinct amounts in those buckets. Both shuffle
    counts rather than rows, so one huge group costs no more than many small ones.
    """

    def reaches_quantile(rank_col: str, quantile: Fraction) -> Column:
        return col(rank_col) * quantile.denominator >= col("_size") * quantile.numerator

    bucket = floor(log(amount) * _BUCKETS_PER_LOG_UNIT).alias("_bucket")
    bucketed_df = df.select(*per, amount, bucket)
    group_window = Window.partitionBy(*per)
    cumulative_count = F.sum("count").over(group_window.orderBy("_bucket"))
    contains_quantile = [
        reaches_quantile("_through", q) & ~reaches_quantile("_before", q)
        for q in quantiles.values()
    ]
    target_buckets_df = (
        bucketed_df.groupBy(*per, "_bucket")
        .count()
        .withColumns(
            {
                "_before": cumulative_count - col("count"),
                "_through": cumulative_count,
                "_size": F.sum("count").over(group_window),
            }
        )
        .filter(reduce(or_, contains_quantile))
        .select(*per, "_bucket", "_before", "_size")
    )
    bucket_window = Window.partitionBy(*per, "_bucket").orderBy(amount)
    return (
        lookup(bucketed_df, target_buckets_df, [*per, "_bucket"], "inner")
        .groupBy(*target_buckets_df.columns, amount)
        .count()
        .withColumn("_through", col("_before") + F.sum("count").over(bucket_window))
        .groupBy(*per)
        .agg(
            *[
                F.min(when(reaches_quantile("_through", q), col(amount))).alias(name)
                for name, q in quantiles.items()
            ]
        )
    )
