"""Estimates from fixed-size sketches, for ledgers too large to profile exactly at every load."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from outlay.functions.columns import column
from outlay.functions.dates import month_index
from outlay.operators.profiling import get_data_columns

# 2^14 HyperLogLog registers give a standard error of 0.8% at 8 to 16 KB per sketch.
_HLL_PRECISION = 14

# Whole-table sketches are pre-merged by this many tasks, so the final merge stays small
# regardless of the number of input partitions.
_MERGE_FAN_IN = 256


def approx_column_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    names = get_data_columns(df)
    partial_aggs = [
        struct(
            count(column(name)).alias("values"), _hll_sketch_agg(name).alias("sketch")
        )
        for name in names
    ]
    partial_sketches = df.groupBy(_merge_group()).agg(
        array(*partial_aggs).alias("columns")
    )
    merge_aggs = [
        struct(
            lit(name).alias("column_name"),
            expr(f"zeroifnull(sum(columns[{index}].values)) non_null"),
            expr(
                f"hll_sketch_estimate(hll_union_agg(columns[{index}].sketch)) approx_distinct"
            ),
        )
        for index, name in enumerate(names)
    ]
    return partial_sketches.agg(array(*merge_aggs).alias("columns")).select(
        inline("columns")
    )


def approx_amount_quantiles(
    clean: DataFrame,
    by: str = "expense_type",
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate amount percentiles per category, with relative rank error up to ``1 / accuracy``."""
    estimates = percentile_approx(
        col("amount").cast("double"), [p / 100 for p in percentiles], accuracy
    )
    return (
        clean.filter("amount IS NOT NULL")
        .groupBy(by)
        .agg(
            count("*").alias("txns"),
            *[estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)],
        )
    )


def approx_frequent_suppliers(
    standardized: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find suppliers with more than ``min_share`` of the rows, without shuffling by supplier.

    The frequent-items sketch's error is below ``min_share / 20``, so there are no false negatives
    and no supplier with a share below ``0.8 * min_share`` is returned.
    """
    max_tracked = math.ceil(60 / min_share)
    share_cutoff = 0.9 * min_share
    k = math.ceil(1 / (0.8 * min_share))
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        standardized.filter("supplier IS NOT NULL")
        .groupBy(_merge_group())
        .agg(
            count("*").alias("lines"),
            expr(f"approx_top_k_accumulate(supplier, {max_tracked})").alias("sketch"),
        )
        # Spark cannot combine zero sketches. A grouping key makes empty input return no rows.
        .groupBy((col("lines") > 0).alias("has_lines"))
        .agg(F.sum("lines").alias("lines"), expr(top_k_sql).alias("leaders"))
        .select("lines", inline("leaders").alias("supplier", "approx_txns"))
        .filter(col("approx_txns") >= share_cutoff * col("lines"))
        .drop("lines")
    )


def approx_supplier_reach(
    df: DataFrame, by: str = "expense_area", months: int = 12
) -> DataFrame:
    """Estimate distinct suppliers per ``by`` group for each month and its trailing ``months``.

    The trailing count merges monthly sketches, so rows are not reprocessed for every window.
    Duplicates do not affect a distinct count, so the input can be standardized or clean rows.
    """
    month_window = Window.partitionBy(by).orderBy(month_index("payment_month"))
    trailing_sketch = hll_union_agg("sketch").over(
        month_window.rangeBetween(1 - months, 0)
    )
    return (
        df.dropna(subset=["payment_date", "supplier"])
        .groupBy(by, "payment_month")
        .agg(_hll_sketch_agg("supplier").alias("sketch"))
        .select(
            by,
            "payment_month",
            hll_sketch_estimate("sketch").alias("month_suppliers"),
            hll_sketch_estimate(trailing_sketch).alias("trailing_suppliers"),
        )
    )


def _hll_sketch_agg(column_name: str) -> Column:
    # Hash values first so that empty strings, which the sketch would skip, are counted.
    value = column(column_name)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_PRECISION)


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_FAN_IN).alias("merge_group")
