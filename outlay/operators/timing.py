"""Spend over time: monthly spikes, year-end surges and year-over-year change.

Every operator aggregates by month first, so the data that is then collected or windowed is bounded
by the number of months rather than the size of the ledger.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    get,
    month,
    sort_array,
    try_divide,
    when,
)

from outlay.functions.dates import MARCH, fiscal_year, month_index
from outlay.functions.money import (
    decimal_literal,
    millions,
    percentage,
    to_pounds,
    to_pounds_or_zero,
)
from outlay.operators.spend import spend_rollup_aggs, aggregate_spend_by
from outlay.plans.checkpoints import materialize
from outlay.plans.joins import lookup
from outlay.plans.ranking import top
from outlay.plans.totals import with_global_aggregates


def spend_spikes(clean_df: DataFrame, factor: float = 1.25) -> DataFrame:
    """Classify each month as ``normal`` or a spike (at least ``factor`` times the median spend).

    A spike is ``broad`` if the transaction count also reaches ``factor`` times its median, which is
    a budgeting concern. It is ``lumpy`` if a few large payments cause it, which is an approval
    control concern.
    """
    monthly_df = aggregate_spend_by(
        clean_df.filter("payment_date IS NOT NULL"), "payment_month"
    )
    return _classify_months(monthly_df, factor).select(
        "payment_month", millions("spend").alias("spend_m"), "txns", "kind"
    )


def spike_contributors(
    clean_df: DataFrame, factor: float = 1.25, n: int = 5
) -> DataFrame:
    """Return each spike's top ``n`` suppliers by spend above their mean for all other months."""
    supplier_months_df = materialize(
        aggregate_spend_by(
            clean_df.filter("payment_date IS NOT NULL"), "payment_month", "supplier"
        )
    )
    monthly_df = _classify_months(
        supplier_months_df.groupBy("payment_month").agg(*spend_rollup_aggs()), factor
    )
    spikes_df = monthly_df.filter("kind != 'normal'").select(
        "payment_month", "kind", "months"
    )
    other_spend = F.sum("spend").over(Window.partitionBy("supplier")) - col("spend")
    num_other_months = col("months") - 1
    # Scaling the excess by the number of other months preserves the ranking and keeps it exact.
    scaled_excess = col("spend") * num_other_months.cast("decimal(6,0)") - col(
        "elsewhere"
    )
    spike_spend_df = lookup(
        supplier_months_df.withColumn("elsewhere", other_spend),
        spikes_df,
        ["payment_month"],
        "inner",
    )
    order_by = [scaled_excess.desc(), asc_nulls_last("supplier")]
    return top(
        spike_spend_df.filter(scaled_excess > 0), order_by, n, per=["payment_month"]
    ).select(
        "payment_month",
        "kind",
        "position",
        "supplier",
        "txns",
        to_pounds("spend").alias("spend"),
        (to_pounds(scaled_excess) / num_other_months).alias("excess_spend"),
    )


def year_end_surge(clean_df: DataFrame, by: str = "expense_area") -> DataFrame:
    """Compare March spend with the mean of the other active months, per group and fiscal year."""
    is_march = month("payment_month") == MARCH
    march_spend = to_pounds_or_zero(F.sum(when(is_march, col("spend"))))
    other_spend = to_pounds(F.sum(when(~is_march, col("spend"))))
    baseline_spend = try_divide(other_spend, count_if(~is_march))
    is_comparable = (count_if(is_march) > 0) & (baseline_spend > 0)
    return (
        aggregate_spend_by(
            clean_df.filter("payment_date IS NOT NULL"), by, "payment_month"
        )
        .groupBy(by, fiscal_year("payment_month").alias("fiscal_year"))
        .agg(
            F.sum("txns").alias("txns"),
            to_pounds_or_zero(F.sum("spend")).alias("spend"),
            F.sum(when(is_march, col("txns")).otherwise(0)).alias("march_txns"),
            march_spend.alias("march_spend"),
            when(is_comparable, try_divide(march_spend, baseline_spend)).alias(
                "surge_ratio"
            ),
        )
    )


def year_over_year(clean_df: DataFrame, by: str = "expense_area") -> DataFrame:
    """Return each group's monthly spend, year-over-year change and fiscal year-to-date total."""
    monthly_df = aggregate_spend_by(
        clean_df.dropna(subset=["payment_date", "amount"]), by, "payment_month"
    )
    # Use a range frame rather than a row frame so that missing months don't shift the comparison.
    month_window = Window.partitionBy(by).orderBy(month_index("payment_month"))
    prior_year_window = month_window.rangeBetween(-12, -12)
    ytd_window = Window.partitionBy(by, fiscal_year("payment_month")).orderBy(
        "payment_month"
    )
    spend = col("spend")
    prior_spend = col("prior")
    return monthly_df.withColumn("prior", F.max(spend).over(prior_year_window)).select(
        by,
        "payment_month",
        to_pounds(spend).alias("spend"),
        to_pounds(prior_spend).alias("prior_spend"),
        when(prior_spend > 0, percentage(spend - prior_spend, prior_spend)).alias(
            "change_pct"
        ),
        to_pounds(F.sum(spend).over(ytd_window)).alias("fiscal_ytd_spend"),
    )


def _classify_months(monthly_df: DataFrame, factor: float) -> DataFrame:
    """Add each month's spike classification (``kind``) and the total month count (``months``)."""

    def is_spike(measure: str) -> Column:
        return col(measure) * 2 >= col(f"middle_{measure}") * decimal_literal(factor)

    kind = when(is_spike("spend") & is_spike("txns"), "broad").when(
        is_spike("spend"), "lumpy"
    )
    return with_global_aggregates(
        monthly_df.select("payment_month", "spend", "txns"),
        months=count("*"),
        middle_spend=_twice_median("spend"),
        middle_txns=_twice_median("txns"),
    ).withColumn("kind", kind.otherwise("normal"))


def _twice_median(measure: str) -> Column:
    """Sum the two middle values. Unlike Spark's median, this keeps decimals exact."""
    sorted_values = sort_array(collect_list(measure))
    n = count(measure)
    return get(sorted_values, ((n - 1) / 2).cast("int")) + get(
        sorted_values, (n / 2).cast("int")
    )
