"""Recurring payment detection: the same amount paid to the same supplier in multiple months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    expr,
    get,
    greatest,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from outlay.functions.dates import month_index
from outlay.functions.money import to_pounds
from outlay.functions.text import has_text


def recurring_payments(clean: DataFrame, min_months: int = 3) -> DataFrame:
    """Return the (supplier, amount) pairs paid in at least ``min_months`` distinct months.

    ``usual_gap`` is the median interval between payment months (1 is monthly, 3 is quarterly), and
    ``longest_run`` is the longest streak of consecutive months. Each group collects only distinct
    months, so the array size is bounded by the date range regardless of the row count.
    """
    payments = clean.filter(
        has_text("supplier") & expr("amount > 0 AND payment_month IS NOT NULL")
    )
    groups = payments.groupBy("supplier", "amount").agg(
        count("*").alias("txns"),
        to_pounds(F.sum("amount")).alias("spend"),
        F.min("payment_month").alias("first_month"),
        F.max("payment_month").alias("last_month"),
        sort_array(collect_set(month_index("payment_month"))).alias("numbers"),
    )
    month_indices = col("numbers")
    gaps = transform(
        F.slice(month_indices, 2, size(month_indices)),
        lambda month, i: month - month_indices[i],
    )
    return groups.filter(size(month_indices) >= min_months).select(
        "supplier",
        "amount",
        "txns",
        "spend",
        size(month_indices).cast("long").alias("months"),
        "first_month",
        "last_month",
        _median(sort_array(gaps)).alias("usual_gap"),
        _longest_streak(gaps).cast("long").alias("longest_run"),
    )


def _median(sorted_values: Column) -> Column:
    lower, upper = (
        get(sorted_values, shiftright(size(sorted_values) - offset, 1))
        for offset in (1, 0)
    )
    return (lower + upper) / 2


def _longest_streak(gaps: Column) -> Column:
    def build_state(current: Column, longest: Column) -> Column:
        return struct(
            current.alias("current"), greatest(current, longest).alias("longest")
        )

    def update_streak(acc: Column, gap: Column) -> Column:
        return build_state(
            when(gap == 1, acc["current"] + 1).otherwise(1), acc["longest"]
        )

    return aggregate(gaps, build_state(lit(1), lit(1)), update_streak)["longest"]
