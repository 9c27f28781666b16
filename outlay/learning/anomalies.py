"""Rank payments by how anomalous they are relative to their supplier and category baselines.

A line's anomaly score is the sum of three surprisal terms, each on a log-likelihood scale:

* **amount**: the deviation of its log amount from the supplier's mean, relative to the spread;
* **timing**: how rarely the supplier is paid on that weekday, and the category in that month;
* **coding**: how much rarer its expense type is for the supplier than the most frequent one.

Baselines are leave-one-out, so an outlier cannot mask itself by shifting its own baseline.
Supplier baselines shrink toward the category's, so a first payment is scored against its category.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofweek,
    desc,
    greatest,
    lit,
    log,
    log1p,
    month,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from outlay.plans.checkpoints import materialize
from outlay.plans.joins import join_on, lookup, skew_aware_lookup
from outlay.plans.ranking import with_global_row_number
from outlay.schema import CLEAN_COLUMNS

# Weight of the category prior, as a pseudo-count of supplier lines.
_CATEGORY_WEIGHT = 5

# Variance floor for log amounts, so that a small increase in a fixed fee is not an outlier.
_MIN_VARIANCE = 0.1**2

# Amounts have heavy tails: they are scored by a Student t with this many degrees of freedom.
_TAIL_DEGREES = 8

_SEASONAL_PERIODS = {"weekday": 7, "month": 12}


def score_unusual_payments(clean_df: DataFrame) -> DataFrame:
    """Add the three surprisal terms, their sum ``score``, the main ``reason`` and a rank."""
    features = {
        "size": log(F.abs("amount")),
        "weekday": dayofweek("payment_date"),
        "month": month("payment_date"),
    }
    surprisals = {
        "amount_surprise": _amount_surprisal(),
        "timing_surprise": _timing_surprisal(),
        "coding_surprise": log(col("own.commonest_coding") / col("same_coding")),
    }
    max_surprisal = greatest(*surprisals)
    reasons = [
        when(col(name) == max_surprisal, name.removesuffix("_surprise"))
        for name in surprisals
    ]
    scored_df = (
        _with_baseline_stats(materialize(clean_df.withColumns(features)))
        .withColumns(
            {name: F.round(zeroifnull(value), 3) for name, value in surprisals.items()}
        )
        .select(*CLEAN_COLUMNS, *surprisals)
        .withColumn("score", F.round(sum(map(col, surprisals)), 3))
        .withColumn("reason", when(max_surprisal > 0, coalesce(*reasons)))
    )
    return with_global_row_number(
        scored_df, [desc("score"), desc("amount"), xxhash64(*CLEAN_COLUMNS)]
    )


def _with_baseline_stats(lines_df: DataFrame) -> DataFrame:
    """Add aggregates for each line's supplier (``own``), its ``category``, and their pair."""
    stat_exprs = {
        "sized": "count(size)",
        "total": "sum(size)",
        "squares": "sum(size * size)",
        "dated": "count(payment_date)",
    }
    for period, length in _SEASONAL_PERIODS.items():
        stat_exprs |= {
            f"{period}{n}": f"count_if({period} = {n})" for n in range(1, length + 1)
        }
    aggs = [F.expr(expr).alias(name) for name, expr in stat_exprs.items()]
    pairs_df = materialize(
        lines_df.groupBy("supplier", "expense_type").agg(
            count("*").alias("same_coding"), *aggs
        )
    )

    sums = {name: F.sum(name).alias(name) for name in stat_exprs}
    supplier_stats = struct(
        F.max("same_coding").alias("commonest_coding"),
        *[total for name, total in sums.items() if not name.startswith("month")],
    )
    suppliers_df = pairs_df.groupBy("supplier").agg(supplier_stats.alias("own"))
    categories_df = pairs_df.groupBy("expense_type").agg(
        struct(*sums.values()).alias("category")
    )
    baselines_df = join_on(pairs_df.drop(*stat_exprs), suppliers_df, ["supplier"])
    lines_df = skew_aware_lookup(lines_df, baselines_df, ["supplier", "expense_type"])
    return lookup(lines_df, categories_df, ["expense_type"])


def _amount_surprisal() -> Column:
    log_amount = col("size")

    def leave_one_out_mean(stat: str, value: Column) -> Column:
        supplier_sum = col("own")[stat] - value
        supplier_count = col("own.sized") - 1
        category_mean = try_divide(
            col("category")[stat] - value, col("category.sized") - 1
        )
        smoothed_mean = (supplier_sum + _CATEGORY_WEIGHT * category_mean) / (
            supplier_count + _CATEGORY_WEIGHT
        )
        return coalesce(smoothed_mean, try_divide(supplier_sum, supplier_count))

    mean = leave_one_out_mean("total", log_amount)
    variance = leave_one_out_mean("squares", log_amount * log_amount) - mean * mean
    squared_z_score = (log_amount - mean) ** 2 / greatest(variance, lit(_MIN_VARIANCE))
    return (_TAIL_DEGREES + 1) / 2 * log1p(squared_z_score / _TAIL_DEGREES)


def _timing_surprisal() -> Column:
    """Score how much rarer the line's weekday and month are than under a uniform distribution."""

    def leave_one_out_frequency(
        baseline: str, period: str, prior: Column | float, weight: int
    ) -> Column:
        counts = ", ".join(
            f"{baseline}.{period}{n}" for n in range(1, _SEASONAL_PERIODS[period] + 1)
        )
        match_count = F.expr(f"element_at(array({counts}), {period})")
        return (match_count - 1 + weight * prior) / (
            col(f"{baseline}.dated") - 1 + weight
        )

    frequencies = {
        period: leave_one_out_frequency("category", period, 1 / length, length)
        for period, length in _SEASONAL_PERIODS.items()
    }
    frequencies["weekday"] = leave_one_out_frequency(
        "own", "weekday", frequencies["weekday"], _CATEGORY_WEIGHT
    )
    return sum(
        greatest(-log(frequencies[period] * length), lit(0.0))
        for period, length in _SEASONAL_PERIODS.items()
    )
