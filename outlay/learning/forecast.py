"""Forecast twelve months of spend from each category's recent level, plus trend and seasonality.

A few very large payments make per-category monthly totals noisy. Growth and most of the
seasonality, including the year-end peak, are therefore estimated from the whole ledger. Months are
indexed by their ``offset`` from the first forecast month, so historical offsets are negative.
"""

import math
from collections import defaultdict
from datetime import date
from statistics import fmean, median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    pmod,
    split,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from outlay.functions.dates import month_index
from outlay.functions.money import to_pounds, to_pounds_or_zero
from outlay.operators.spend import aggregate_spend_by
from outlay.plans.checkpoints import materialize

# Weight of each year relative to the following year.
_YEARLY_DECAY = 0.25

# Forecast weight given to the category's own spend in the same month of earlier years.
_CATEGORY_SEASONALITY_WEIGHT = 0.3


class _MonthStats(NamedTuple):
    """Total ledger spend in a past month, and a completeness weight (``trust``) from 0 to 1."""

    spend: float
    trust: float


def forecast_monthly_spend(
    clean_df: DataFrame,
    start: date,
    by: str = "supplier_type",
    completeness_threshold: float = 0.5,
    max_growth: float = 0.1,
) -> DataFrame:
    """Return forecast and actual spend for twelve months, beginning with the month of ``start``.

    All earlier lines are used for training; a category with no history has no forecast. A month
    with under ``completeness_threshold`` of the same calendar month's line count in other years is
    treated as partially published and down-weighted by its shortfall. Yearly change in log spend
    is capped at ``max_growth``, since larger changes indicate publishers joining or leaving.
    """
    first_month = lit(start.replace(day=1))
    offset = col("offset")
    lines_df = clean_df.dropna(subset=["payment_date", "amount"])
    months_after_start = month_index("payment_month") - month_index(first_month)
    monthly_df = materialize(
        aggregate_spend_by(lines_df, by, months_after_start.alias("offset"))
    )

    history = _collect_history(monthly_df, completeness_threshold)
    latest_year = max(history, default=0) // 12
    ages = {month: latest_year - month // 12 for month in history}
    weights = {
        month: history[month].trust * _YEARLY_DECAY ** ages[month] for month in history
    }
    # Expected weighted contribution of each past month at a forecast level of one pound.
    discount = _YEARLY_DECAY / (growth := _yearly_growth(history, max_growth))
    unit_weights = {
        month: history[month].trust * discount ** ages[month] / growth
        for month in history
    }

    weights_csv = ",".join(
        str(weights.get(-1 - n, 0.0)) for n in range(-min(history, default=-1))
    )
    weight = get(split(lit(weights_csv), ",").cast("array<double>"), -1 - offset)
    month_structs = [
        struct(
            add_months(first_month, horizon).alias("payment_month"),
            forecast.alias("forecast_spend"),
            to_pounds_or_zero(F.sum(when(offset == horizon, col("spend")))).alias(
                "actual_spend"
            ),
        )
        for horizon, forecast in enumerate(
            _forecast_columns(unit_weights, _seasonal_factors(history))
        )
    ]
    # Cast to decimal so that the weighted sums do not depend on row order.
    return (
        monthly_df.withColumn(
            "weighted", (to_pounds("spend") * weight).cast("decimal(38,12)")
        )
        .groupBy(by)
        .agg(F.min(offset).alias("earliest"), array(*month_structs).alias("year"))
        .filter("earliest < 0")
        .select(by, inline("year"))
    )


def _forecast_columns(
    unit_weights: dict[int, float], seasonality: list[float]
) -> list[Column]:
    """Build one aggregate per forecast month over a category's ``weighted`` monthly spend."""

    def estimate_level(condition: Column, total_weight: float) -> Column:
        total = to_pounds_or_zero(F.sum(when(condition, col("weighted"))))
        return try_divide(total, lit(float(total_weight)))

    level = estimate_level(
        lit(True),
        sum(unit_weights[month] * seasonality[month % 12] for month in unit_weights),
    )
    forecasts = []
    for horizon in range(12):
        baseline = zeroifnull(level * seasonality[horizon])
        month_weight = sum(
            unit_weights[month] for month in unit_weights if month % 12 == horizon
        )
        month_level = coalesce(
            estimate_level(pmod("offset", lit(12)) == horizon, month_weight), baseline
        )
        forecasts.append(
            baseline + _CATEGORY_SEASONALITY_WEIGHT * (month_level - baseline)
        )
    return forecasts


def _collect_history(
    monthly_df: DataFrame, completeness_threshold: float
) -> dict[int, _MonthStats]:
    """Collect stats for past months with data. The driver receives only one row per month."""
    totals = sorted(
        monthly_df.filter("offset < 0")
        .groupBy("offset")
        .agg(to_pounds(F.sum("spend")).alias("spend"), F.sum("txns").alias("txns"))
        .collect()
    )
    history = {}
    for calendar_month in range(12):
        month_rows = [row for row in totals if row.offset % 12 == calendar_month]
        for row in month_rows:
            median_txns = median(
                [other.txns for other in month_rows if other is not row] or [row.txns]
            )
            history[row.offset] = _MonthStats(
                row.spend, min(1, row.txns / median_txns / completeness_threshold) ** 2
            )
    return history


def _seasonal_factors(history: dict[int, _MonthStats]) -> list[float]:
    """Return twelve seasonal indices: each month's average ratio of spend to its year's mean."""
    stats_by_year = defaultdict(list)
    ratios = defaultdict(list)
    for month, stats in history.items():
        stats_by_year[month // 12].append(stats)
    for month, (spend, completeness) in history.items():
        if (year_mean := fmean(*zip(*stats_by_year[month // 12]))) > 0:
            # Down-weight years with few observed months, as their ratios are less reliable.
            ratios[month % 12].append(
                (spend / year_mean, completeness * len(stats_by_year[month // 12]))
            )
    return [
        fmean(*zip(*ratios[month])) if ratios[month] else 1.0 for month in range(12)
    ]


def _yearly_growth(history: dict[int, _MonthStats], max_growth: float) -> float:
    """Estimate the year-over-year growth factor, shrunk toward 1 according to its uncertainty."""
    pairs = [(curr, history.get(month - 12)) for month, curr in history.items()]
    pairs = [
        (curr, prev) for curr, prev in pairs if prev and min(curr.spend, prev.spend) > 0
    ]
    log_ratios = [math.log(curr.spend / prev.spend) for curr, prev in pairs]
    weights = [curr.trust * prev.trust for curr, prev in pairs]
    if sum(weights) < 6 or (mean := fmean(log_ratios, weights)) == 0:
        return 1.0
    variance_of_mean = fmean([(x - mean) ** 2 for x in log_ratios], weights) / (
        sum(weights) - 1
    )
    shrunk_mean = mean * max(0.0, 1 - variance_of_mean / mean**2)
    return math.exp(max(-max_growth, min(shrunk_mean, max_growth)))
