"""Completeness and timeliness checks: missing months, missing files and late-arriving lines.

Publisher and publication month are parsed from file names of the form ``<publisher>_<yyyy-MM>...``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lead,
    lit,
    median,
    nullifzero,
    sequence,
    substring_index,
    when,
    zeroifnull,
)

from outlay.functions.dates import file_month, month_bucket, month_index, parse_date
from outlay.functions.money import parse_money, percentage, to_pounds
from outlay.functions.text import has_text
from outlay.operators.cleaning import LINE_KEY_COLUMNS, standardize
from outlay.plans.totals import union_by_name, with_global_aggregates


def period_completeness(
    raw: DataFrame,
    date_column: str = "date_of_payment",
    expected: Sequence[date] = (),
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Classify each month as missing, low, high or ok by its row count relative to the median.

    The period runs from the first payment to the last and is extended to include the ``expected``
    dates, so that missing months at either end are reported.
    """
    expected_dates = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(expected)).cast("array<date>")).alias("date")
    )
    payment_dates = raw.select(
        parse_date(date_column).alias("date"), lit(1).alias("line")
    )
    monthly_counts = (
        (union_by_name(payment_dates, expected_dates) if expected else payment_dates)
        .groupBy(month_bucket("date").alias("month"))
        .agg(count("line").alias("rows"))
    )
    row_count = col("rows")
    median_rows = col("usual_rows")
    status = (
        when(row_count == 0, "missing")
        .when(row_count < min_ratio * median_rows, "low")
        .when(row_count > max_ratio * median_rows, "high")
        .otherwise("ok")
    )
    return _fill_calendar(monthly_counts).select(
        "month", "rows", status.alias("status")
    )


def missing_monthly_files(raw: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Return months where a publisher's row count is zero or below ``min_ratio`` of its median."""
    monthly_counts = (
        raw.groupBy("filename")
        .count()
        .groupBy(_publisher().alias("publisher"), file_month("filename").alias("month"))
        .agg(F.sum("count").alias("rows"))
    )
    return (
        _fill_calendar(monthly_counts, per=["publisher"])
        .filter(col("rows") < min_ratio * col("usual_rows"))
        .withColumn("status", when(col("rows") == 0, "missing").otherwise("short"))
    )


def publication_lag(raw: DataFrame) -> DataFrame:
    """Aggregate row count and spend by the lag in months from payment to publication.

    This shows how long a month's data remains incomplete.
    """
    lag = month_index(file_month("filename")) - month_index(
        parse_date("date_of_payment")
    )
    totals_by_lag = raw.groupBy(lag.alias("lag_months")).agg(
        count("*").alias("rows"), to_pounds(F.sum(parse_money("amount"))).alias("spend")
    )
    return with_global_aggregates(totals_by_lag, total=F.sum("rows")).select(
        *totals_by_lag.columns, percentage("rows", "total").alias("share_pct")
    )


def publisher_quality(raw: DataFrame) -> DataFrame:
    """Return file counts, row counts and data quality metrics for each publisher.

    ``bad_rows`` failed to parse. Among the valid rows, ``repeated_rows`` duplicate a line from the
    same publisher, ``incomplete_rows`` lack a date, amount or supplier, and ``late_rows`` were
    published after their payment month.
    """
    raw = raw.withColumns(
        {"publisher": _publisher(), "published": file_month("filename")}
    )
    publisher_totals = raw.groupBy("publisher").agg(
        count_distinct("filename").alias("files"), count("*").alias("rows")
    )
    is_late = col("published") > col("payment_month")
    is_complete = has_text("supplier") & expr(
        "payment_date IS NOT NULL AND amount IS NOT NULL"
    )
    valid_row_stats = (
        standardize(raw, "publisher", "published")
        .groupBy("publisher", *LINE_KEY_COLUMNS)
        .agg(count("*").alias("copies"), count_if(is_late).alias("late"))
        .groupBy("publisher")
        .agg(
            F.sum("copies").alias("readable_rows"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            F.sum(when(~is_complete, col("copies"))).alias("incomplete_rows"),
            F.sum("late").alias("late_rows"),
        )
    )
    quality_metrics = (
        "rows - readable_rows AS bad_rows",
        "repeated_rows",
        "incomplete_rows",
        "late_rows",
    )
    return (
        publisher_totals.join(valid_row_stats, "publisher", "left")
        .fillna(0)
        .selectExpr(*publisher_totals.columns, *quality_metrics)
    )


def _publisher() -> Column:
    return substring_index("filename", "_", 1)


def _fill_calendar(monthly_counts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Fill gaps between months with zero counts and add ``usual_rows``, the median nonzero count.

    Each window partition holds at most one row per calendar month, regardless of ledger size.
    """
    window = Window.partitionBy(*per)
    months_to_next = month_index(
        lead("month").over(window.orderBy("month"))
    ) - month_index("month")
    median_rows = median(nullifzero("rows")).over(window)
    return (
        monthly_counts.filter("month IS NOT NULL")
        .withColumns({"usual_rows": median_rows, "gap": zeroifnull(months_to_next - 1)})
        .withColumn("step", explode(sequence(lit(0), "gap")))
        .select(
            *per,
            add_months("month", "step").alias("month"),
            when(col("step") == 0, col("rows")).otherwise(0).alias("rows"),
            "usual_rows",
        )
    )
