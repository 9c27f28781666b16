"""Per-supplier scorecards and yearly supplier turnover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    lag,
    lead,
    struct,
    unix_date,
    when,
)

from outlay.functions.money import to_pounds, to_pounds_or_zero
from outlay.functions.text import has_text
from outlay.operators.spend import aggregate_spend_by


def supplier_scorecard(clean_df: DataFrame) -> DataFrame:
    """Return each supplier's spend, activity, main expense type and latest post code.

    Grouping sets aggregate each supplier's rows by month, by expense type and by post code. A
    second aggregation derives every metric from those subtotals, avoiding joins and windows.
    """
    dimensions = ("payment_month", "expense_type", "supplier_post_code")
    subtotals_df = (
        clean_df.filter("supplier IS NOT NULL")
        .groupingSets(
            [["supplier", dim] for dim in dimensions], "supplier", *dimensions
        )
        .agg(
            (grouping("payment_month") == 0).alias("by_month"),
            count("*").alias("txns"),
            F.sum("amount").alias("spend"),
            F.max("amount").alias("largest"),
            F.min("payment_date").alias("first"),
            F.max("payment_date").alias("last"),
        )
    )
    is_monthly = col("by_month")
    spend = col("spend")
    expense_type_sort_key = when(
        has_text("expense_type") & spend.isNotNull(), struct(-spend, "expense_type")
    )
    post_code_sort_key = when(
        has_text("supplier_post_code") & col("last").isNotNull(),
        struct(-unix_date("last"), "supplier_post_code"),
    )
    return subtotals_df.groupBy("supplier").agg(
        F.sum(when(is_monthly, col("txns"))).alias("txns"),
        to_pounds(F.sum(when(is_monthly, spend))).alias("spend"),
        F.max("largest").alias("largest_amount"),
        F.min("first").alias("first_payment"),
        F.max("last").alias("last_payment"),
        count("payment_month").alias("active_months"),
        F.min(expense_type_sort_key)["expense_type"].alias("main_expense_type"),
        F.min(post_code_sort_key)["supplier_post_code"].alias("latest_post_code"),
    )


def supplier_turnover(clean_df: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed suppliers for each calendar year."""
    dated_df = clean_df.filter(has_text("supplier") & col("payment_date").isNotNull())
    year = col("year")
    supplier_window = Window.partitionBy("supplier").orderBy("year")
    prev_year = lag(year).over(supplier_window)
    next_year = lead(year).over(supplier_window)
    status = when(prev_year.isNull(), "new").when(prev_year == year - 1, "retained")
    events_df = (
        aggregate_spend_by(dated_df, "supplier", F.year("payment_date").alias("year"))
        .select(
            "year",
            "spend",
            status.otherwise("returning").alias("status"),
            when(~next_year.eqNullSafe(year + 1), "lapsed").alias("next_status"),
        )
        .selectExpr(
            "stack(2, year, status, year + 1, next_status) AS (year, status)", "spend"
        )
    )
    status = col("status")
    return (
        events_df.groupBy("year")
        .agg(
            count_if(status != "lapsed").alias("active_suppliers"),
            *[
                count_if(status == name).alias(f"{name}_suppliers")
                for name in ("new", "retained", "returning", "lapsed")
            ],
            to_pounds_or_zero(F.sum(when(status == "new", col("spend")))).alias(
                "new_spend"
            ),
        )
        .filter("active_suppliers > 0")
    )
