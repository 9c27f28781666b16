"""Supplier spend changes, post code changes and joint purchasing opportunities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    regexp_replace,
    struct,
    upper,
    when,
    year,
)

from outlay.functions.money import percentage, to_pounds, to_pounds_or_zero
from outlay.functions.text import has_text
from outlay.operators.spend import aggregate_spend_by, spend_aggs
from outlay.plans.checkpoints import materialize
from outlay.plans.joins import join_on
from outlay.plans.totals import with_global_aggregates


def spend_change_causes(clean_df: DataFrame, by: str = "expense_type") -> DataFrame:
    """Break down each category's spend change from the prior calendar year by supplier activity.

    Each supplier's change within a category is classified as ``started``, ``stopped``, ``grown`` or
    ``shrunk``; the four sum to ``spend - prior_spend``. Null suppliers are treated as one supplier.
    Rows without a date or amount are excluded. The ledger's first year is omitted from the result.
    """
    priced_df = clean_df.dropna(subset=["payment_date", "amount"])
    stack_years_expr = (
        "stack(2, year, spend, NULL, year + 1, NULL, spend) AS (year, spend, prior)"
    )
    supplier_spend_df = (
        aggregate_spend_by(
            priced_df, by, "supplier", year("payment_date").alias("year")
        )
        .selectExpr(by, "supplier", stack_years_expr)
        .groupBy(by, "supplier", "year")
        .agg(F.max("spend").alias("spend"), F.max("prior").alias("prior"))
    )
    spend = col("spend")
    prior_spend = col("prior")
    measures = {
        "prior_spend": prior_spend,
        "started": when(prior_spend.isNull(), spend),
        "stopped": when(spend.isNull(), -prior_spend),
        "grown": when(spend > prior_spend, spend - prior_spend),
        "shrunk": when(spend < prior_spend, spend - prior_spend),
        "spend": spend,
    }
    yearly_df = supplier_spend_df.groupBy(by, "year").agg(
        *[
            to_pounds_or_zero(F.sum(measure)).alias(name)
            for name, measure in measures.items()
        ]
    )
    return (
        with_global_aggregates(
            yearly_df, first_year=F.min("year"), after_last_year=F.max("year")
        )
        .filter("year > first_year AND year < after_last_year")
        .select(yearly_df.columns)
    )


def joint_buying(clean_df: DataFrame, min_areas: int = 3) -> DataFrame:
    """Return vendor and expense type pairs used by at least ``min_areas`` expense areas.

    These purchases could be consolidated under one contract. ``lead_area`` is the area with the
    highest spend, with ties broken by name. Credits and rows without a supplier, expense type or
    area are excluded.
    """
    has_keys = (
        has_text("supplier") & has_text("expense_type") & has_text("expense_area")
    )
    purchases_df = clean_df.filter(
        has_keys & expr("upper(supplier_type) = 'VENDOR' AND amount > 0")
    )
    lead_area = F.min(struct(-col("spend"), "expense_area"))
    return (
        aggregate_spend_by(purchases_df, "supplier", "expense_type", "expense_area")
        .groupBy("supplier", "expense_type")
        .agg(
            count("*").alias("areas"),
            F.sum("txns").alias("txns"),
            to_pounds(F.sum("spend")).alias("spend"),
            lead_area["expense_area"].alias("lead_area"),
            percentage(F.max("spend"), F.sum("spend")).alias("lead_pct"),
        )
        .filter(col("areas") >= min_areas)
    )


def post_code_changes(clean_df: DataFrame, min_known_days: int = 365) -> DataFrame:
    """Return post codes first seen at least ``min_known_days`` after a supplier's earliest one.

    New details for an established payee can indicate payment diversion and should be reviewed.
    Post codes are normalized to uppercase alphanumerics before comparison. Rows without a
    supplier, date or post code are excluded.
    """
    normalized_post_code = upper(
        regexp_replace("supplier_post_code", "[^A-Za-z0-9]+", "")
    )
    post_codes_df = materialize(
        clean_df.withColumn("post_code", normalized_post_code)
        .filter(
            has_text("supplier")
            & has_text("post_code")
            & col("payment_date").isNotNull()
        )
        .groupBy("supplier", "post_code")
        .agg(F.min("payment_date").alias("first_payment"), *spend_aggs())
    )
    first_seen_df = post_codes_df.groupBy("supplier").agg(
        F.min("first_payment").alias("known_since")
    )
    return (
        join_on(post_codes_df, first_seen_df, ["supplier"])
        .filter(datediff("first_payment", "known_since") >= min_known_days)
        .withColumn("spend", to_pounds("spend"))
        .select(
            "supplier", "post_code", "known_since", "first_payment", "txns", "spend"
        )
    )
