"""Audit checks that flag large, split, outlier, repeated and reversed payments."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    last,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from outlay.functions.money import decimal_literal, percentage, to_pounds
from outlay.functions.text import has_text
from outlay.operators.spend import spend_desc_order, aggregate_spend_by
from outlay.plans.checkpoints import materialize
from outlay.plans.joins import join_on, lookup
from outlay.plans.quantiles import exact_quantiles
from outlay.plans.ranking import with_running_totals, top
from outlay.plans.totals import union_by_name, with_global_aggregates

# The rows of a split payment share these keys and together form one transaction.
TRANSACTION_KEYS = ("payment_date", "supplier", "transaction_number")

# Offices must publish transactions at or above this amount in pounds.
PUBLICATION_THRESHOLD = 25_000

# Inclusive lower bound of each size band, in pounds.
SIZE_BANDS = {
    "under_25k": 0.01,
    "25k_to_100k": PUBLICATION_THRESHOLD,
    "100k_to_1m": 100_000,
    "1m_to_10m": 1_000_000,
    "10m_and_over": 10_000_000,
}

_PAYMENT_COLUMNS = ("supplier", "payment_date", "transaction_number", "amount")

# Keys for matching payments by supplier and amount, across all dates or on the same date.
_SUPPLIER_AMOUNT_KEYS = ("supplier", "amount")
_SUPPLIER_AMOUNT_DATE_KEYS = (*_SUPPLIER_AMOUNT_KEYS, "payment_date")


def big_ticket_payments(clean: DataFrame, n: int = 5) -> DataFrame:
    """Return each month's top ``n`` transactions and their shares, with split payments summed."""
    payments = clean.dropna(subset=["payment_date", "amount"])
    transactions = aggregate_spend_by(payments, "payment_month", *TRANSACTION_KEYS)
    top_transactions = top(
        transactions, spend_desc_order(*TRANSACTION_KEYS), n, per=["payment_month"]
    )
    monthly_totals = payments.groupBy("payment_month").agg(
        F.sum("amount").alias("month_spend")
    )
    return join_on(top_transactions, monthly_totals, ["payment_month"]).select(
        "payment_month",
        "position",
        *TRANSACTION_KEYS,
        "txns",
        to_pounds("spend").alias("spend"),
        percentage("spend", "month_spend").alias("month_share_pct"),
    )


def transaction_size_bands(
    clean: DataFrame, bands: Mapping[str, float] = SIZE_BANDS
) -> DataFrame:
    """Total transactions, rows and spend by size band, using ``non_positive`` below all bands."""
    bands_desc = sorted(bands, key=bands.get, reverse=True)
    band_cases = [
        when(col("spend") >= decimal_literal(bands[name]), name) for name in bands_desc
    ]
    by_band = (
        aggregate_spend_by(clean.filter("amount IS NOT NULL"), *TRANSACTION_KEYS)
        .groupBy(coalesce(*band_cases, lit("non_positive")).alias("band"))
        .agg(
            count("*").alias("transactions"),
            F.sum("txns").alias("txns"),
            F.sum("spend").alias("spend"),
        )
    )
    return with_global_aggregates(by_band, total=F.sum("spend")).select(
        "band",
        "transactions",
        "txns",
        to_pounds("spend").alias("spend"),
        percentage("spend", "total").alias("share_pct"),
    )


def threshold_splitting(
    clean: DataFrame, threshold: float = PUBLICATION_THRESHOLD, days: int = 7
) -> DataFrame:
    """Find purchases that may have been split to keep each transaction under ``threshold``.

    Returns one row per expense area, supplier and date where the below-threshold transactions on
    that date and in the preceding ``days`` days sum to at least the threshold.
    """
    area_supplier_keys = ("expense_area", "supplier")
    payments = clean.filter(has_text("supplier") & col("payment_date").isNotNull())
    date_window = Window.partitionBy(*area_supplier_keys).orderBy(
        unix_date("payment_date")
    )
    trailing_window = date_window.rangeBetween(-days, 0)
    return (
        aggregate_spend_by(payments, "expense_area", *TRANSACTION_KEYS)
        .filter((col("spend") > 0) & (col("spend") < decimal_literal(threshold)))
        .groupBy(*area_supplier_keys, "payment_date")
        .agg(count("*").alias("transactions"), F.sum("spend").alias("spend"))
        .withColumns(
            {
                name: F.sum(name).over(trailing_window)
                for name in ("transactions", "spend")
            }
        )
        .filter(col("spend") >= decimal_literal(threshold))
        .withColumn("spend", to_pounds("spend"))
    )


def amount_outliers(
    clean: DataFrame, by: str = "expense_type", iqr_multiplier: float = 3
) -> DataFrame:
    """Return payments above ``Q3 + iqr_multiplier * IQR`` for their category."""
    payments = materialize(clean.filter("amount > 0").select(by, *_PAYMENT_COLUMNS))
    quartiles = exact_quantiles(
        payments, [by], "amount", q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    q1, q3 = col("q1"), col("q3")
    return lookup(payments, quartiles, [by]).filter(
        col("amount") > q3 + decimal_literal(iqr_multiplier) * (q3 - q1)
    )


def repeat_payments(clean: DataFrame, days: int = 7) -> DataFrame:
    """Find repeats of a supplier and amount within ``days`` under a different transaction number.

    ``earlier_payments`` counts the prior matches; same-day ties are ordered by transaction number.
    To avoid a self-join, it is computed as the payments on preceding days, minus those with the
    same transaction number, plus the earlier payments on the same day.
    """
    payments = materialize(
        clean.filter(has_text("supplier") & (col("amount") > 0))
        .select(*_SUPPLIER_AMOUNT_DATE_KEYS, "transaction_number")
        .dropna()
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar day.
    epoch_day = unix_date("payment_date")
    daily_window = Window.partitionBy(*_SUPPLIER_AMOUNT_KEYS).orderBy(epoch_day)
    txn_window = Window.partitionBy(
        *_SUPPLIER_AMOUNT_KEYS, "transaction_number"
    ).orderBy(epoch_day)
    candidate_days = (
        payments.groupBy(*_SUPPLIER_AMOUNT_DATE_KEYS)
        .count()
        .select(
            *_SUPPLIER_AMOUNT_DATE_KEYS,
            zeroifnull(F.sum("count").over(daily_window.rangeBetween(-days, -1))).alias(
                "days_before"
            ),
            F.sum("count").over(daily_window.rangeBetween(-days, days)).alias("nearby"),
        )
        .filter("nearby > 1")
    )
    candidates = lookup(payments, candidate_days, _SUPPLIER_AMOUNT_DATE_KEYS, "inner")
    ranked = with_running_totals(
        candidates,
        [col("transaction_number")],
        _SUPPLIER_AMOUNT_DATE_KEYS,
        place=lit(1),
    )
    prior_same_txn_count = count("*").over(txn_window.rangeBetween(-days, -1))
    earlier_payments = (
        col("days_before") - prior_same_txn_count + col("place") - 1
    ).alias("earlier_payments")
    return ranked.select(*payments.columns, earlier_payments).filter(
        "earlier_payments > 0"
    )


def match_credits(clean: DataFrame) -> DataFrame:
    """Match each credit to the supplier's latest offsetting payment on or before its date.

    This as-of join avoids generating candidate pairs: payments and credits are each reduced to
    one row per day and unioned, then the last payment is forward-filled per supplier and amount.
    """
    credit_rows = materialize(clean.filter("amount < 0").select(*_PAYMENT_COLUMNS))
    credit_days = (
        credit_rows.filter(has_text("supplier"))
        .select(*_SUPPLIER_AMOUNT_DATE_KEYS)
        .dropna()
        .distinct()
    )
    payments_first = col("paid").isNull()
    as_of_window = Window.partitionBy(*_SUPPLIER_AMOUNT_KEYS).orderBy(
        "payment_date", payments_first
    )
    matches = (
        union_by_name(_get_credit_match_candidates(clean, credit_days), credit_days)
        .withColumn("original", last("paid", ignorenulls=True).over(as_of_window))
        .filter("paid IS NULL AND original IS NOT NULL")
    )
    return join_on(credit_rows, matches, _SUPPLIER_AMOUNT_DATE_KEYS, "left").select(
        *_PAYMENT_COLUMNS,
        col("original.payment_date").alias("original_date"),
        col("original.number").alias("original_transaction_number"),
        datediff("payment_date", "original.payment_date").alias("days_since"),
    )


def _get_credit_match_candidates(clean: DataFrame, credit_days: DataFrame) -> DataFrame:
    """Return each day's first payment per credited supplier and amount, with the amount negated."""
    payments = (
        clean.filter("amount > 0 AND payment_date IS NOT NULL")
        .select(*_PAYMENT_COLUMNS)
        .distinct()
        .withColumn("amount", -col("amount"))
    )
    return (
        lookup(
            payments,
            credit_days.select(*_SUPPLIER_AMOUNT_KEYS).distinct(),
            _SUPPLIER_AMOUNT_KEYS,
            "semi",
        )
        .groupBy(*_SUPPLIER_AMOUNT_DATE_KEYS)
        .agg(
            struct("payment_date", F.min("transaction_number").alias("number")).alias(
                "paid"
            )
        )
    )
