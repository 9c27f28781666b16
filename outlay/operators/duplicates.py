"""Distinguish duplicate rows, which must be removed, from split payments, which must be kept."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
)

from outlay.functions.money import to_pounds
from outlay.plans.checkpoints import materialize
from outlay.plans.sieve import Sieve

# Rows that match on these keys are duplicate candidates.
PAYMENT_KEYS = ("supplier", "payment_date", "amount", "transaction_number")
RAW_PAYMENT_KEYS = ("supplier", "date_of_payment", "amount", "transaction_number")

# Rows that also match on the purchase details are counted as duplicates.
DUPLICATE_KEYS = (*PAYMENT_KEYS, "expense_type", "expense_area", "description")


def find_duplicate_groups(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the ``keys`` values that occur in more than one row, with their row count ``n``."""
    return df.groupBy(*keys).agg(count("*").alias("n"), *extra_aggs).filter("n > 1")


def duplicate_candidates(
    standardized: DataFrame, keys: Sequence[str] = PAYMENT_KEYS, limit: int | None = 10
) -> DataFrame:
    """Return groups of rows that match on ``keys`` (the payment keys by default), largest first."""
    sort_order = [desc("n"), *map(asc_nulls_last, keys)]
    groups = find_duplicate_groups(standardized, keys)
    if limit is None:
        # A global sort reads its input twice, so materialize the few groups to avoid a full rescan.
        return materialize(groups).orderBy(*sort_order)
    return groups.orderBy(*sort_order).limit(limit)


def duplicate_candidates_raw(raw: DataFrame) -> DataFrame:
    """Return all groups of raw rows that match exactly on the four unparsed payment keys."""
    candidates = Sieve.of_repeats(raw, RAW_PAYMENT_KEYS).caught(raw)
    return duplicate_candidates(candidates, RAW_PAYMENT_KEYS, limit=None)


def duplicate_summary(
    standardized: DataFrame, keys: Sequence[str] = DUPLICATE_KEYS
) -> DataFrame:
    """Count the duplicate groups, the rows in them, and the rows deduplication would remove."""
    return find_duplicate_groups(standardized, keys).agg(
        count("*").alias("distinct_dupe_groups"),
        F.sum("n").alias("total_rows_involved"),
        F.sum(col("n") - 1).alias("excess_rows_to_remove"),
    )


def split_payments(standardized: DataFrame) -> DataFrame:
    """Count transaction numbers with more than one distinct amount."""
    # Comparing min and max gives the same answer without a distinct count.
    return _count_split_payments(standardized, F.min("amount") != F.max("amount"))


def split_payments_raw(raw: DataFrame) -> DataFrame:
    """Count transaction numbers with differing amount strings; "1,000" differs from "1000"."""
    candidates = Sieve.of_repeats(raw, ["transaction_number"]).caught(raw)
    return _count_split_payments(candidates, count_distinct("amount") > 1)


def split_payment_detail(clean: DataFrame) -> DataFrame:
    """Summarize each split payment, including the spend lost if only its largest row were kept."""
    return (
        clean.groupBy("transaction_number")
        .agg(
            count("*").alias("txns"),
            count_distinct("amount").alias("distinct_amounts"),
            count_distinct("supplier").alias("suppliers"),
            to_pounds(F.sum("amount")).alias("spend"),
            to_pounds(F.sum("amount") - F.max("amount")).alias("spend_at_risk"),
        )
        .filter("distinct_amounts > 1")
    )


def _count_split_payments(df: DataFrame, has_multiple_amounts: Column) -> DataFrame:
    return (
        df.groupBy("transaction_number")
        .agg(has_multiple_amounts.alias("varied"))
        .agg(count_if("varied").alias("txn_numbers_with_varied_amounts"))
    )
