"""Ledger cleaning: parse and normalize each raw line, then drop only exact duplicates."""

from collections.abc import Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    nvl2,
    raise_error,
    struct,
    when,
)

from outlay.functions.columns import column
from outlay.functions.dates import month_bucket, parse_date, parse_date_as
from outlay.functions.money import parse_credit, parse_money
from outlay.functions.text import default_blank, normalize_name, trim_text
from outlay.plans.sieve import Sieve
from outlay.plans.totals import union_by_name
from outlay.schema import CLEAN_COLUMNS, USED_COLUMNS

# Deduplication key for standardized lines. The month is excluded as it is derived from the date.
LINE_KEY_COLUMNS = tuple(name for name in CLEAN_COLUMNS if name != "payment_month")


class ReadingRules(NamedTuple):
    """Additional date and amount formats to accept. No other formats are inferred.

    ``date_formats`` are Spark datetime patterns, tried in order after the two defaults. With
    ``credit_notations``, ``(5.00)`` and ``5.00 CR`` are parsed as -5.00.
    """

    date_formats: tuple[str, ...] = ()
    credit_notations: bool = False


def conform_to_raw_schema(
    df: DataFrame, column_mapping: Mapping[str, str], date_formats: Sequence[str] = ()
) -> DataFrame:
    """Conform a ledger with different column names, types or date formats to the raw schema.

    ``column_mapping`` maps raw schema names to names in ``df`` where they differ, for example
    ``{"amount": "Net Value"}``. Dates matching a Spark pattern in ``date_formats`` are converted
    to ISO format.
    """
    raw_columns = {
        name: column(column_mapping.get(name, name)).cast("string")
        for name in USED_COLUMNS
    }
    date_text = raw_columns["date_of_payment"]
    iso_dates = [
        parse_date_as(date_text, pattern).cast("string") for pattern in date_formats
    ]
    return df.withColumns(
        raw_columns | {"date_of_payment": coalesce(*iso_dates, date_text)}
    )


def with_parsed_values(
    raw: DataFrame, parsing_rules: ReadingRules = ReadingRules()
) -> DataFrame:
    """Add the parsed ``read_date`` and ``read_amount`` columns and a parse failure ``reason``.

    The reason is ``date``, ``amount`` or ``both``, or null for a valid line. Null values are
    valid; blank or malformed text is not.
    """
    exprs = _cleaning_expressions(raw.sparkSession.sparkContext)
    parsed_values = (
        _parse_date_and_amount(parsing_rules) if any(parsing_rules) else exprs.readings
    )
    return raw.select("*", parsed_values).select("*", exprs.reason)


def select_valid_lines(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid lines from :func:`with_parsed_values`, standardized, plus ``extra_columns``."""
    exprs = _cleaning_expressions(parsed.sparkSession.sparkContext)
    return parsed.filter("reason IS NULL").select(
        *exprs.standard_columns, *extra_columns
    )


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid lines from :func:`with_parsed_values`, unchanged, with their ``reason``."""
    return parsed.filter("reason IS NOT NULL").drop("read_date", "read_amount")


def standardize(raw: DataFrame, *extra_columns: str, strict: bool = False) -> DataFrame:
    """Return the ten typed, normalized columns plus ``extra_columns``, without deduplicating.

    Invalid lines are dropped (see :func:`find_invalid_lines`); with ``strict`` they fail the job.
    """
    parsed = with_parsed_values(raw)
    if strict:
        message = format_string(
            "Unreadable line: date_of_payment '%s', amount '%s'",
            "date_of_payment",
            "amount",
        )
        raise_if_invalid = when(col("reason").isNotNull(), raise_error(message))
        parsed = parsed.withColumn("reason", raise_if_invalid)
    return select_valid_lines(parsed, *extra_columns)


def find_invalid_lines(raw: DataFrame) -> DataFrame:
    """Return the lines that :func:`standardize` rejects, unchanged, with their ``reason``."""
    return select_invalid_lines(with_parsed_values(raw))


def deduplicate(standardized: DataFrame, sift: bool = False) -> DataFrame:
    """Drop exact duplicates. Lines that share a transaction number but differ otherwise are kept.

    With ``sift``, only candidate duplicates are shuffled, at the cost of scanning the input three
    times. The first scan runs eagerly.
    """
    lines = standardized.select(*LINE_KEY_COLUMNS)
    if not sift:
        return with_month(lines.distinct())
    candidate_duplicates, unique_lines = Sieve.of_repeats(
        lines, LINE_KEY_COLUMNS
    ).split(lines)
    return with_month(union_by_name(unique_lines, candidate_duplicates.distinct()))


def clean_lines(raw: DataFrame, strict: bool = False, sift: bool = False) -> DataFrame:
    """Build the clean ledger, merging lines that differ only in format, file or a coding column."""
    return deduplicate(standardize(raw, strict=strict), sift)


def with_month(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``payment_month`` to the :data:`LINE_KEY_COLUMNS` to restore the ten clean columns."""
    month = month_bucket("payment_date")
    return lines.withColumn("payment_month", month).select(
        *CLEAN_COLUMNS, *extra_columns
    )


def file_verdicts(parsed: DataFrame) -> DataFrame:
    """Summarize parse errors from :func:`with_parsed_values` per file, with example values.

    A file is accepted if it has no errors.
    """
    is_invalid_date = col("reason").isin("date", "both")
    is_invalid_amount = col("reason").isin("amount", "both")
    # Pre-aggregate by invalid value so the slower string aggregate avoids scanning each valid line.
    return (
        parsed.groupBy(
            "filename",
            when(is_invalid_date, col("date_of_payment")).alias("bad_date"),
            when(is_invalid_amount, col("amount")).alias("bad_amount"),
        )
        .count()
        .groupBy("filename")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(nvl2("bad_amount", "count", lit(0))).alias("bad_amounts"),
            F.sum(nvl2("bad_date", "count", lit(0))).alias("bad_dates"),
            F.min("bad_amount").alias("offending_amount"),
            F.min("bad_date").alias("offending_date"),
        )
        .withColumn("accepted", col("bad_amounts") + col("bad_dates") == 0)
    )


class _CleaningExpressions(NamedTuple):
    readings: Column
    reason: Column
    standard_columns: tuple[Column, ...]


@lru_cache(maxsize=1)
def _cleaning_expressions(_application: SparkContext) -> _CleaningExpressions:
    """Build the cleaning expressions, cached per application because this takes many JVM calls."""
    return _CleaningExpressions(
        _parse_date_and_amount(ReadingRules()), _invalid_reason(), _standard_columns()
    )


def _parse_date_and_amount(parsing_rules: ReadingRules) -> Column:
    # Catalyst inlines a projected expression into every filter that references it. Emitting both
    # values from a single-row generator ensures each line is parsed only once.
    date = parse_date("date_of_payment")
    amount = parse_money("amount")
    for pattern in parsing_rules.date_formats:
        date = coalesce(date, parse_date_as("date_of_payment", pattern))
    if parsing_rules.credit_notations:
        amount = coalesce(amount, parse_credit("amount"))
    return inline(array(struct(date.alias("read_date"), amount.alias("read_amount"))))


def _invalid_reason() -> Column:
    is_invalid_date = col("date_of_payment").isNotNull() & col("read_date").isNull()
    is_invalid_amount = col("amount").isNotNull() & col("read_amount").isNull()
    reason = (
        when(is_invalid_date & is_invalid_amount, "both")
        .when(is_invalid_date, "date")
        .when(is_invalid_amount, "amount")
    )
    return reason.alias("reason")


def _standard_columns() -> tuple[Column, ...]:
    exprs = {
        "payment_date": col("read_date"),
        "payment_month": month_bucket("read_date"),
        "supplier": normalize_name("supplier"),
        "expense_type": trim_text("expense_type"),
        "expense_area": trim_text("expense_area"),
        "supplier_type": default_blank("supplier_type"),
        "supplier_post_code": trim_text("supplier_post_code"),
        "amount": col("read_amount"),
        "transaction_number": col("transaction_number"),
        "description": col("description"),
    }
    return tuple(exprs[name].alias(name) for name in CLEAN_COLUMNS)
