"""Reconcile row counts and spend between the raw and clean ledgers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from outlay.functions.money import to_pounds, to_pounds_or_zero, rounded_ratio
from outlay.operators.cleaning import LINE_KEY_COLUMNS, standardize
from outlay.operators.duplicates import find_duplicate_groups
from outlay.plans.joins import lookup
from outlay.plans.totals import combine_aggregates, union_by_name
from outlay.schema import RAW_COLUMNS, SOURCE_COLUMNS, USED_COLUMNS

# Causes of duplicate rows, ordered from the strictest match to the loosest.
DUPLICATE_CAUSES = ("same_file", "other_file", "dropped_column", "formatting")


def control_totals(df: DataFrame) -> DataFrame:
    """Summarize a typed ledger in one row: rows, total, mean, non-positive amounts, suppliers."""
    supplier_count = count_distinct("supplier").alias("distinct_suppliers")
    return df.agg(*_amount_check_aggs(lit(1)), supplier_count)


def amount_sanity(
    standardized: DataFrame, unique_rows: DataFrame | None = None
) -> DataFrame:
    """Compute the amount checks before and after deduplication in a single pass.

    ``unique_rows`` are additional rows known to have no duplicates, so they skip the shuffle.
    """
    copy_counts = _count_copies(standardized)
    if unique_rows is not None:
        copy_counts = union_by_name(
            copy_counts, unique_rows.withColumn("copies", lit(1))
        )
    stages = array(
        struct(lit("standardized").alias("stage"), *_amount_check_aggs(col("copies"))),
        struct(lit("clean").alias("stage"), *_amount_check_aggs(lit(1))),
    )
    return copy_counts.agg(stages.alias("stages")).select(inline("stages"))


def reconcile(raw: DataFrame) -> DataFrame:
    """Count invalid, duplicate and clean rows, and distinct suppliers before and after cleaning."""
    raw_totals = raw.agg(
        count("*").alias("raw_rows"), count_distinct("supplier").alias("raw_suppliers")
    )
    duplicate_count = col("copies") - 1
    clean_totals = _count_copies(standardize(raw)).agg(
        count("*").alias("clean_rows"),
        *_removed_duplicate_aggs(duplicate_count),
        count_distinct("supplier").alias("clean_suppliers"),
    )
    return combine_aggregates(clean_totals, raw_totals).selectExpr(
        "raw_rows",
        "raw_rows - clean_rows - rows_removed AS bad_rows",
        "clean_rows",
        "rows_removed",
        "spend_removed",
        "raw_suppliers",
        "clean_suppliers",
    )


def duplicate_causes(raw: DataFrame) -> DataFrame:
    """Break down the rows and spend removed by deduplication by :data:`DUPLICATE_CAUSES`.

    The first pass shuffles only row hashes to find the few duplicate candidates. These are then
    deduplicated on progressively fewer columns, carrying forward the counts from earlier steps.
    """
    same_file, other_file, dropped_column, formatting = DUPLICATE_CAUSES
    hashed = standardize(
        raw.withColumn("source", struct(*RAW_COLUMNS)), "source"
    ).select(xxhash64(*LINE_KEY_COLUMNS).alias("line_hash"), "source.*")
    duplicate_hashes = find_duplicate_groups(hashed, ["line_hash"]).drop("n")

    def deduplicate(df: DataFrame, keys: tuple[str, ...], cause: str) -> DataFrame:
        prior_counts = [
            F.sum(name).alias(name) for name in DUPLICATE_CAUSES if name in df.columns
        ]
        return df.groupBy(*keys).agg((count("*") - 1).alias(cause), *prior_counts)

    df = deduplicate(
        lookup(hashed, duplicate_hashes, ["line_hash"], "semi"), RAW_COLUMNS, same_file
    )
    df = deduplicate(df, SOURCE_COLUMNS, other_file)
    df = deduplicate(df, USED_COLUMNS, dropped_column)
    df = standardize(df, same_file, other_file, dropped_column)
    df = deduplicate(df, LINE_KEY_COLUMNS, formatting)
    causes = [
        struct(lit(c).alias("cause"), *_removed_duplicate_aggs(col(c)))
        for c in DUPLICATE_CAUSES
    ]
    return df.agg(array(*causes).alias("causes")).select(inline("causes"))


def _count_copies(standardized: DataFrame) -> DataFrame:
    return standardized.groupBy(*LINE_KEY_COLUMNS).agg(count("*").alias("copies"))


def _amount_check_aggs(weight: Column) -> list[Column]:
    """Build the amount check aggregates, counting each row ``weight`` times."""
    amount = col("amount")
    spend = F.sum(amount * weight)
    non_null_count = F.sum(when(amount.isNotNull(), weight))
    return [
        zeroifnull(F.sum(weight)).alias("rows"),
        to_pounds(spend).alias("total_spend"),
        rounded_ratio(spend, non_null_count, 2).alias("avg_amount"),
        zeroifnull(F.sum(when(amount <= 0, weight))).alias("non_positive_amounts"),
    ]


def _removed_duplicate_aggs(duplicate_count: Column) -> list[Column]:
    return [
        zeroifnull(F.sum(duplicate_count)).alias("rows_removed"),
        to_pounds_or_zero(F.sum(col("amount") * duplicate_count)).alias(
            "spend_removed"
        ),
    ]
