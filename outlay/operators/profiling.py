"""Profile the raw ledger to inform the choice of cleaning rules.

Column profiles work with any schema and cover all columns in a single scan.
"""

from collections.abc import Collection, Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bround,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    desc,
    explode,
    length,
    lit,
    map_from_arrays,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from outlay.functions.columns import column
from outlay.functions.dates import parse_date
from outlay.functions.money import parse_money, percentage
from outlay.functions.text import trim_text
from outlay.operators.duplicates import duplicate_candidates_raw, split_payments_raw
from outlay.plans.totals import combine_aggregates, with_global_aggregates

# Columns whose null counts appear in the profile summary, keyed by metric name.
MONITORED_NULL_COLUMNS = {
    "invoice_nulls": "invoice_number",
    "programme_nulls": "programme_code",
    "postcode_nulls": "supplier_post_code",
}


def get_data_columns(
    df: DataFrame, exclude: Collection[str] = ("filename",)
) -> list[str]:
    """Return the columns to profile: by default, all except the loader's ``filename`` column."""
    return [name for name in df.columns if name not in exclude]


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's position, name and type without reading any rows."""
    names, types = zip(*df.dtypes)
    schema_info = {
        "position": range(1, len(names) + 1),
        "column_name": names,
        "column_type": types,
    }
    return df.sparkSession.createDataFrame(pa.table(schema_info))


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a one-row DataFrame."""
    return df.agg(F.count("*").alias("rows"))


def rows_per_file(raw: DataFrame) -> DataFrame:
    """Count rows per source file, sorted by filename, to reveal missing or truncated files."""
    return raw.groupBy("filename").agg(F.count("*").alias("rows")).orderBy("filename")


def date_coverage(raw: DataFrame, date_column: str = "date_of_payment") -> DataFrame:
    """Return the row count and the range of parseable dates."""
    return raw.select(parse_date(date_column).alias("date")).agg(*_date_coverage_aggs())


def distinct_count(
    df: DataFrame, column_name: str = "supplier", alias: str = "distinct_suppliers"
) -> DataFrame:
    """Return the exact count of distinct non-null values in a column."""
    return df.agg(count_distinct(column(column_name)).alias(alias))


def null_counts(
    df: DataFrame, columns: Mapping[str, str] = MONITORED_NULL_COLUMNS
) -> DataFrame:
    """Return one row with ``total_rows`` and null counts for ``columns``, aliased by their keys."""
    return df.agg(F.count("*").alias("total_rows"), *_null_count_aggs(columns))


def null_profile(df: DataFrame, exclude: Collection[str] = ("filename",)) -> DataFrame:
    """Return each column's null count and percentage (rounded half-even). Blanks are not null."""
    null_per_mille = bround(try_divide(col("null_count") * 1000, col("total_rows")))
    return _count_nulls_by_column(df, exclude).select(
        "column_name", "null_count", (null_per_mille / 10).alias("null_pct")
    )


def null_fingerprints(df: DataFrame) -> DataFrame:
    """Group columns with identical null counts, which suggest a record type that omits them all."""
    return (
        null_profile(df)
        .filter("null_count > 0")
        .groupBy("null_count")
        .agg(
            F.count("*").alias("n_columns"),
            array_join(sort_array(collect_list("column_name")), ",").alias(
                "column_names"
            ),
        )
        .filter("n_columns > 1")
    )


def null_patterns(raw: DataFrame) -> DataFrame:
    """Return the row count, file count and row share for each observed set of null columns."""
    null_names = [
        when(column(name).isNull(), name) for name in sorted(get_data_columns(raw))
    ]
    patterns = raw.groupBy(concat_ws(",", *null_names).alias("null_columns")).agg(
        F.count("*").alias("rows"), count_distinct("filename").alias("files")
    )
    return with_global_aggregates(patterns, total=F.sum("rows")).select(
        *patterns.columns, percentage("rows", "total").alias("share_pct")
    )


def sparse_column_decisions(
    df: DataFrame, threshold: float = 0.85, keep: Collection[str] = ()
) -> DataFrame:
    """Return each column's null fraction, marked ``kept`` if below ``threshold`` or in ``keep``."""
    cutoff = Fraction(str(threshold))
    null_count = col("null_count")
    total_rows = col("total_rows")
    is_sparse = (total_rows > 0) & (
        null_count * cutoff.denominator >= total_rows * cutoff.numerator
    )
    return _count_nulls_by_column(df, exclude=()).select(
        "column_name",
        try_divide(null_count, total_rows).alias("null_fraction"),
        (~is_sparse | col("column_name").isin(*keep)).alias("kept"),
    )


def drop_sparse_columns(df: DataFrame, decisions: DataFrame | None = None) -> DataFrame:
    """Drop the columns that :func:`sparse_column_decisions` does not mark as ``kept``."""
    decisions = sparse_column_decisions(df) if decisions is None else decisions
    columns_to_keep = {row.column_name for row in decisions.filter("kept").collect()}
    return df.select(*[column(name) for name in df.columns if name in columns_to_keep])


def uncastable_amounts(
    raw: DataFrame, column_name: str = "amount", limit: int | None = None
) -> DataFrame:
    """Count each unparseable amount value, including null, most frequent first."""
    amount = column(column_name)
    report = (
        raw.filter(parse_money(amount).isNull())
        .groupBy(amount)
        .agg(F.count("*").alias("n"))
        .orderBy(desc("n"), amount.asc_nulls_last())
    )
    return report if limit is None else report.limit(limit)


def column_value_profile(df: DataFrame) -> DataFrame:
    """Return each column's distinct count, blank and padded row counts, max length and mode."""
    names = get_data_columns(df)
    value_counts = (
        df.select(*[column(name).cast("string").alias(name) for name in names])
        .unpivot([], None, "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a placeholder row per column so that all-null columns are still reported.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(names)).alias("column_name")
    )
    value = col("value")
    count = col("count")
    trimmed = trim_text("value")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.count(value).alias("distinct_values"),
            F.sum(when(trimmed == "", count).otherwise(0)).alias("blank_rows"),
            F.sum(when(~trimmed.isin(lit(""), value), count).otherwise(0)).alias(
                "padded_rows"
            ),
            F.max(length(value)).cast("long").alias("max_length"),
            min_by(value, when(count > 0, struct(-count, value))).alias("top_value"),
            zeroifnull(F.max(count)).alias("top_rows"),
        )
    )


def profile_reports(raw: DataFrame) -> dict[str, DataFrame]:
    """Build the reports for validating a new load, by name. Each reads only the columns it uses."""
    unreadable_dates = (F.count("date_of_payment") - F.count("date")).alias(
        "unreadable_dates"
    )
    parsed = raw.withColumn("date", parse_date("date_of_payment"))
    return {
        "raw_columns": describe_schema(raw),
        "rows_per_file": rows_per_file(raw),
        "null_profile": null_profile(raw, exclude=("filename", "other_columns")),
        "uncastable_amounts": uncastable_amounts(raw),
        "duplicate_candidates_raw": duplicate_candidates_raw(raw),
        "coverage": combine_aggregates(
            parsed.agg(*_date_coverage_aggs(), unreadable_dates),
            distinct_count(raw),
            split_payments_raw(raw),
        ),
    }


def profile_summary(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize stored :func:`profile_reports` output in one row without rescanning the ledger."""
    null_aggs = [
        F.max(when(col("column_name") == name, col("null_count"))).alias(alias)
        for alias, name in MONITORED_NULL_COLUMNS.items()
    ]
    return combine_aggregates(
        reports["coverage"],
        reports["rows_per_file"].agg(F.count("filename").alias("files")),
        reports["null_profile"].agg(*null_aggs),
        reports["uncastable_amounts"].agg(
            zeroifnull(F.sum("n")).alias("uncastable_amounts")
        ),
        reports["duplicate_candidates_raw"].agg(F.count("*").alias("duplicate_groups")),
    ).select(
        "total_rows",
        "files",
        "earliest",
        "latest",
        "unreadable_dates",
        *MONITORED_NULL_COLUMNS,
        "uncastable_amounts",
        "distinct_suppliers",
        "duplicate_groups",
        "txn_numbers_with_varied_amounts",
    )


def _date_coverage_aggs() -> list[Column]:
    return [
        F.count("*").alias("total_rows"),
        F.min("date").alias("earliest"),
        F.max("date").alias("latest"),
    ]


def _null_count_aggs(columns: Mapping[str, str]) -> list[Column]:
    total_rows = F.count("*")
    return [
        (total_rows - F.count(column(name))).alias(alias)
        for alias, name in columns.items()
    ]


def _count_nulls_by_column(df: DataFrame, exclude: Collection[str]) -> DataFrame:
    names = get_data_columns(df, exclude)
    non_null_counts = map_from_arrays(
        lit(names), array(*[F.count(column(name)) for name in names])
    )
    return (
        df.agg(F.count("*").alias("total_rows"), non_null_counts.alias("filled"))
        .select("total_rows", explode("filled").alias("column_name", "non_null"))
        .selectExpr("column_name", "total_rows - non_null AS null_count", "total_rows")
    )
