"""Profiling queries for the raw ledger: row counts, nulls, malformed values and missing months."""

from pyspark.sql import DataFrame, SparkSession

from outlay.jobs.profiling import (
    COLUMN_DECISIONS,
    PROFILE_SUMMARY,
    narrow_table,
    publish_profile,
)
from outlay.operators import completeness, profiling
from outlay.queries.stages import STAGES_SQL, create_scratch_store, raw

# Defines the unpivoted ``cells`` CTE. A placeholder row with a null ``line`` ensures that every
# column appears even when the table is empty.
_CELLS_SQL = """
WITH every_cell AS (
    SELECT * FROM (
        SELECT row_number() OVER () AS line, filename AS file, * FROM payment_lines
        UNION ALL BY NAME SELECT NULL AS line
    )
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (line, file))))
),
cells AS (SELECT * FROM every_cell WHERE column_name <> 'filename')"""

_FILE_MONTH_SQL = (
    r"TRY_CAST(regexp_extract(filename, '^[^_]*_(\d{4}-\d\d)', 1) || '-01' AS DATE)"
)


def profile_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profiling reports for the raw ledger and return the one-row summary."""
    store = create_scratch_store(spark, "profile")
    publish_profile(raw(spark, data_dir), store)
    return store.read(PROFILE_SUMMARY)


RAW_LEDGER_PROFILE_SQL = f"""{STAGES_SQL}
SELECT
    count(*) AS total_rows,
    count(DISTINCT filename) AS files,
    min(read_date) AS earliest,
    max(read_date) AS latest,
    count(*) FILTER (bad_date) AS unreadable_dates,
    count(*) - count(invoice_number) AS invoice_nulls,
    count(*) - count(programme_code) AS programme_nulls,
    count(*) - count(supplier_post_code) AS postcode_nulls,
    count(*) - count(read_amount) AS uncastable_amounts,
    count(DISTINCT supplier) AS distinct_suppliers,
    count(DISTINCT (supplier, date_of_payment, amount, transaction_number)) FILTER (copies > 1)
        AS duplicate_groups,
    count(DISTINCT [transaction_number]) FILTER (amounts > 1) AS txn_numbers_with_varied_amounts
FROM (
    SELECT *,
        count(*) OVER (PARTITION BY supplier, date_of_payment, amount, transaction_number)
            AS copies,
        count(DISTINCT amount) OVER (PARTITION BY transaction_number) AS amounts
    FROM readings
)"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw ledger."""
    return profiling.row_count(raw(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS rows FROM payment_lines"


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row count and payment date range."""
    return profiling.date_coverage(raw(spark, data_dir))


DATE_COVERAGE_SQL = (
    f"SELECT total_rows, earliest, latest FROM ({RAW_LEDGER_PROFILE_SQL})"
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of null counts for invoice number, programme code and post code."""
    return profiling.null_counts(raw(spark, data_dir))


NULL_COUNTS_SQL = f"""
SELECT total_rows, invoice_nulls, programme_nulls, postcode_nulls FROM ({RAW_LEDGER_PROFILE_SQL})"""


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct raw supplier names, for comparison with the count after cleaning."""
    return profiling.distinct_count(raw(spark, data_dir))


DISTINCT_SUPPLIERS_SQL = f"SELECT distinct_suppliers FROM ({RAW_LEDGER_PROFILE_SQL})"


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded from each source file."""
    return profiling.rows_per_file(raw(spark, data_dir))


ROWS_PER_FILE_SQL = (
    "SELECT filename, count(*) AS rows FROM payment_lines GROUP BY ALL ORDER BY 1"
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each raw column."""
    return profiling.null_profile(raw(spark, data_dir))


NULL_PROFILE_SQL = f"""{_CELLS_SQL}
SELECT
    column_name,
    count(line) - count(value) AS null_count,
    round_even(1000 * null_count / nullif(count(line), 0), 0) / 10 AS null_pct
FROM cells GROUP BY column_name"""


def null_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of raw columns with the same non-zero null count."""
    return profiling.null_fingerprints(raw(spark, data_dir))


NULL_FINGERPRINTS_SQL = f"""
SELECT
    null_count,
    count(*) AS n_columns,
    string_agg(column_name, ',' ORDER BY column_name) AS column_names
FROM ({NULL_PROFILE_SQL})
GROUP BY null_count HAVING null_count > 0 AND n_columns > 1"""


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw rows by their set of null columns to identify record types."""
    return profiling.null_patterns(raw(spark, data_dir))


NULL_PATTERNS_SQL = f"""{_CELLS_SQL},
patterns AS (
    SELECT file, string_agg(column_name, ',' ORDER BY column_name) FILTER (value IS NULL) AS names
    FROM cells WHERE line IS NOT NULL GROUP BY line, file
)
SELECT
    coalesce(names, '') AS null_columns,
    count(*) AS rows,
    count(DISTINCT file) AS files,
    100 * count(*) / (SELECT count(*) FROM patterns) AS share_pct
FROM patterns GROUP BY names"""


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw ledger without columns at least 85% null; return the keep/drop decisions."""
    store = create_scratch_store(spark, "narrowed")
    narrow_table(raw(spark, data_dir), store)
    return store.read(COLUMN_DECISIONS)


SPARSE_COLUMN_DECISIONS_SQL = f"""{_CELLS_SQL}
SELECT
    column_name,
    (count(line) - count(value)) / nullif(count(line), 0) AS null_fraction,
    count(line) = 0 OR 100 * count(value) > 15 * count(line) AS kept
FROM every_cell GROUP BY column_name"""


def uncastable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw amount values that cannot be cast to a number, most frequent first."""
    return profiling.uncastable_amounts(raw(spark, data_dir))


UNCASTABLE_AMOUNTS_SQL = f"""{STAGES_SQL}
SELECT amount, count(*) AS n FROM readings WHERE read_amount IS NULL
GROUP BY ALL ORDER BY n DESC, amount"""


def column_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's cardinality, blanks, padding, maximum length and mode."""
    return profiling.column_value_profile(raw(spark, data_dir))


COLUMN_VALUE_PROFILE_SQL = f"""{_CELLS_SQL}
SELECT
    column_name,
    count(DISTINCT value) AS distinct_values,
    count(*) FILTER (trim(value) = '') AS blank_rows,
    count(*) FILTER (trim(value) <> '' AND trim(value) <> value) AS padded_rows,
    max(length(value)) AS max_length,
    first(value ORDER BY lines DESC, value) AS top_value,
    max(lines) AS top_rows
FROM (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS lines FROM cells)
GROUP BY column_name"""


def period_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each calendar month in the ledger as missing, low, high or ok by row count."""
    return completeness.period_completeness(raw(spark, data_dir))


PERIOD_COMPLETENESS_SQL = f"""{STAGES_SQL},
counted AS (
    SELECT date_trunc('month', read_date)::DATE AS month, count(*) AS lines
    FROM readings WHERE read_date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month,
        median(lines) AS usual
    FROM counted
)
SELECT month, coalesce(lines, 0) AS rows,
    CASE
        WHEN lines IS NULL THEN 'missing'
        WHEN lines < 0.5 * usual THEN 'low'
        WHEN lines > 1.5 * usual THEN 'high'
        ELSE 'ok'
    END AS status
FROM calendar LEFT JOIN counted USING (month)"""


def missing_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each publisher, find months that are missing or below half its median row count."""
    return completeness.missing_monthly_files(raw(spark, data_dir))


MISSING_MONTHLY_FILES_SQL = f"""
WITH counted AS (
    SELECT split_part(filename, '_', 1) AS publisher, {_FILE_MONTH_SQL} AS month, count(*) AS lines
    FROM payment_lines WHERE month IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT
        publisher,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month,
        median(lines) AS usual_rows
    FROM counted GROUP BY publisher
)
SELECT publisher, month, coalesce(lines, 0) AS rows, usual_rows,
    if(lines IS NULL, 'missing', 'short') AS status
FROM calendar LEFT JOIN counted USING (publisher, month)
WHERE coalesce(lines, 0) < usual_rows / 2"""


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row counts and spend by the lag in months between payment and publication."""
    return completeness.publication_lag(raw(spark, data_dir))


PUBLICATION_LAG_SQL = f"""{STAGES_SQL}
SELECT
    date_diff('month', read_date, {_FILE_MONTH_SQL})::INT AS lag_months,
    count(*) AS rows,
    sum(read_amount)::DOUBLE AS spend,
    100 * count(*) / (SELECT count(*) FROM readings) AS share_pct
FROM readings GROUP BY lag_months"""


def publisher_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable, duplicate, incomplete and late rows per publisher."""
    return completeness.publisher_quality(raw(spark, data_dir))


PUBLISHER_QUALITY_SQL = f"""{STAGES_SQL},
sent AS (SELECT split_part(filename, '_', 1) AS publisher, * FROM readings),
kept AS (SELECT split_part(filename, '_', 1) AS publisher, * FROM with_origin),
repeats AS (
    SELECT * EXCLUDE (filename) FROM kept EXCEPT ALL SELECT DISTINCT * EXCLUDE (filename) FROM kept
)
SELECT
    publisher,
    count(DISTINCT filename) AS files,
    count(*) AS rows,
    count(*) FILTER (NOT sound) AS bad_rows,
    (SELECT count(*) FROM repeats WHERE repeats.publisher = lines.publisher) AS repeated_rows,
    count(*) FILTER (
        sound AND (read_date IS NULL OR read_amount IS NULL OR coalesce(trim(supplier), '') = '')
    ) AS incomplete_rows,
    count(*) FILTER (sound AND {_FILE_MONTH_SQL} > read_date) AS late_rows
FROM (SELECT *, NOT (bad_date OR bad_amount) AS sound FROM sent) AS lines GROUP BY publisher"""
