"""Queries that clean the ledger and publish it as a table, a CSV extract or SQL views."""

from pyspark.sql import DataFrame, SparkSession

from outlay.jobs import cleaning
from outlay.jobs.publishing import EXTRACT, export_extract
from outlay.jobs.sql_stages import register_stages, stage_counts
from outlay.operators.cleaning import ReadingRules
from outlay.queries.stages import (
    OTHER_DATE_FORMATS,
    STAGES_SQL,
    clean,
    create_scratch_store,
    raw,
    normalized_dates_sql,
    stages_sql,
    standardized,
)
from outlay.schema import CLEAN_COLUMNS
from outlay.sources.extract import read_extract


def standardize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parseable rows as ten typed, normalized columns, keeping duplicates for audits."""
    return standardized(spark, data_dir)


STANDARDIZED_LINES_SQL = f"{STAGES_SQL} SELECT * FROM standardized"


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean ledger, quarantine and control totals, and return the clean rows."""
    store = create_scratch_store(spark, "clean")
    cleaning.build_clean_ledger(raw(spark, data_dir), store)
    return store.read(cleaning.CLEAN)


CLEAN_LINES_SQL = f"{STAGES_SQL} SELECT * FROM clean"


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable rows and return them with their source file and failure reason."""
    store = create_scratch_store(spark, "quarantine")
    cleaning.quarantine_lines(raw(spark, data_dir), store)
    return store.read(cleaning.QUARANTINE).select(
        "filename",
        "transaction_number",
        "supplier",
        "date_of_payment",
        "amount",
        "reason",
    )


UNREADABLE_LINES_SQL = f"""{STAGES_SQL}
SELECT filename, transaction_number, supplier, date_of_payment, amount,
    if(bad_date, if(bad_amount, 'both', 'date'), 'amount') AS reason
FROM readings WHERE bad_date OR bad_amount"""


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined rows with extra date formats and credit notations; return outcomes."""
    store = create_scratch_store(spark, "clean")
    cleaning.build_clean_ledger(raw(spark, data_dir), store)
    rules = ReadingRules(OTHER_DATE_FORMATS, credit_notations=True)
    return cleaning.replay_quarantine(store, rules)


# ``filename`` passes through the stages unchanged, so it is reused as a struct of raw values.
REPLAY_OUTCOMES_SQL = rf"""{STAGES_SQL},
tried AS (
    SELECT * EXCLUDE (read_date, read_amount, bad_date, bad_amount) REPLACE (
        {{filename: filename, transaction_number: transaction_number,
            raw_date: date_of_payment, raw_amount: amount}} AS filename,
        regexp_replace(
            translate(amount, ',£', ''), '^\s*(?:\((\S+)\)|(\S+) CR)\s*$', '-\1\2'
        ) AS amount
    ) FROM readings WHERE bad_date OR bad_amount
),
restated AS ({normalized_dates_sql("tried")}),{stages_sql("restated", "new_")}
SELECT unnest(filename), outcome, payment_date, amount FROM (
    SELECT filename, 'held' AS outcome FROM new_readings WHERE bad_date OR bad_amount
    UNION ALL BY NAME
    SELECT filename, if(clean.supplier_type IS NULL, 'recovered', 'known') AS outcome,
        new.payment_date, new.amount
    FROM new_with_origin AS new LEFT JOIN clean
    ON {" AND ".join(f"new.{name} IS NOT DISTINCT FROM clean.{name}" for name in CLEAN_COLUMNS)}
)"""


def strict_clean_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only files with no malformed dates or amounts; return per-file validation results."""
    store = create_scratch_store(spark, "gate")
    cleaning.publish_valid_files(raw(spark, data_dir), store)
    return store.read(cleaning.FILE_VERDICTS).drop("offending_amount", "offending_date")


FILE_VERDICTS_SQL = f"""{STAGES_SQL},
published AS (
    SELECT filename, count(*) AS lines FROM (SELECT DISTINCT * FROM with_origin) GROUP BY ALL
)
SELECT
    filename,
    count(*) AS rows,
    count(*) FILTER (bad_amount) AS bad_amounts,
    count(*) FILTER (bad_date) AS bad_dates,
    bad_amounts = 0 AND bad_dates = 0 AS accepted,
    if(accepted, any_value(lines), 0) AS published_rows
FROM readings LEFT JOIN published USING (filename) GROUP BY filename"""


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean ledger as CSV sorted by date, then read the extract back."""
    store = create_scratch_store(spark, "extract")
    export_extract(clean(spark, data_dir), store)
    return read_extract(spark, store.folder(EXTRACT))


CSV_ROUND_TRIP_SELECT_SQL = """
SELECT * REPLACE (
    nullif(supplier, '') AS supplier,
    nullif(expense_type, '') AS expense_type,
    nullif(expense_area, '') AS expense_area,
    nullif(supplier_post_code, '') AS supplier_post_code,
    nullif(transaction_number, '') AS transaction_number,
    nullif(description, '') AS description
)"""

EXTRACT_LINES_SQL = f"{STAGES_SQL}{CSV_ROUND_TRIP_SELECT_SQL} FROM clean"


def register_sql_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``raw``, ``standardized`` and ``clean`` views; return their control counts."""
    register_stages(raw(spark, data_dir))
    return stage_counts(spark)


STAGE_COUNTS_SQL = f"""{STAGES_SQL}
SELECT 'raw' AS stage, count(*) AS rows, count(DISTINCT supplier) AS distinct_suppliers
FROM payment_lines
UNION ALL SELECT 'standardized', count(*), count(DISTINCT supplier) FROM standardized
UNION ALL SELECT 'clean', count(*), count(DISTINCT supplier) FROM clean"""
