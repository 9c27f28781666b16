"""Incremental updates and restatement reports for late-arriving rows and reissued files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from outlay.jobs.cleaning import CLEAN, build_clean_ledger, merge_lines
from outlay.jobs.reissues import VersionedLedger
from outlay.jobs.spend_mart import load_mart, read_mart
from outlay.jobs.supplier_months import SupplierMonths
from outlay.operators import reissues
from outlay.queries.stages import (
    STAGES_SQL,
    create_scratch_store,
    raw,
    reissued_stages_sql,
    stages_sql,
)
from outlay.sources.tables import read_table

REPORTED_AT = datetime(2023, 7, 1)

_FIRST_AND_CURRENT_SQL = f"{STAGES_SQL},{reissued_stages_sql('current_')}"


def _read_delivery_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "deliveries"), read_table(
        spark, data_dir, "delivery_lines"
    )


def merge_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean ledger, insert delivered rows not already present, and return the result."""
    store = create_scratch_store(spark, "merged")
    build_clean_ledger(raw(spark, data_dir), store)
    merge_lines(read_table(spark, data_dir, "delivery_lines"), store)
    return store.read(CLEAN)


MERGED_LINES_SQL = f"""
WITH both_tables AS (SELECT * FROM payment_lines UNION ALL BY NAME SELECT * FROM delivery_lines),
{stages_sql("both_tables")}
SELECT * FROM clean"""


def build_spend_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger, then delivered rows, into fact and dimension tables; return the facts."""
    store = create_scratch_store(spark, "mart")
    load_mart(raw(spark, data_dir), store)
    load_mart(read_table(spark, data_dir, "delivery_lines"), store)
    return read_mart(store).drop("category_load", "date_load")


def replace_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger, replace reissued files with their latest versions; return clean rows."""
    ledger = VersionedLedger(create_scratch_store(spark, "ledger"))
    ledger.initialize(raw(spark, data_dir))
    ledger.apply(*_read_delivery_tables(spark, data_dir))
    return ledger.clean()


CURRENT_LINES_SQL = f"{_FIRST_AND_CURRENT_SQL} SELECT * FROM current_clean"


def refresh_supplier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize monthly spend per supplier, refresh it after applying reissues, and return it."""
    ledger = VersionedLedger(create_scratch_store(spark, "ledger"))
    summary = SupplierMonths(create_scratch_store(spark, "supplier-months"), ledger)
    ledger.initialize(raw(spark, data_dir))
    summary.refresh()
    ledger.apply(*_read_delivery_tables(spark, data_dir))
    summary.refresh()
    return summary.read()


SUPPLIER_MONTHS_SQL = f"""{_FIRST_AND_CURRENT_SQL}
SELECT
    supplier,
    payment_month,
    count(*) FILTER (is_current) AS txns,
    (sum(amount) FILTER (is_current))::DOUBLE AS spend,
    CASE
        WHEN bool_and(is_current) THEN 'inserted'
        WHEN txns = count(*) FILTER (NOT is_current) AND sum(amount) FILTER (is_current)
            IS NOT DISTINCT FROM sum(amount) FILTER (NOT is_current) THEN 'unchanged'
        ELSE 'updated'
    END AS state
FROM (SELECT *, false AS is_current FROM clean UNION ALL SELECT *, true FROM current_clean)
GROUP BY supplier, payment_month HAVING txns > 0"""


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean rows added to or removed from the ledger by reissued files."""
    return reissues.restatement_changes(
        raw(spark, data_dir), *_read_delivery_tables(spark, data_dir)
    )


RESTATEMENT_CHANGES_SQL = f"""{_FIRST_AND_CURRENT_SQL}
SELECT *, 'added' AS change FROM (SELECT * FROM current_clean EXCEPT SELECT * FROM clean)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM clean EXCEPT SELECT * FROM current_clean)"""


def monthly_trend_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = REPORTED_AT
) -> DataFrame:
    """Compare monthly totals as of ``cutoff`` with the current restated totals."""
    return reissues.monthly_trend_as_of(
        raw(spark, data_dir), *_read_delivery_tables(spark, data_dir), cutoff
    )


MONTHLY_TREND_AS_OF_SQL = f"""{_FIRST_AND_CURRENT_SQL},
{reissued_stages_sql("earlier_", f"received_at < '{REPORTED_AT}'")}
SELECT
    payment_month,
    count(*) FILTER (NOT is_current) AS txns_then,
    (sum(amount) FILTER (NOT is_current))::DOUBLE AS spend_then,
    count(*) FILTER (is_current) AS txns_now,
    (sum(amount) FILTER (is_current))::DOUBLE AS spend_now
FROM (SELECT *, false AS is_current FROM earlier_clean UNION ALL SELECT *, true FROM current_clean)
WHERE payment_month < TIMESTAMP '{REPORTED_AT}' GROUP BY payment_month"""
