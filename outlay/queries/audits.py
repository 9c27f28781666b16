"""Data cleaning audits: duplicates, split payments and reconciliation of removed rows."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import duplicates, reconciliation
from outlay.queries.stages import STAGES_SQL, clean, raw, standardized
from outlay.schema import USED_COLUMNS


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest duplicate groups by supplier, date, amount and transaction number."""
    return duplicates.duplicate_candidates(standardized(spark, data_dir))


DUPLICATE_CANDIDATES_SQL = f"""{STAGES_SQL}
SELECT DISTINCT supplier, payment_date, amount, transaction_number, count(*) OVER payment AS n
FROM standardized
WINDOW payment AS (PARTITION BY supplier, payment_date, amount, transaction_number)
QUALIFY n > 1
ORDER BY n DESC, supplier, payment_date, amount, transaction_number LIMIT 10"""


def duplicate_candidates_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all duplicate groups by raw supplier, date, amount and transaction number."""
    return duplicates.duplicate_candidates_raw(raw(spark, data_dir))


RAW_DUPLICATE_CANDIDATES_SQL = """
SELECT DISTINCT supplier, date_of_payment, amount, transaction_number, count(*) OVER payment AS n
FROM payment_lines
WINDOW payment AS (PARTITION BY supplier, date_of_payment, amount, transaction_number)
QUALIFY n > 1
ORDER BY n DESC, supplier, date_of_payment, amount, transaction_number"""


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate groups, the rows they contain and the excess rows to remove."""
    return duplicates.duplicate_summary(standardized(spark, data_dir))


DUPLICATE_SUMMARY_SQL = f"""{STAGES_SQL},
numbered AS (
    SELECT row_number() OVER alike AS copy, count(*) OVER alike AS copies
    FROM standardized WINDOW alike AS (PARTITION BY {", ".join(duplicates.DUPLICATE_KEYS)})
)
SELECT
    count(*) FILTER (copy = 2) AS distinct_dupe_groups,
    nullif(count(*) FILTER (copies > 1), 0) AS total_rows_involved,
    nullif(count(*) FILTER (copy > 1), 0) AS excess_rows_to_remove
FROM numbered"""


def split_payment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split payment and the spend lost if it were deduplicated by transaction number."""
    return duplicates.split_payment_detail(clean(spark, data_dir))


SPLIT_PAYMENT_DETAIL_SQL = f"""{STAGES_SQL}
SELECT
    transaction_number,
    count(*) AS txns,
    count(DISTINCT amount) AS distinct_amounts,
    count(DISTINCT supplier) AS suppliers,
    sum(amount)::DOUBLE AS spend,
    (sum(amount) - max(amount))::DOUBLE AS spend_at_risk
FROM clean GROUP BY ALL HAVING distinct_amounts > 1"""


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transaction numbers with more than one distinct amount."""
    return duplicates.split_payments(standardized(spark, data_dir))


SPLIT_PAYMENT_COUNT_SQL = f"""
SELECT count(*) AS txn_numbers_with_varied_amounts FROM ({SPLIT_PAYMENT_DETAIL_SQL})"""


def split_payments_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transaction numbers with more than one distinct raw amount string."""
    return duplicates.split_payments_raw(raw(spark, data_dir))


RAW_SPLIT_PAYMENT_COUNT_SQL = """
SELECT count(*) FILTER (varied) AS txn_numbers_with_varied_amounts
FROM (SELECT min(amount) < max(amount) AS varied FROM payment_lines GROUP BY transaction_number)"""


def amount_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, mean and count of non-positive amounts before and after deduplication."""
    return reconciliation.amount_sanity(standardized(spark, data_dir))


_AMOUNT_CHECKS_SQL = """
    count(*) AS rows,
    sum(amount)::DOUBLE AS total_spend,
    round(100 * sum(amount) / count(amount)) / 100 AS avg_amount,
    count(*) FILTER (amount <= 0) AS non_positive_amounts"""

AMOUNT_SANITY_SQL = f"""{STAGES_SQL}
SELECT 'standardized' AS stage, {_AMOUNT_CHECKS_SQL} FROM standardized
UNION ALL SELECT 'clean', {_AMOUNT_CHECKS_SQL} FROM clean"""


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and spend removed by cleaning, and supplier counts before and after."""
    return reconciliation.reconcile(raw(spark, data_dir))


RECONCILIATION_SQL = f"""{STAGES_SQL}
SELECT
    (SELECT count(*) FROM readings) AS raw_rows,
    (SELECT count(*) FROM readings WHERE bad_date OR bad_amount) AS bad_rows,
    (SELECT count(*) FROM clean) AS clean_rows,
    count(*) AS rows_removed,
    coalesce(sum(amount), 0)::DOUBLE AS spend_removed,
    (SELECT count(DISTINCT supplier) FROM readings) AS raw_suppliers,
    (SELECT count(DISTINCT supplier) FROM clean) AS clean_suppliers
FROM (SELECT * FROM standardized EXCEPT ALL SELECT * FROM clean)"""


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and spend removed by deduplication, grouped by cause."""
    return reconciliation.duplicate_causes(raw(spark, data_dir))


DUPLICATE_CAUSES_SQL = f"""{STAGES_SQL},
sound AS (SELECT * FROM readings WHERE NOT (bad_date OR bad_amount)),
steps AS (
    SELECT 0 AS step, NULL AS cause, count(*) AS lines, sum(read_amount) AS spend FROM sound
    UNION ALL SELECT 1, 'same_file', count(*), sum(read_amount)
        FROM (SELECT DISTINCT * FROM sound)
    UNION ALL SELECT 2, 'other_file', count(*), sum(read_amount)
        FROM (SELECT DISTINCT * EXCLUDE (filename) FROM sound)
    UNION ALL SELECT 3, 'dropped_column', count(*), sum(read_amount)
        FROM (SELECT DISTINCT {", ".join(USED_COLUMNS)}, read_amount FROM sound)
    UNION ALL SELECT 4, 'formatting', count(*), sum(amount) FROM clean
)
SELECT
    cause,
    lag(lines) OVER (ORDER BY step) - lines AS rows_removed,
    coalesce(lag(spend) OVER (ORDER BY step) - spend, 0)::DOUBLE AS spend_removed
FROM steps QUALIFY step > 0"""
