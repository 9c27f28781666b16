"""Queries that flag payments for review by a financial controller."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import commitments, payment_controls
from outlay.queries.stages import STAGES_SQL, clean

_TRANSACTIONS_SQL = f"""{STAGES_SQL},
transactions AS (
    SELECT payment_month, payment_date, supplier, transaction_number,
        count(*) AS lines, sum(amount) AS paid
    FROM clean WHERE amount IS NOT NULL GROUP BY ALL
)"""


def big_ticket_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest transactions per month and their share of monthly spend."""
    return payment_controls.big_ticket_payments(clean(spark, data_dir))


BIG_TICKET_PAYMENTS_SQL = f"""{_TRANSACTIONS_SQL}
SELECT
    payment_month,
    row_number() OVER (
        PARTITION BY payment_month ORDER BY paid DESC, payment_date, supplier, transaction_number
    )::INT AS position,
    payment_date,
    supplier,
    transaction_number,
    lines AS txns,
    paid::DOUBLE AS spend,
    100 * paid / nullif(sum(paid) OVER (PARTITION BY payment_month), 0) AS month_share_pct
FROM transactions WHERE payment_date IS NOT NULL QUALIFY position <= 5"""


def transaction_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by transaction size band, from credits to ten million and over."""
    return payment_controls.transaction_size_bands(clean(spark, data_dir))


TRANSACTION_SIZE_BANDS_SQL = f"""{_TRANSACTIONS_SQL}
SELECT
    CASE
        WHEN paid <= 0 THEN 'non_positive'
        WHEN paid < 25000 THEN 'under_25k'
        WHEN paid < 100000 THEN '25k_to_100k'
        WHEN paid < 1000000 THEN '100k_to_1m'
        WHEN paid < 10000000 THEN '1m_to_10m'
        ELSE '10m_and_over'
    END AS band,
    count(*) AS transactions,
    sum(lines)::BIGINT AS txns,
    sum(paid)::DOUBLE AS spend,
    100 * sum(paid) / (SELECT nullif(sum(amount), 0) FROM clean) AS share_pct
FROM transactions GROUP BY band"""


def threshold_splitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rolling weeks where transactions below the publication threshold reach it in total."""
    return payment_controls.threshold_splitting(clean(spark, data_dir))


THRESHOLD_SPLITTING_SQL = f"""{STAGES_SQL},
small AS (
    SELECT expense_area, supplier, payment_date, transaction_number, sum(amount) AS paid
    FROM clean WHERE supplier <> '' GROUP BY ALL HAVING paid > 0 AND paid < 25000
)
SELECT day.*, count(*) AS transactions, sum(paid)::DOUBLE AS spend
FROM (SELECT DISTINCT expense_area, supplier, payment_date FROM small) AS day JOIN small
    ON small.expense_area IS NOT DISTINCT FROM day.expense_area
    AND small.supplier = day.supplier
    AND day.payment_date - small.payment_date BETWEEN 0 AND 7
GROUP BY ALL HAVING sum(paid) >= 25000"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose amount exceeds Q3 + 3 * IQR for their expense type, with its quartiles."""
    return payment_controls.amount_outliers(clean(spark, data_dir))


AMOUNT_OUTLIERS_SQL = f"""{STAGES_SQL}
SELECT expense_type, supplier, payment_date, transaction_number, amount,
    quantile_disc(amount, 0.25) OVER (PARTITION BY expense_type) AS q1,
    quantile_disc(amount, 0.75) OVER (PARTITION BY expense_type) AS q3
FROM clean WHERE amount > 0 QUALIFY amount > q3 + 3 * (q3 - q1)::DECIMAL(28, 2)"""


def repeat_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicates: same supplier and amount within a week, different transaction."""
    return payment_controls.repeat_payments(clean(spark, data_dir))


REPEAT_PAYMENTS_SQL = f"""{STAGES_SQL},
payments AS (
    SELECT DISTINCT supplier, amount, payment_date, transaction_number
    FROM clean WHERE supplier <> '' AND amount > 0
)
SELECT later.*, count(*) AS earlier_payments
FROM payments AS later JOIN payments AS earlier USING (supplier, amount)
WHERE later.payment_date - earlier.payment_date BETWEEN 0 AND 7
    AND earlier.transaction_number <> later.transaction_number
    AND (earlier.payment_date, earlier.transaction_number)
        < (later.payment_date, later.transaction_number)
GROUP BY ALL"""


def match_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit to the payment it most likely reverses, keeping unmatched credits."""
    return payment_controls.match_credits(clean(spark, data_dir))


CREDIT_MATCHES_SQL = f"""{STAGES_SQL},
credits AS (SELECT *, row_number() OVER () AS id FROM clean WHERE amount < 0)
SELECT
    credits.supplier,
    credits.payment_date,
    credits.transaction_number,
    credits.amount,
    paid.payment_date AS original_date,
    paid.transaction_number AS original_transaction_number,
    (credits.payment_date - paid.payment_date)::INT AS days_since
FROM credits LEFT JOIN clean AS paid
    ON paid.supplier = nullif(credits.supplier, '')
    AND paid.amount = -credits.amount
    AND paid.payment_date <= credits.payment_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY paid.payment_date DESC, paid.transaction_number
)"""


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts paid to the same supplier in three or more months, with their cadence."""
    return commitments.recurring_payments(clean(spark, data_dir))


RECURRING_PAYMENTS_SQL = f"""{STAGES_SQL},
paid_months AS (
    SELECT supplier, amount, payment_month, count(*) AS lines,
        datediff('month', lag(payment_month) OVER in_order, payment_month) AS gap,
        payment_month - to_months((row_number() OVER in_order)::INT) AS run
    FROM clean WHERE supplier <> '' AND amount > 0 AND payment_month IS NOT NULL
    GROUP BY supplier, amount, payment_month
    WINDOW in_order AS (PARTITION BY supplier, amount ORDER BY payment_month)
)
SELECT supplier, amount, sum(lines)::BIGINT AS txns, sum(lines * amount)::DOUBLE AS spend,
    count(*) AS months, min(payment_month) AS first_month, max(payment_month) AS last_month,
    median(gap) AS usual_gap, max(run_length) AS longest_run
FROM (SELECT *, count(*) OVER (PARTITION BY supplier, amount, run) AS run_length FROM paid_months)
GROUP BY supplier, amount HAVING count(*) >= 3"""
