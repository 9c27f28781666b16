"""Time series queries: spend spikes, fiscal year-end surges and year-over-year changes."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import timing
from outlay.queries.stages import STAGES_SQL, clean


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each month as normal, a broad surge, or a spike driven by a few large payments."""
    return timing.spend_spikes(clean(spark, data_dir))


SPEND_SPIKES_SQL = f"""{STAGES_SQL}
SELECT payment_month, round(paid, -5) / 1e6 AS spend_m, txns,
    if(
        paid >= 1.25 * median(paid::DOUBLE) OVER (),
        if(txns >= 1.25 * median(txns) OVER (), 'broad', 'lumpy'),
        'normal'
    ) AS kind
FROM (
    SELECT payment_month, sum(amount) AS paid, count(*) AS txns
    FROM clean WHERE payment_month IS NOT NULL GROUP BY ALL
)"""


def spike_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by excess spend in each spike month."""
    return timing.spike_contributors(clean(spark, data_dir))


SPIKE_CONTRIBUTORS_SQL = f"""{STAGES_SQL},
months AS ({SPEND_SPIKES_SQL}),
recipients AS (
    SELECT payment_month, supplier, count(*) AS txns, sum(amount) AS paid,
        (sum(paid) OVER (PARTITION BY supplier) - paid) / (SELECT count(*) - 1 FROM months) AS usual
    FROM clean WHERE payment_month IS NOT NULL GROUP BY payment_month, supplier
)
SELECT
    payment_month,
    kind,
    row_number() OVER (PARTITION BY payment_month ORDER BY paid - usual DESC, supplier)::INT
        AS position,
    supplier,
    recipients.txns,
    paid::DOUBLE AS spend,
    paid - usual AS excess_spend
FROM recipients JOIN months USING (payment_month)
WHERE kind <> 'normal' AND paid > usual QUALIFY position <= 5"""


def year_end_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each expense area's March spend with the average of its other months by fiscal year."""
    return timing.year_end_surge(clean(spark, data_dir))


YEAR_END_SURGE_SQL = f"""{STAGES_SQL}
SELECT * EXCLUDE (usual), if(march_txns > 0 AND usual > 0, march_spend / usual, NULL) AS surge_ratio
FROM (
    SELECT
        expense_area,
        year(payment_month + INTERVAL 9 MONTH)::INT AS fiscal_year,
        count(*) AS txns,
        coalesce(sum(amount), 0)::DOUBLE AS spend,
        count(*) FILTER (in_march) AS march_txns,
        coalesce(sum(amount) FILTER (in_march), 0)::DOUBLE AS march_spend,
        sum(amount) FILTER (NOT in_march) / count(DISTINCT payment_month) FILTER (NOT in_march)
            AS usual
    FROM (SELECT *, month(payment_date) = 3 AS in_march FROM clean WHERE payment_date IS NOT NULL)
    GROUP BY ALL
)"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per expense area with year-over-year change and fiscal YTD totals."""
    return timing.year_over_year(clean(spark, data_dir))


YEAR_OVER_YEAR_SQL = f"""{STAGES_SQL},
months AS (
    SELECT expense_area, payment_month, sum(amount) AS paid
    FROM clean WHERE payment_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
SELECT
    later.expense_area,
    later.payment_month,
    later.paid::DOUBLE AS spend,
    earlier.paid::DOUBLE AS prior_spend,
    if(earlier.paid > 0, 100 * (later.paid - earlier.paid) / earlier.paid, NULL) AS change_pct,
    sum(later.paid) OVER (
        PARTITION BY later.expense_area, year(later.payment_month + INTERVAL 9 MONTH)
        ORDER BY later.payment_month
    )::DOUBLE AS fiscal_ytd_spend
FROM months AS later LEFT JOIN months AS earlier
    ON earlier.expense_area IS NOT DISTINCT FROM later.expense_area
    AND earlier.payment_month + INTERVAL 1 YEAR = later.payment_month"""
