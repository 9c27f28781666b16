"""KPI queries for the spend dashboard."""

from pyspark.sql import DataFrame, SparkSession

from outlay.jobs.publishing import publish_kpis, read_published_metrics
from outlay.operators import kpis
from outlay.queries.stages import STAGES_SQL, clean, create_scratch_store

# These two SQL fragments read from whichever ``clean`` CTE precedes them.
HEADLINE_SELECT_SQL = """
SELECT
    count(*) AS transactions,
    count(DISTINCT supplier) AS suppliers,
    round(sum(amount), -7) / 1e9 AS total_spend_bn,
    round(sum(amount) / count(amount)) AS avg_transaction
FROM clean"""

CONCENTRATION_SELECT_SQL = """
SELECT
    round(100 * list_sum(max(spend, 10)) / nullif(sum(spend), 0), 1) AS top10_pct,
    round(100 * list_sum(max(spend, 50)) / nullif(sum(spend), 0), 1) AS top50_pct
FROM (SELECT sum(amount) AS spend FROM clean GROUP BY supplier)"""


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: row count, supplier count, total spend and average amount."""
    return kpis.headline_kpis(clean(spark, data_dir))


HEADLINE_KPIS_SQL = STAGES_SQL + HEADLINE_SELECT_SQL


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten recipients of the most money."""
    return kpis.top_suppliers(clean(spark, data_dir))


TOP_SUPPLIERS_SQL = f"""{STAGES_SQL}
SELECT supplier, round(sum(amount), -5) / 1e6 AS spend_m, count(*) AS txns
FROM clean GROUP BY ALL ORDER BY sum(amount) DESC NULLS LAST, supplier LIMIT 10"""


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of total spend paid to the top 10 and top 50 suppliers."""
    return kpis.supplier_concentration(clean(spark, data_dir))


SUPPLIER_CONCENTRATION_SQL = STAGES_SQL + CONCENTRATION_SELECT_SQL


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and row counts by payment month."""
    return kpis.monthly_trend(clean(spark, data_dir))


MONTHLY_TREND_SQL = f"""{STAGES_SQL}
SELECT payment_month, round(sum(amount), -5) / 1e6 AS spend_m, count(*) AS txns
FROM clean GROUP BY ALL ORDER BY payment_month NULLS LAST"""


def expense_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by expense type and assign a High, Medium or Low tier."""
    return kpis.expense_tiers(clean(spark, data_dir))


EXPENSE_TIERS_SQL = f"""{STAGES_SQL}
SELECT
    expense_type,
    round(sum(amount), -5) / 1e6 AS spend_m,
    if(sum(amount) >= 100000000, 'High', if(sum(amount) >= 10000000, 'Medium', 'Low')) AS tier
FROM clean GROUP BY ALL ORDER BY sum(amount) DESC NULLS LAST, expense_type"""


def publish_spend_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five reports above together and return all published metrics."""
    store = create_scratch_store(spark, "kpis")
    publish_kpis(clean(spark, data_dir), store)
    return read_published_metrics(store)


PUBLISHED_FIGURES_SQL = f"""
SELECT report, item, unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value, tier
FROM (
    SELECT 'headline_kpis' AS report, NULL AS item, NULL AS tier, MAP(
        ['transactions', 'suppliers', 'total_spend_bn', 'avg_transaction'],
        [transactions, suppliers, total_spend_bn, avg_transaction]
    ) AS figures
    FROM ({HEADLINE_KPIS_SQL})
    UNION ALL
    SELECT 'top_suppliers', supplier, NULL, MAP(['spend_m', 'txns'], [spend_m, txns])
    FROM ({TOP_SUPPLIERS_SQL})
    UNION ALL
    SELECT 'supplier_concentration', NULL, NULL,
        MAP(['top10_pct', 'top50_pct'], [top10_pct, top50_pct])
    FROM ({SUPPLIER_CONCENTRATION_SQL})
    UNION ALL
    SELECT 'monthly_trend', payment_month::VARCHAR, NULL, MAP(['spend_m', 'txns'], [spend_m, txns])
    FROM ({MONTHLY_TREND_SQL})
    UNION ALL
    SELECT 'expense_tiers', expense_type, tier, MAP(['spend_m'], [spend_m])
    FROM ({EXPENSE_TIERS_SQL})
)"""


def spend_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by supplier type, such as vendor or grant."""
    return kpis.spend_mix(clean(spark, data_dir))


SPEND_MIX_SQL = f"""{STAGES_SQL}
SELECT
    supplier_type,
    round(sum(amount), -7) / 1e9 AS spend_bn,
    round(100 * sum(amount) / (SELECT nullif(sum(amount), 0) FROM clean), 1) AS share_pct,
    count(*) AS txns
FROM clean GROUP BY supplier_type"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of headline metrics over month, supplier type and expense type."""
    return kpis.dashboard_cube(clean(spark, data_dir))


DASHBOARD_CUBE_SQL = f"""{STAGES_SQL}
SELECT
    coalesce(nullif(concat_ws(
        '+',
        if(grouping(payment_month) = 0, 'payment_month', NULL),
        if(grouping(supplier_type) = 0, 'supplier_type', NULL),
        if(grouping(expense_type) = 0, 'expense_type', NULL)
    ), ''), 'total') AS grain,
    payment_month,
    supplier_type,
    expense_type,
    count(*) AS txns,
    count(DISTINCT supplier) AS suppliers,
    sum(amount)::DOUBLE AS spend
FROM clean GROUP BY CUBE (payment_month, supplier_type, expense_type) HAVING txns > 0"""
