"""Supplier concentration queries: by segment, by category and as a Pareto curve."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import concentration
from outlay.queries.categories import FLAGGED_LINES_SQL, flag_transfers
from outlay.queries.stages import STAGES_SQL, clean

_TOP_SHARES_SQL = """
    round(100 * list_sum(max(paid, 10)) / nullif(sum(paid), 0), 1) AS top10_pct,
    round(100 * list_sum(max(paid, 50)) / nullif(sum(paid), 0), 1) AS top50_pct"""


def segment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend share of the top 10 and top 50 suppliers within each supplier type."""
    return concentration.segment_concentration(clean(spark, data_dir))


SEGMENT_CONCENTRATION_SQL = f"""{STAGES_SQL}
SELECT supplier_type, {_TOP_SHARES_SQL}
FROM (SELECT supplier_type, supplier, sum(amount) AS paid FROM clean GROUP BY ALL)
GROUP BY supplier_type"""


def operational_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and concentration separately for transfers and operational procurement."""
    return concentration.operational_concentration(flag_transfers(spark, data_dir))


OPERATIONAL_CONCENTRATION_SQL = f"""
SELECT
    spend_class,
    sum(lines)::BIGINT AS txns,
    count(supplier) AS suppliers,
    sum(paid)::DOUBLE AS spend,
    round(100 * sum(paid) / nullif(sum(sum(paid)) OVER (), 0), 1) AS share_pct,
    first(supplier ORDER BY paid DESC NULLS LAST, supplier) AS top_supplier, {_TOP_SHARES_SQL}
FROM (
    SELECT spend_class, supplier, count(*) AS lines, sum(amount) AS paid
    FROM ({FLAGGED_LINES_SQL}) GROUP BY ALL
)
GROUP BY spend_class"""


def vendor_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top vendor's share and the Herfindahl-Hirschman index (HHI) per expense type."""
    return concentration.vendor_dependence(clean(spark, data_dir))


VENDOR_DEPENDENCE_SQL = f"""{STAGES_SQL},
shares AS (
    SELECT expense_type, supplier, sum(amount) AS paid,
        100 * paid / sum(paid) OVER (PARTITION BY expense_type) AS share
    FROM clean WHERE supplier_type = 'Vendor' AND supplier <> ''
    GROUP BY expense_type, supplier HAVING paid > 0
)
SELECT
    expense_type,
    count(*) AS vendors,
    sum(paid)::DOUBLE AS spend,
    first(supplier ORDER BY paid DESC, supplier) AS top_vendor,
    max(share) AS top_share_pct,
    sum(share * share) AS hhi
FROM shares GROUP BY expense_type"""


def supplier_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by spend, with individual and cumulative shares."""
    return concentration.supplier_pareto(clean(spark, data_dir))


SUPPLIER_PARETO_SQL = f"""{STAGES_SQL}
SELECT
    supplier,
    row_number() OVER so_far AS position,
    paid::DOUBLE AS spend,
    100 * paid / nullif(sum(paid) OVER (), 0) AS share_pct,
    100 * sum(paid) OVER so_far / nullif(sum(paid) OVER (), 0) AS cumulative_pct
FROM (SELECT supplier, sum(amount) AS paid FROM clean GROUP BY ALL HAVING paid IS NOT NULL)
WINDOW so_far AS (ORDER BY paid DESC, supplier)"""
