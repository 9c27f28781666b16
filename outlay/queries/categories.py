"""Spend categorization queries based on manually maintained lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from outlay.jobs.labels import LABELLED, publish_labelled
from outlay.operators import categories
from outlay.queries.stages import STAGES_SQL, clean, create_scratch_store
from outlay.sources.tables import read_table


def map_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return clean rows with readable expense types; also write rejected labels."""
    store = create_scratch_store(spark, "labelled")
    publish_labelled(
        clean(spark, data_dir), read_table(spark, data_dir, "expense_labels"), store
    )
    return store.read(LABELLED)


LABELLED_LINES_SQL = f"""{STAGES_SQL},
usable AS (
    SELECT trim(accounting_label) AS account, any_value(trim(readable_label)) AS label
    FROM expense_labels
    WHERE trim(accounting_label) <> '' AND trim(readable_label) <> ''
    GROUP BY account HAVING count(DISTINCT trim(readable_label)) = 1
)
SELECT clean.* REPLACE (coalesce(label, expense_type) AS expense_type), label IS NOT NULL AS mapped
FROM clean LEFT JOIN usable ON account = expense_type"""


def flag_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each clean row as a transfer or operational procurement."""
    rules_df = read_table(spark, data_dir, "transfer_rules")
    return categories.flag_transfers(clean(spark, data_dir), rules_df)


FLAGGED_LINES_SQL = f"""{STAGES_SQL},
rules AS (SELECT rule_column, trim(rule_value) AS value FROM transfer_rules WHERE value <> '')
SELECT *, if(
    expense_type IN (SELECT value FROM rules WHERE rule_column = 'expense_type')
        OR supplier_type IN (SELECT value FROM rules WHERE rule_column = 'supplier_type'),
    'transfer',
    'operational'
) AS spend_class
FROM clean"""


def public_body_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and the number of top 10 suppliers for each kind of public body."""
    public_bodies_df = read_table(spark, data_dir, "public_bodies")
    return categories.public_body_share(clean(spark, data_dir), public_bodies_df)


PUBLIC_BODY_SHARE_SQL = f"""{STAGES_SQL},
kinds AS (
    SELECT
        upper(trim(body_name)) AS supplier,
        coalesce(min(nullif(trim(body_kind), '')), 'Unspecified') AS kind
    FROM public_bodies WHERE supplier <> '' GROUP BY ALL
),
recipients AS (
    SELECT supplier, count(*) AS lines, sum(amount) AS paid,
        row_number() OVER (ORDER BY paid DESC NULLS LAST, supplier) AS position
    FROM clean GROUP BY supplier
)
SELECT
    coalesce(kind, 'Not listed') AS body_kind,
    count(supplier) AS suppliers,
    sum(lines)::BIGINT AS txns,
    sum(paid)::DOUBLE AS spend,
    100 * sum(paid) / (SELECT nullif(sum(amount), 0) FROM clean) AS share_pct,
    count(*) FILTER (position <= 10) AS in_top10
FROM recipients LEFT JOIN kinds USING (supplier) GROUP BY body_kind"""
