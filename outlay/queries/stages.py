"""The raw, standardized and clean ledger stages used as query inputs."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.cleaning import clean_lines, standardize
from outlay.plans.checkpoints import new_scratch_path
from outlay.sources.store import Store
from outlay.sources.tables import read_table

# Date formats that some publishers use instead of the two default formats.
OTHER_DATE_FORMATS = ("d-M-yyyy", "d/M/yy", "d/M/yyyy HH:mm")


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw payment rows."""
    return read_table(spark, data_dir, "payment_lines")


def standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parseable payment rows, typed and normalized, including duplicates."""
    return standardize(raw(spark, data_dir))


def clean(spark: SparkSession, data_dir: str, sift: bool = False) -> DataFrame:
    """Return the standardized, deduplicated payment rows."""
    return clean_lines(raw(spark, data_dir), sift=sift)


def create_scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the cluster's shared directory."""
    return Store(spark, new_scratch_path(spark, label))


def normalized_dates_sql(source_table: str) -> str:
    """Build a query that converts dates in :data:`OTHER_DATE_FORMATS` to ``d/M/yyyy``."""
    return rf"""
SELECT * REPLACE (
    regexp_replace(regexp_replace(regexp_replace(
        trim(date_of_payment), '^(\d\d?)-(\d\d?)-(\d\d\d\d)$', '\1/\2/\3'),
        '^(\d\d?/\d\d?)/(\d\d)$', '\1/20\2'),
        '^(\d\d?/\d\d?/\d\d\d\d) ([01]\d|2[0-3]):[0-5]\d$', '\1') AS date_of_payment
) FROM {source_table}"""


def stages_sql(source_table: str, prefix: str = "") -> str:
    """Build the ``readings``, ``with_origin``, ``standardized`` and ``clean`` CTEs for a table."""
    return rf"""
{prefix}readings AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(trim(date_of_payment), '\d\d?/\d\d?/\d\d\d\d')
                THEN try_strptime(trim(date_of_payment), '%d/%m/%Y')::DATE
            WHEN regexp_full_match(trim(date_of_payment), '\d\d\d\d-\d\d-\d\d')
                THEN TRY_CAST(trim(date_of_payment) AS DATE)
        END AS read_date,
        TRY_CAST(
            regexp_extract(
                translate(amount, ',£', ''), '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1
            ) AS DECIMAL(18, 2)
        ) AS read_amount,
        date_of_payment IS NOT NULL AND read_date IS NULL AS bad_date,
        amount IS NOT NULL AND read_amount IS NULL AS bad_amount
    FROM {source_table}
),
{prefix}with_origin AS (
    SELECT
        read_date AS payment_date,
        make_date(year(read_date), month(read_date), 1) AS payment_month,
        upper(trim(supplier)) AS supplier,
        trim(expense_type) AS expense_type,
        trim(expense_area) AS expense_area,
        if(trim(supplier_type) <> '', trim(supplier_type), 'Unknown') AS supplier_type,
        trim(supplier_post_code) AS supplier_post_code,
        read_amount AS amount,
        transaction_number,
        description,
        filename
    FROM {prefix}readings
    WHERE NOT (bad_date OR bad_amount)
),
{prefix}standardized AS (SELECT * EXCLUDE (filename) FROM {prefix}with_origin),
{prefix}clean AS (SELECT DISTINCT * FROM {prefix}standardized)"""


def reissued_stages_sql(prefix: str, predicate: str = "true") -> str:
    """Build ``versions``, ``lines`` and stage CTEs, applying deliveries matching ``predicate``."""
    return f"""
{prefix}versions AS (
    SELECT DISTINCT ON (filename) filename, delivery_id FROM deliveries WHERE {predicate}
    ORDER BY received_at DESC, delivery_id DESC
),
{prefix}lines AS (
    SELECT * FROM payment_lines ANTI JOIN {prefix}versions USING (filename)
    UNION ALL BY NAME
    SELECT * FROM delivery_lines JOIN {prefix}versions USING (delivery_id)
),{stages_sql(f"{prefix}lines", prefix)}"""


STAGES_SQL = "WITH" + stages_sql("payment_lines")
