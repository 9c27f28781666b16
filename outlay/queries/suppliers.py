"""Supplier queries: scorecards, turnover, sourcing analysis and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import sourcing, supplier_names, suppliers
from outlay.queries.stages import STAGES_SQL, clean, raw, stages_sql


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per supplier with spend, activity, main expense type and latest post code."""
    return suppliers.supplier_scorecard(clean(spark, data_dir))


SUPPLIER_SCORECARD_SQL = f"""{STAGES_SQL}
SELECT
    supplier,
    count(*) AS txns,
    sum(amount)::DOUBLE AS spend,
    max(amount) AS largest_amount,
    min(payment_date) AS first_payment,
    max(payment_date) AS last_payment,
    count(DISTINCT payment_month) AS active_months,
    first(expense_type ORDER BY type_spend DESC, expense_type)
        FILTER (expense_type <> '' AND type_spend IS NOT NULL) AS main_expense_type,
    first(supplier_post_code ORDER BY payment_date DESC, supplier_post_code)
        FILTER (supplier_post_code <> '' AND payment_date IS NOT NULL) AS latest_post_code
FROM (SELECT *, sum(amount) OVER (PARTITION BY supplier, expense_type) AS type_spend FROM clean)
WHERE supplier IS NOT NULL GROUP BY supplier"""


def supplier_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed suppliers per year."""
    return suppliers.supplier_turnover(clean(spark, data_dir))


SUPPLIER_TURNOVER_SQL = f"""{STAGES_SQL},
active AS (
    SELECT supplier, year(payment_date)::INT AS year, sum(amount) AS paid,
        list(year) OVER (PARTITION BY supplier) AS years
    FROM clean WHERE supplier <> '' AND payment_date IS NOT NULL GROUP BY supplier, year
),
yearly AS (
    SELECT
        year,
        count(*) AS active_suppliers,
        count(*) FILTER (year = list_min(years)) AS new_suppliers,
        count(*) FILTER (list_contains(years, year - 1)) AS retained_suppliers,
        active_suppliers - new_suppliers - retained_suppliers AS returning_suppliers,
        coalesce(sum(paid) FILTER (year = list_min(years)), 0)::DOUBLE AS new_spend
    FROM active GROUP BY year
)
SELECT
    later.* EXCLUDE (new_spend),
    coalesce(earlier.active_suppliers, 0) - later.retained_suppliers AS lapsed_suppliers,
    later.new_spend
FROM yearly AS later LEFT JOIN yearly AS earlier ON earlier.year = later.year - 1"""


def spend_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each expense type's yearly change by suppliers that started, stopped, grew or shrank."""
    return sourcing.spend_change_causes(clean(spark, data_dir))


SPEND_CHANGE_CAUSES_SQL = f"""{STAGES_SQL},
yearly AS (
    SELECT expense_type, supplier, year(payment_date)::INT AS paid_in, sum(amount) AS paid
    FROM clean WHERE payment_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
)
SELECT
    coalesce(later.expense_type, earlier.expense_type) AS expense_type,
    coalesce(later.paid_in, earlier.paid_in + 1) AS year,
    sum(coalesce(earlier.paid, 0))::DOUBLE AS prior_spend,
    sum(if(earlier.paid IS NULL, later.paid, 0))::DOUBLE AS started,
    sum(if(later.paid IS NULL, -earlier.paid, 0))::DOUBLE AS stopped,
    sum(greatest(later.paid - earlier.paid, 0))::DOUBLE AS grown,
    sum(least(later.paid - earlier.paid, 0))::DOUBLE AS shrunk,
    sum(coalesce(later.paid, 0))::DOUBLE AS spend
FROM yearly AS later FULL JOIN yearly AS earlier
    ON earlier.expense_type IS NOT DISTINCT FROM later.expense_type
    AND earlier.supplier IS NOT DISTINCT FROM later.supplier
    AND earlier.paid_in + 1 = later.paid_in
WHERE year > (SELECT min(paid_in) FROM yearly) AND year <= (SELECT max(paid_in) FROM yearly)
GROUP BY 1, 2"""


def joint_buying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find joint contract candidates: expense types that three or more areas buy from one vendor."""
    return sourcing.joint_buying(clean(spark, data_dir))


JOINT_BUYING_SQL = f"""{STAGES_SQL}
SELECT
    supplier,
    expense_type,
    count(*) AS areas,
    sum(lines)::BIGINT AS txns,
    sum(paid)::DOUBLE AS spend,
    first(expense_area ORDER BY paid DESC, expense_area) AS lead_area,
    100 * max(paid) / sum(paid) AS lead_pct
FROM (
    SELECT supplier, expense_type, expense_area, count(*) AS lines, sum(amount) AS paid FROM clean
    WHERE upper(supplier_type) = 'VENDOR' AND amount > 0
        AND supplier <> '' AND expense_type <> '' AND expense_area <> ''
    GROUP BY ALL
)
GROUP BY supplier, expense_type HAVING areas >= 3"""


def post_code_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per post code first seen a year or more after the supplier's first post code."""
    return sourcing.post_code_changes(clean(spark, data_dir))


POST_CODE_CHANGES_SQL = f"""{STAGES_SQL}
SELECT
    supplier,
    post_code,
    min(min(payment_date)) OVER (PARTITION BY supplier) AS known_since,
    min(payment_date) AS first_payment,
    count(*) AS txns,
    sum(amount)::DOUBLE AS spend
FROM (
    SELECT *, upper(regexp_replace(supplier_post_code, '[^A-Za-z0-9]', '', 'g')) AS post_code
    FROM clean
)
WHERE supplier <> '' AND post_code <> '' AND payment_date IS NOT NULL
GROUP BY supplier, post_code QUALIFY first_payment - known_since >= 365"""


def supplier_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw spellings that normalize to the same supplier name."""
    return supplier_names.supplier_spellings(raw(spark, data_dir))


SUPPLIER_SPELLINGS_SQL = """
SELECT raw_supplier, upper(trim(raw_supplier)) AS supplier, count(*) AS rows,
    count(*) OVER (PARTITION BY supplier) AS spellings
FROM (SELECT supplier AS raw_supplier FROM payment_lines WHERE supplier IS NOT NULL)
GROUP BY raw_supplier QUALIFY spellings > 1"""


def supplier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match pairs of distinct normalized names that probably refer to the same supplier."""
    return supplier_names.supplier_name_variants(clean(spark, data_dir))


# DuckDB computes edit distance over bytes, so each character is first mapped to a single byte.
NAME_VARIANTS_SQL = rf"""{STAGES_SQL},
stems AS (
    SELECT DISTINCT
        supplier,
        regexp_replace(regexp_replace(supplier, '[^\p{{L}}0-9]', '', 'g'), 'LIMITED$', 'LTD')
            AS stem
    FROM clean WHERE stem <> ''
),
alphabet AS (
    SELECT list(DISTINCT letter) AS letters
    FROM (SELECT unnest(split(stem, '')) AS letter FROM stems)
),
coded AS (
    SELECT supplier,
        array_to_string([chr(list_position(letters, c)) FOR c IN split(stem, '')], '') AS code
    FROM (SELECT *, (SELECT letters FROM alphabet) AS letters FROM stems)
)
SELECT a.supplier AS name_a, b.supplier AS name_b, levenshtein(a.code, b.code)::INT AS edits
FROM (SELECT *, len(code) + unnest([-1, 0, 1]) AS near_length FROM coded) AS a
JOIN coded AS b ON len(b.code) = a.near_length AND a.supplier < b.supplier
WHERE edits <= 1"""

# Defines the ``members`` CTE: the line count, spend and resolved entity of each supplier name.
_ENTITY_MEMBERS_SQL = f"""WITH RECURSIVE{stages_sql("payment_lines")},
names AS (
    SELECT supplier, count(*) AS lines, sum(amount) AS paid
    FROM clean WHERE supplier IS NOT NULL GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT unnest([name_a, name_b]) AS name, unnest([name_b, name_a]) AS variant
    FROM ({NAME_VARIANTS_SQL})
),
reached AS (
    SELECT supplier, supplier AS name FROM names
    UNION
    SELECT supplier, variant FROM reached JOIN links USING (name)
),
members AS (
    SELECT own.*, first(name ORDER BY other.lines DESC, name) AS entity, count(*) AS entity_names
    FROM names AS own JOIN reached USING (supplier) JOIN names AS other ON other.supplier = name
    GROUP BY ALL
)"""


def supplier_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each supplier name to the canonical name of its connected component of variants."""
    return supplier_names.supplier_entities(clean(spark, data_dir))


SUPPLIER_ENTITIES_SQL = (
    f"{_ENTITY_MEMBERS_SQL} SELECT supplier, entity, entity_names FROM members"
)


def top_supplier_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 resolved supplier entities by spend, with the spend under variant names."""
    return supplier_names.top_supplier_entities(clean(spark, data_dir))


TOP_SUPPLIER_ENTITIES_SQL = f"""{_ENTITY_MEMBERS_SQL}
SELECT
    entity,
    row_number() OVER (ORDER BY sum(paid) DESC, entity)::INT AS position,
    count(*) AS entity_names,
    sum(lines)::BIGINT AS txns,
    sum(paid)::DOUBLE AS spend,
    coalesce(sum(paid) FILTER (supplier <> entity), 0)::DOUBLE AS variant_spend,
    100 * sum(paid) / (SELECT nullif(sum(paid), 0) FROM names) AS share_pct
FROM members GROUP BY entity HAVING spend IS NOT NULL QUALIFY position <= 50"""
