"""Spend categorization using manually maintained lookups: labels, transfers and public bodies.

These lookup tables contain duplicates, extra whitespace, blanks and conflicts. Each is reduced to
one row per join key before it is joined to the ledger, so labelling never adds or drops lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from outlay.functions.money import percentage, to_pounds
from outlay.functions.text import blank_to_null, has_text, normalize_name
from outlay.operators.kpis import TOP_SUPPLIERS
from outlay.operators.spend import spend_desc_order, aggregate_spend_by
from outlay.plans.checkpoints import materialize
from outlay.plans.joins import lookup
from outlay.plans.totals import union_by_name, with_global_aggregates

# Ledger columns that a transfer rule can match on.
RULE_COLUMNS = ("expense_type", "supplier_type")


def map_labels(
    clean: DataFrame, labels: DataFrame, column_name: str = "expense_type"
) -> DataFrame:
    """Replace accounting labels with readable labels and flag the matched rows in ``mapped``.

    ``labels`` has columns ``(accounting_label, readable_label)``. Apply after deduplication: two
    accounts may share a readable label, and their lines must not be merged.
    """
    unambiguous_labels = (
        _normalize_labels(labels)
        .groupBy(col("accounting_label").alias(column_name))
        .agg(F.min("readable_label").alias("_label"), count("*").alias("meanings"))
        .filter("meanings = 1")
        .drop("meanings")
    )
    label_columns = {
        column_name: coalesce("_label", column_name),
        "mapped": col("_label").isNotNull(),
    }
    return (
        lookup(clean, unambiguous_labels, [column_name])
        .withColumns(label_columns)
        .drop("_label")
    )


def rejected_labels(labels: DataFrame) -> DataFrame:
    """Return the conflicting (one-to-many) label mappings that :func:`map_labels` ignores."""
    mappings = _normalize_labels(labels)
    conflicts = mappings.groupBy("accounting_label").count().filter("count > 1")
    return mappings.join(conflicts, "accounting_label", "left_semi")


def flag_transfers(clean: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``spend_class``: ``transfer`` where a rule matches, otherwise ``operational``.

    ``rules`` has columns ``(rule_column, rule_value)`` and lists the expense or supplier types
    that represent grants, equity or funding rather than purchases.
    """
    flagged = clean
    for name in RULE_COLUMNS:
        rule_values = rules.filter(col("rule_column") == name).select(
            blank_to_null("rule_value").alias(name),
            lit("transfer").alias(f"_by_{name}"),
        )
        flagged = lookup(flagged, rule_values.dropna().distinct(), [name])
    spend_class = coalesce(
        *[f"_by_{name}" for name in RULE_COLUMNS], lit("operational")
    )
    return flagged.select(*clean.columns, spend_class.alias("spend_class"))


def public_body_share(clean: DataFrame, public_bodies: DataFrame) -> DataFrame:
    """Aggregate spend by kind of public body and count the top ten suppliers of each kind.

    ``public_bodies`` has columns ``(body_name, body_kind)``; unmatched suppliers are labelled
    ``Not listed``.
    """
    body_kinds = (
        public_bodies.groupBy(normalize_name("body_name").alias("supplier"))
        .agg(
            coalesce(F.min(blank_to_null("body_kind")), lit("Unspecified")).alias(
                "body_kind"
            )
        )
        .filter(has_text("supplier"))
    )
    supplier_spend = materialize(
        lookup(aggregate_spend_by(clean, "supplier"), body_kinds, ["supplier"]).fillna(
            {"body_kind": "Not listed"}
        )
    )
    top_suppliers = supplier_spend.orderBy(*spend_desc_order("supplier")).limit(
        TOP_SUPPLIERS
    )
    spend_by_kind = (
        union_by_name(
            supplier_spend, top_suppliers.select("body_kind", lit(True).alias("leads"))
        )
        .groupBy("body_kind")
        .agg(
            count("supplier").alias("suppliers"),
            F.sum("txns").alias("txns"),
            F.sum("spend").alias("spend"),
            count("leads").alias("in_top10"),
        )
    )
    return with_global_aggregates(spend_by_kind, total=F.sum("spend")).select(
        "body_kind",
        "suppliers",
        "txns",
        to_pounds("spend").alias("spend"),
        percentage("spend", "total").alias("share_pct"),
        "in_top10",
    )


def _normalize_labels(labels: DataFrame) -> DataFrame:
    normalized_columns = [
        blank_to_null(name).alias(name)
        for name in ("accounting_label", "readable_label")
    ]
    return labels.select(*normalized_columns).dropna().distinct()
