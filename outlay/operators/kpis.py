"""Dashboard KPIs: headline metrics, top suppliers, concentration, trend, tiers and spend mix."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    grouping,
    lit,
    when,
    zeroifnull,
)

from outlay.functions.money import (
    billions,
    decimal_literal,
    millions,
    percentage,
    to_pounds,
    rounded_ratio,
)
from outlay.operators.concentration import CUTOFFS, top_shares
from outlay.operators.spend import (
    spend_desc_order,
    spend_rollup_aggs,
    aggregate_spend_by,
    spend_aggs,
)
from outlay.plans.checkpoints import materialize
from outlay.plans.totals import union_by_name, with_global_aggregates

TOP_SUPPLIERS = 10

# Minimum spend in pounds for an expense type to be in the High or Medium tier.
HIGH_TIER = 100_000_000
MEDIUM_TIER = 10_000_000

DASHBOARD_FILTERS = ("payment_month", "supplier_type", "expense_type")


def headline_kpis(clean: DataFrame) -> DataFrame:
    """Return one row with the row count, supplier count, spend in billions and average amount."""
    return _headline_kpis(aggregate_spend_by(clean, "supplier"))


def top_suppliers(
    clean: DataFrame, n: int = TOP_SUPPLIERS, by: str = "supplier"
) -> DataFrame:
    """Return the top ``n`` suppliers by spend, largest first, with spend in millions."""
    return _rank_top_suppliers(aggregate_spend_by(clean, by), n, by)


def supplier_concentration(
    clean: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Return one row with the top suppliers' share of total spend at each cutoff."""
    return _compute_supplier_concentration(
        aggregate_spend_by(clean, "supplier"), cutoffs
    )


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Return spend in millions and row count per payment month, sorted by month, nulls last."""
    return trend_report(aggregate_spend_by(clean, "payment_month"))


def expense_tiers(
    clean: DataFrame,
    high: float = HIGH_TIER,
    medium: float = MEDIUM_TIER,
    limit: int | None = None,
) -> DataFrame:
    """Return each expense type's spend in millions and its tier, largest first."""
    tiers = _assign_expense_tiers(
        aggregate_spend_by(clean, "expense_type"), high, medium
    )
    return tiers if limit is None else tiers.limit(limit)


def kpi_reports(clean: DataFrame) -> dict[str, DataFrame]:
    """Build the five reports above, keyed by name, from a single scan of one ledger snapshot."""
    keys = ("supplier", "payment_month", "expense_type")
    grouped_by = coalesce(*[when(grouping(key) == 0, key) for key in keys])
    totals = materialize(
        clean.groupingSets([[key] for key in keys], *keys).agg(
            grouped_by.alias("grouped_by"), *spend_aggs()
        )
    )
    by_supplier, by_month, by_type = (
        totals.filter(col("grouped_by") == key) for key in keys
    )
    return {
        "headline_kpis": _headline_kpis(by_supplier),
        "top_suppliers": _rank_top_suppliers(by_supplier, TOP_SUPPLIERS, "supplier"),
        "supplier_concentration": _compute_supplier_concentration(by_supplier, CUTOFFS),
        "monthly_trend": trend_report(by_month),
        "expense_tiers": _assign_expense_tiers(by_type, HIGH_TIER, MEDIUM_TIER),
    }


def spend_mix(clean: DataFrame, by: str = "supplier_type") -> DataFrame:
    """Return spend in billions, share of total spend and row count for each value of ``by``."""
    return with_global_aggregates(
        aggregate_spend_by(clean, by).drop("priced_txns"), total=F.sum("spend")
    ).select(
        by,
        billions("spend").alias("spend_bn"),
        percentage("spend", "total", 1).alias("share_pct"),
        "txns",
    )


def dashboard_cube(
    clean: DataFrame, filters: Sequence[str] = DASHBOARD_FILTERS
) -> DataFrame:
    """Aggregate row count, supplier count and spend for every combination of dashboard filters.

    ``grain`` lists the active filters, which distinguishes an unset filter from a null value.
    Distinct supplier counts are not additive, so an exact count is computed for each cell.
    """
    finest_grain = aggregate_spend_by(clean, *filters, "supplier")

    # Spark's cube() would make a task hold its suppliers once per grain. Aggregating each grain
    # separately reuses the finest grain's shuffle, and no task holds more groups than it reads.
    def aggregate_at_grain(grain: list[str]) -> DataFrame:
        by_supplier = finest_grain
        if len(grain) < len(filters):
            by_supplier = finest_grain.groupBy(*grain, "supplier").agg(
                *spend_rollup_aggs()
            )
        return by_supplier.groupBy(*grain).agg(
            lit("+".join(grain) or "total").alias("grain"),
            count("supplier").alias("suppliers"),
            *spend_rollup_aggs(),
        )

    grains = [
        list(filter(None, names))
        for names in product(*[(name, None) for name in filters])
    ]
    return (
        union_by_name(*map(aggregate_at_grain, grains))
        .filter("txns > 0")
        .select(
            "grain", *filters, "txns", "suppliers", to_pounds("spend").alias("spend")
        )
    )


def trend_report(by_month: DataFrame) -> DataFrame:
    """Build the monthly trend from batch or streaming aggregates per ``payment_month``."""
    return by_month.select(
        "payment_month", millions("spend").alias("spend_m"), "txns"
    ).orderBy(asc_nulls_last("payment_month"))


def _headline_kpis(by_supplier: DataFrame) -> DataFrame:
    return by_supplier.agg(
        count("supplier").alias("suppliers"), *spend_rollup_aggs()
    ).select(
        zeroifnull("txns").alias("transactions"),
        "suppliers",
        billions("spend").alias("total_spend_bn"),
        rounded_ratio("spend", "priced_txns", 0).alias("avg_transaction"),
    )


def _rank_top_suppliers(by_supplier: DataFrame, n: int, by: str) -> DataFrame:
    top_n = by_supplier.orderBy(*spend_desc_order(by)).limit(n)
    return top_n.select(by, millions("spend").alias("spend_m"), "txns")


def _compute_supplier_concentration(
    by_supplier: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    return top_shares(by_supplier, cutoffs).select(*[f"top{n}_pct" for n in cutoffs])


def _assign_expense_tiers(by_type: DataFrame, high: float, medium: float) -> DataFrame:
    spend = col("spend")
    tier = when(spend >= decimal_literal(high), "High").when(
        spend >= decimal_literal(medium), "Medium"
    )
    return by_type.orderBy(*spend_desc_order("expense_type")).select(
        "expense_type",
        millions(spend).alias("spend_m"),
        tier.otherwise("Low").alias("tier"),
    )
