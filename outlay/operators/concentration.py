"""Supplier spend concentration metrics, overall and for segments with procurement risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from outlay.functions.money import percentage, to_pounds
from outlay.functions.text import has_text
from outlay.operators.spend import spend_desc_order, aggregate_spend_by
from outlay.plans.checkpoints import materialize
from outlay.plans.ranking import with_running_totals, top
from outlay.plans.totals import union_by_name, with_global_aggregates

CUTOFFS = (10, 50)


def top_shares(
    by_supplier: DataFrame, cutoffs: Sequence[int], per: Sequence[str] = ()
) -> DataFrame:
    """Compute each segment's totals, ``top_supplier`` and ``top<n>_pct`` from supplier totals.

    Only the top suppliers are ranked. They are then unioned with the segment totals and
    aggregated, which avoids both a join and a window over an entire segment.
    """
    by_supplier = materialize(by_supplier.select(*per, "supplier", "spend", "txns"))
    top_suppliers = top(
        by_supplier, spend_desc_order("supplier"), max(cutoffs), per
    ).select(
        *per,
        "position",
        col("supplier").alias("leader"),
        col("spend").alias("leader_spend"),
    )
    totals = by_supplier.groupBy(*per).agg(
        F.sum("txns").alias("txns"),
        count("supplier").alias("suppliers"),
        F.sum("spend").alias("spend"),
    )
    position = col("position")
    shares = [
        percentage(F.sum(when(position <= n, col("leader_spend"))), F.sum("spend"), 1)
        for n in cutoffs
    ]
    return (
        union_by_name(totals, top_suppliers)
        .groupBy(*per)
        .agg(
            *[F.sum(name).alias(name) for name in ("txns", "suppliers", "spend")],
            min_by("leader", position).alias("top_supplier"),
            *[share.alias(f"top{n}_pct") for n, share in zip(cutoffs, shares)],
        )
    )


def segment_concentration(
    clean: DataFrame, segment: str = "supplier_type", cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute the top suppliers' spend share per segment, to separate vendors from grantees."""
    shares = top_shares(
        aggregate_spend_by(clean, segment, "supplier"), cutoffs, per=[segment]
    )
    return shares.select(segment, *[f"top{n}_pct" for n in cutoffs])


def operational_concentration(
    classified: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Compute totals and supplier concentration per ``spend_class`` (transfer or operational).

    Grants to a few bodies dominate the overall figure, but the risk is in operational spend.
    """
    by_class = top_shares(
        aggregate_spend_by(classified, "spend_class", "supplier"),
        cutoffs,
        ["spend_class"],
    )
    return with_global_aggregates(by_class, total=F.sum("spend")).select(
        "spend_class",
        "txns",
        "suppliers",
        to_pounds("spend").alias("spend"),
        percentage("spend", "total", 1).alias("share_pct"),
        "top_supplier",
        *[f"top{n}_pct" for n in cutoffs],
    )


def vendor_dependence(clean: DataFrame, supplier_type: str = "Vendor") -> DataFrame:
    """Compute the vendor count, top vendor's share and ``hhi`` for each expense type.

    The Herfindahl-Hirschman index sums the squared percentage shares; a sole vendor gives 10,000.
    Vendors with zero or negative net spend are excluded.
    """
    purchases = clean.filter(
        (col("supplier_type") == supplier_type) & has_text("supplier")
    )
    spend = to_pounds("spend")
    total = to_pounds(F.sum("spend"))
    return (
        aggregate_spend_by(purchases, "expense_type", "supplier")
        .filter("spend > 0")
        .groupBy("expense_type")
        .agg(
            count("*").alias("vendors"),
            total.alias("spend"),
            min_by("supplier", struct(-col("spend"), "supplier")).alias("top_vendor"),
            percentage(F.max("spend"), total).alias("top_share_pct"),
            (F.sum(spend * spend) / (total * total) * 10_000).alias("hhi"),
        )
    )


def supplier_pareto(clean: DataFrame) -> DataFrame:
    """Compute the Pareto curve: each supplier's rank, spend share and cumulative share."""
    by_supplier = materialize(
        aggregate_spend_by(clean.filter("amount IS NOT NULL"), "supplier").select(
            "supplier", "spend"
        )
    )
    ranked = with_running_totals(
        with_global_aggregates(by_supplier, total=F.sum("spend")),
        spend_desc_order("supplier"),
        position=lit(1),
        spend_so_far=col("spend"),
    )
    return ranked.select(
        "supplier",
        "position",
        to_pounds("spend").alias("spend"),
        percentage("spend", "total").alias("share_pct"),
        percentage("spend_so_far", "total").alias("cumulative_pct"),
    )
