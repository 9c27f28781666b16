"""Resolve the current version of each reissued file and report what the reissues changed.

A *delivery* is a full replacement of one source file. ``deliveries`` holds the metadata
``(delivery_id, filename, received_at)``, and ``delivery_lines`` the raw rows by ``delivery_id``.
A delivery with no rows withdraws its file.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from outlay.functions.money import to_pounds
from outlay.operators.cleaning import LINE_KEY_COLUMNS, standardize, with_month
from outlay.plans.joins import lookup
from outlay.plans.totals import union_by_name
from outlay.schema import USED_COLUMNS


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the most recently received delivery for each file, breaking ties by highest ID."""
    return (
        deliveries.groupBy("filename")
        .agg(F.max(_version_key()).alias("latest"))
        .select("latest.delivery_id", "filename", "latest.received_at")
    )


def restatement_changes(
    raw: DataFrame, deliveries: DataFrame, delivery_lines: DataFrame
) -> DataFrame:
    """Return the clean rows that reissues ``added`` to or ``removed`` from the original ledger.

    A corrected row yields one of each. Rows that were only reformatted or moved are omitted.
    """
    comparison = _compare_snapshots(
        raw, deliveries, delivery_lines, known_then=lit(False)
    )
    change = when(col("in_now"), "added").otherwise("removed")
    return with_month(
        comparison.filter("in_then != in_now").withColumn("change", change), "change"
    )


def monthly_trend_as_of(
    raw: DataFrame, deliveries: DataFrame, delivery_lines: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compare totals as of ``cutoff`` with the restated totals for each month before it."""
    cutoff_ts = lit(cutoff.isoformat()).cast("timestamp_ntz")
    comparison = _compare_snapshots(
        raw, deliveries, delivery_lines, col("received_at") < cutoff_ts
    )
    aggs = []
    for snapshot in ("then", "now"):
        in_snapshot = col(f"in_{snapshot}")
        aggs.append(count_if(in_snapshot).alias(f"txns_{snapshot}"))
        aggs.append(
            to_pounds(F.sum(when(in_snapshot, col("amount")))).alias(
                f"spend_{snapshot}"
            )
        )
    return (
        with_month(comparison, "in_then", "in_now")
        .filter(col("payment_month") < cutoff_ts)
        .groupBy("payment_month")
        .agg(*aggs)
    )


def _version_key() -> Column:
    return struct("received_at", "delivery_id")


def _compare_snapshots(
    raw: DataFrame, deliveries: DataFrame, delivery_lines: DataFrame, known_then: Column
) -> DataFrame:
    """Return the distinct clean rows of two ledger snapshots, flagged ``in_then`` and ``in_now``.

    The earlier snapshot includes only deliveries that satisfy ``known_then``. The snapshots share
    most rows, so they are parsed and deduplicated together in a single shuffle.
    """
    versions = deliveries.groupBy("filename").agg(
        F.max(when(known_then, _version_key()))["delivery_id"].alias("id_then"),
        F.max(_version_key())["delivery_id"].alias("id_now"),
    )
    active_versions = versions.drop("filename").withColumn(
        "delivery_id",
        explode(array_distinct(array_compact(array("id_then", "id_now")))),
    )
    # Original rows have a null delivery_id and stay active until their file has a delivery.
    original = lookup(raw, versions, ["filename"])
    reissued = lookup(delivery_lines, active_versions, ["delivery_id"], "inner")
    flags = ["delivery_id <=> id_then AS in_then", "delivery_id <=> id_now AS in_now"]
    combined = union_by_name(original, reissued).selectExpr(*USED_COLUMNS, *flags)
    return (
        standardize(combined.filter("in_then OR in_now"), "in_then", "in_now")
        .groupBy(*LINE_KEY_COLUMNS)
        .agg(bool_or("in_then").alias("in_then"), bool_or("in_now").alias("in_now"))
    )
