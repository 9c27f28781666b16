"""Base aggregations shared by all spend reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_last


def spend_aggs() -> list[Column]:
    """Return aggregates for exact ``spend``, ``txns`` and ``priced_txns`` (non-null amounts)."""
    return [
        F.sum("amount").alias("spend"),
        count("*").alias("txns"),
        count("amount").alias("priced_txns"),
    ]


def spend_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up :func:`spend_aggs` results to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("spend", "txns", "priced_txns")]


def aggregate_spend_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute :func:`spend_aggs` per group, with partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(*spend_aggs())


def spend_desc_order(*tie_breakers: str) -> list[Column]:
    """Return the ranking order: ``spend`` descending, ``tie_breakers`` ascending, nulls last."""
    return [desc_nulls_last("spend"), *map(asc_nulls_last, tie_breakers)]
