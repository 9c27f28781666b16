"""Training data sampling and holdout splits, deterministic across runs and partitionings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    lit,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from outlay.plans.joins import lookup
from outlay.plans.ranking import top

_OVERSAMPLE_ROWS = 50


def held_out() -> Column:
    """Return a predicate matching the third of ``doc_id`` values held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def sample_documents(
    documents: DataFrame, size: int, per: Sequence[str] = ()
) -> DataFrame:
    """Sample at most ``size`` rows, overall or ``per`` group, as ``(doc_id, *per, text)``.

    The rows with the lowest hashes are selected. Groups are counted first so that the scan can
    prefilter each to just over twice ``size`` rows, and only those are ranked.
    """
    uniform_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 1) / 2.0**63
    df = documents.select("doc_id", *per, "text")
    rates = df.groupBy(*per).agg(
        try_divide(lit(2 * size + _OVERSAMPLE_ROWS), count("*"))
    )
    rates = rates.toDF(*per, "share")
    with_rate = (
        lookup(df, rates, per) if per else df.withColumn("share", rates.scalar())
    )
    candidates = with_rate.filter(uniform_hash <= col("share"))
    return top(candidates, [uniform_hash, col("text")], size, per).select(df.columns)
