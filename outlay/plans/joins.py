"""Null-safe joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, struct, zeroifnull
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, StructType

from outlay.functions.columns import column
from outlay.plans.checkpoints import materialize
from outlay.plans.totals import union_by_name

BROADCAST_LIMIT_SETTING = "spark.outlay.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_BYTES_PER_ROW, _BYTES_PER_FIELD = 32, 8
_FIXED_WIDTH_TYPES = (NumericType, DateType, BooleanType)


def join_on(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``rows`` only.

    Unless one side is broadcast, a null-safe join adds its own shuffle on both sides, even right
    after an aggregation on the same keys. That plan shape lets adaptive query execution (AQE)
    split a hot key across several tasks.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined_df.drop(*key_aliases.values())


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize ``table`` and hint a broadcast join if it fits the limit, or sort-merge if not.

    AQE would make the same choice, but only after shuffling the large side.
    """
    table = materialize(table)
    return (
        broadcast(table)
        if _estimate_table_bytes(table) <= _get_broadcast_limit(table)
        else table.hint("merge")
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join using :func:`join_on`, broadcasting a small ``table`` to avoid shuffling ``rows``."""
    return join_on(rows, broadcast_if_small(table), keys, how)


def skew_aware_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left :func:`lookup` that shuffles less data but may scan ``rows`` several times.

    If ``table`` is too large to broadcast, hot keys are found by sampling ``rows``, with the sample
    sized so that their entries fit the broadcast limit. Only rows with other keys are shuffled.
    Sampling affects the join strategy used for a row, never the result.
    """
    table = materialize(table)
    table_bytes = _estimate_table_bytes(table)
    limit_bytes = max(_get_broadcast_limit(table), 0)
    if table_bytes <= limit_bytes:
        return join_on(rows, broadcast(table), keys, "left")
    max_broadcast_rows = table.count() * limit_bytes // table_bytes
    sample_df = rows.select(*map(column, keys)).sample(
        min(max_broadcast_rows / max(rows.count(), 1), 1.0), 0
    )
    hot_lookup_df = broadcast_if_small(
        join_on(table, sample_df.distinct(), keys, "semi")
    )
    unmatched_df = join_on(rows, hot_lookup_df, keys, "anti")
    return union_by_name(
        join_on(rows, hot_lookup_df, keys),
        join_on(unmatched_df, table.hint("merge"), keys, "left"),
    )


def _get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def _estimate_table_bytes(table: DataFrame) -> int:
    return (
        table.agg(F.sum(_estimate_value_bytes(struct("*"), table.schema))).first()[0]
        or 0
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in a broadcast table."""
    if not isinstance(data_type, StructType):
        return zeroifnull(octet_length(value.cast("string")))
    variable_width_sizes = [
        _estimate_value_bytes(value[field.name], field.dataType)
        for field in data_type
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return sum(
        variable_width_sizes, lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(data_type))
    )
