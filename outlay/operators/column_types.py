"""Type inference for string columns. Checks every value so a late mismatch cannot break a load."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from outlay.functions.columns import column
from outlay.functions.dates import parse_date
from outlay.functions.money import DECIMAL_NUMBER
from outlay.functions.text import trim_text
from outlay.operators.profiling import get_data_columns

# These columns look numeric but must stay strings to preserve leading zeros.
IDENTIFIERS = ("transaction number", "transaction_number")

_NUMBER_PATTERNS = {"bigint": r"[+-]?[0-9]++", "double": DECIMAL_NUMBER}


def infer_column_types(
    df: DataFrame, string_columns: Collection[str] = IDENTIFIERS
) -> DataFrame:
    """Return each column's non-null count and inferred type.

    The type is the first of bigint, double and date that fits every value. All other columns are
    strings, including those with no values or listed in ``string_columns``.
    """
    column_names = get_data_columns(df)
    name_array = lit(column_names).cast("array<string>")
    value_array = array(*[column(name) for name in column_names]).cast("array<string>")
    cells = df.select(
        explode(map_from_arrays(name_array, value_array)).alias("column_name", "value")
    )
    # Add a null placeholder per column so that the columns of an empty table are still reported.
    one_row = df.sparkSession.range(1, numPartitions=1)
    return infer_cell_types(
        cells.union(one_row.select(explode(name_array), lit(None))), string_columns
    )


def infer_cell_types(
    cells: DataFrame, string_columns: Collection[str] = IDENTIFIERS
) -> DataFrame:
    """Infer types as in :func:`infer_column_types` from unpivoted ``(column_name, value)`` rows."""
    value = col("value")
    # Most values are plain text, so check the first character to skip the three parse attempts.
    narrowest_type = (
        when(~value.rlike(r"^\p{Zs}*+[-+.0-9]"), "string")
        .when(_parse_as("bigint", value).isNotNull(), "bigint")
        .when(_parse_as("double", value).isNotNull(), "double")
        .when(_parse_as("date", value).isNotNull(), "date")
    )

    def all_values_match(*types: str) -> Column:
        return count_if(col("type").isin(*types)) == count(value)

    column_type = (
        when((count(value) == 0) | col("column_name").isin(*string_columns), "string")
        .when(all_values_match("bigint"), "bigint")
        .when(all_values_match("bigint", "double"), "double")
        .when(all_values_match("date"), "date")
        .otherwise("string")
    )
    return (
        cells.withColumn("type", narrowest_type)
        .groupBy("column_name")
        .agg(count(value).alias("non_null"), column_type.alias("column_type"))
    )


def apply_column_types(
    df: DataFrame, column_types: DataFrame | None = None
) -> DataFrame:
    """Cast each column to the type reported by :func:`infer_column_types`."""
    column_types = infer_column_types(df) if column_types is None else column_types
    type_by_column = {
        row.column_name: row.column_type for row in column_types.collect()
    }
    return df.select(
        *[
            _parse_as(type_by_column.get(name, "string"), column(name)).alias(name)
            for name in df.columns
        ]
    )


def _parse_as(type_name: str, text: Column) -> Column:
    if type_name == "string":
        return text
    if type_name == "date":
        return parse_date(text)
    text = trim_text(text)
    return when(
        text.rlike(rf"^{_NUMBER_PATTERNS[type_name]}\z"), text.try_cast(type_name)
    )
