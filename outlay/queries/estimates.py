"""Approximate queries based on sketches. Tests verify each stated error bound."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import sketches
from outlay.queries.stages import clean, raw, standardized


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column to within 5% in a single scan."""
    return sketches.approx_column_cardinality(raw(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per expense type, with at most 0.1% rank error."""
    return sketches.approx_amount_quantiles(clean(spark, data_dir))


def approx_frequent_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers with over 0.5% of all rows, with count error of at most 0.1% of all rows."""
    return sketches.approx_frequent_suppliers(standardized(spark, data_dir))


def approx_supplier_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing-year distinct suppliers per expense area to within 5%."""
    return sketches.approx_supplier_reach(standardized(spark, data_dir))
