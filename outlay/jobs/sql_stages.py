"""Temporary views that let analysts query the three ledger stages in SQL."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators.cleaning import deduplicate, standardize
from outlay.plans.checkpoints import materialize_as_table

STAGES = ("raw", "standardized", "clean")


def register(df: DataFrame, name: str, materialize: bool = False) -> DataFrame:
    """Register ``df`` as a temporary view, replacing any existing view with that name.

    By default each query recomputes the view; with ``materialize`` it is computed once, eagerly.
    """
    if materialize:
        df = materialize_as_table(df)
    df.createOrReplaceTempView(name)
    return df


def register_stages(raw_df: DataFrame, materialize_clean: bool = False) -> None:
    """Register the views ``raw``, ``standardized`` and ``clean`` in the session of ``raw_df``."""
    register(raw_df, "raw")
    standardized_df = register(standardize(raw_df), "standardized")
    register(deduplicate(standardized_df), "clean", materialize_clean)


def stage_counts(spark: SparkSession) -> DataFrame:
    """Count rows and distinct suppliers per stage. Neither count should increase downstream."""
    queries = [
        f"SELECT '{stage}' AS stage, count(*) AS rows,"
        f" count(DISTINCT supplier) AS distinct_suppliers FROM {stage}"
        for stage in STAGES
    ]
    return spark.sql(" UNION ALL ".join(queries))
