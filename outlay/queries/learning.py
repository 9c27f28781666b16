"""Machine learning queries. Tests check each model's accuracy on holdout data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from outlay.learning import anomalies, coding, forecast, segments
from outlay.learning.name_matcher import NameMatcher
from outlay.queries.stages import clean
from outlay.sources.tables import read_table

# Models are trained on payments before this date and evaluated on payments on or after it.
HOLDOUT_START_DATE = date(2024, 1, 1)


def learn_expense_type(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict expense types for unlabelled and holdout rows, training on rows before ``split``."""
    return coding.predict_expense_types(clean(spark, data_dir), split)


def learn_supplier_type(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict supplier types for holdout rows and rows whose type is unknown."""
    return coding.predict_supplier_types(clean(spark, data_dir), split)


def learn_name_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a name matcher, then score unlabelled pairs and a holdout set of every fifth pair."""
    reviews_df = read_table(spark, data_dir, "name_reviews")
    is_holdout = col("same_supplier").isNull() | (col("review_id") % 5 == 0)
    scored_df = NameMatcher.fit(reviews_df.filter(~is_holdout)).score(
        reviews_df.filter(is_holdout)
    )
    return scored_df.select("review_id", "match_score", "predicted_same")


def forecast_monthly_spend(
    spark: SparkSession, data_dir: str, split: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return a 12-month spend forecast per supplier type, alongside actuals."""
    return forecast.forecast_monthly_spend(clean(spark, data_dir), split)


def cluster_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers into five segments by payment frequency, amount and regularity."""
    return segments.cluster_suppliers(clean(spark, data_dir))


def score_unusual_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clean rows by an anomaly score based on amount, timing and categorization."""
    return anomalies.score_unusual_payments(clean(spark, data_dir, sift=True))
