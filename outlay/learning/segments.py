"""Cluster suppliers by payment pattern, such as one-off, routine, or large and irregular."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log,
    stddev_pop,
)

from outlay.functions.money import to_pounds
from outlay.plans.checkpoints import materialize


def cluster_suppliers(
    clean_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each paid supplier's payment statistics and k-means ``segment``.

    The features are log payment count, log mean payment and number of active months, each
    standardized to unit variance. Segments are numbered in ascending order of mean payment.
    """
    stats_df = materialize(
        clean_df.filter("supplier IS NOT NULL AND amount > 0")
        .groupBy("supplier")
        .agg(
            count("*").alias("txns"),
            (to_pounds(F.sum("amount")) / count("*")).alias("avg_amount"),
            count_distinct("payment_month").alias("active_months"),
        )
    )
    features = [log("txns"), log("avg_amount"), col("active_months")]
    supplier_count, *moments = stats_df.agg(
        count("*"), *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    if supplier_count == 0:
        return stats_df.withColumn("segment", lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
    features_df = stats_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01, solver="row").fit(
        features_df
    )
    centroid_amounts = [centroid[1] for centroid in model.clusterCenters()]
    cluster_order = sorted(
        range(len(centroid_amounts)), key=centroid_amounts.__getitem__
    )
    segment = (array_position(lit(cluster_order), col("prediction")) - 1).cast("int")
    return model.transform(features_df).select(
        *stats_df.columns, segment.alias("segment")
    )
