"""Cluster all columns in a lake by their profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.values import is_alphabetic, is_number
from lakegauge.lake import COLUMN_KEY, Lake
from lakegauge.models.features import (
    column_features,
    feature_vector,
    repartition_deterministically,
)
from lakegauge.toolkit.scratch import materialize

FEATURES = [
    "null_share",
    "distinct_share",
    "number_share",
    "letter_share",
    "length_score",
]
LENGTH_SCORE_CAP = 40


def cluster_columns(lake: Lake, num_clusters: int = 8, seed: int = 0) -> DataFrame:
    """Return each non-empty column with five features in [0, 1] and its k-means `cluster_id`."""
    value = F.col("value")
    metrics = {
        "number_share": is_number(value),
        "letter_share": is_alphabetic(value),
        "mean_length": F.length(value),
    }
    profiles = (
        column_features(lake, metrics)
        .filter(F.col("present_rows") > 0)
        .withColumn(
            "length_score", F.least(F.col("mean_length") / LENGTH_SCORE_CAP, F.lit(1.0))
        )
        .select(*COLUMN_KEY, *FEATURES)
    )
    profiles = materialize(profiles, "column-features")
    row_count = profiles.count()
    if row_count == 0:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.select("*", feature_vector(FEATURES))
    k_means = KMeans(
        k=num_clusters, seed=seed, initSteps=4, tol=1e-3, predictionCol="cluster_id"
    )
    return (
        k_means.fit(repartition_deterministically(features_df, COLUMN_KEY, row_count))
        .transform(features_df)
        .drop("features")
    )


def describe_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's `cluster_size` and centroid."""
    return clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        *(F.avg(name).alias(name) for name in FEATURES)
    )
