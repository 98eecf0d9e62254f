"""Cluster hashtags by their hour-of-day usage profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.aggregates import sum_or_zero
from tagtide.models.forecast import MIN_ACTIVE_WINDOWS
from tagtide.models.training import UNTIL_CONVERGED
from tagtide.scratch import materialize_with_metrics, write_and_read

_HOURS = range(24)


def build_daily_profiles(
    volumes: DataFrame, min_windows: int = MIN_ACTIVE_WINDOWS
) -> DataFrame:
    """Return each hashtag's `profile` (its 24 hourly shares of volume) and `peak_hour`.

    Hashtags active in fewer than `min_windows` windows are excluded.
    """
    hour = F.hour("window_start")
    hourly_volumes = F.array(
        *(sum_or_zero(F.when(hour == h, F.col("volume"))) for h in _HOURS)
    )
    totals = volumes.groupBy("hashtag").agg(
        F.count("*").alias("windows"),
        F.sum("volume").alias("total"),
        hourly_volumes.alias("by_hour"),
    )
    peak_hour = F.array_position("by_hour", F.array_max("by_hour")) - 1
    return totals.filter(F.col("windows") >= min_windows).select(
        "hashtag",
        peak_hour.cast("int").alias("peak_hour"),
        F.transform("by_hour", lambda volume: volume / F.col("total")).alias("profile"),
    )


def cluster_daily_profiles(
    volumes: DataFrame, profiles_path: str, clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster the profiles with k-means and write the centroids to `profiles_path`.

    Returns each hashtag's `cluster` and its Euclidean `distance` from the centroid.
    """
    profiles = materialize_with_metrics(build_daily_profiles(volumes))
    if profiles.count:
        features_df = profiles.rows.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            k=clusters, seed=seed, maxIter=UNTIL_CONVERGED, predictionCol="cluster"
        )
        assignments = kmeans.fit(features_df).transform(features_df)
    else:
        assignments = profiles.rows.withColumn("cluster", F.lit(0))
    mean_profile = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    centroids = assignments.groupBy("cluster").agg(
        F.count("*").alias("members"), mean_profile.alias("mean_profile")
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: F.pow(x - mean, 2)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(
        F.broadcast(write_and_read(centroids, profiles_path)), "cluster"
    ).select("hashtag", "peak_hour", "cluster", distance.alias("distance"))
