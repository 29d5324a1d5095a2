"""Listener segmentation by hour-of-day listening patterns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.clock import LOCAL_UTC_OFFSET_HOURS, to_local_timestamp
from playtrail.sources.scratch import materialize

_HOURS = range(24)


class HabitSegments(NamedTuple):
    """The segment assigned to each listener, and the centroid (mean profile) of each segment."""

    listeners: DataFrame
    centres: DataFrame


def build_hourly_profiles(
    plays: DataFrame, min_plays: int = 20, offset_hours: float = LOCAL_UTC_OFFSET_HOURS
) -> DataFrame:
    """Return the ``profile`` (share of plays per local hour) and ``peak_hour`` of listeners with at least ``min_plays``."""
    count_exprs = ", ".join(f"count_if(hour = {hour})" for hour in _HOURS)
    return (
        plays.withColumn("hour", F.hour(to_local_timestamp("played_at", offset_hours)))
        .groupBy("listener_id")
        .agg(F.count("*").alias("plays"), F.expr(f"array({count_exprs}) AS counts"))
        .filter(F.col("plays") >= min_plays)
        .selectExpr(
            "listener_id",
            "plays",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, count -> count / plays) AS profile",
        )
    )


def cluster_habit_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> HabitSegments:
    """Cluster hourly profiles with k-means. ``distance`` is the Euclidean distance to the segment's centroid."""
    profiles = materialize(profiles)
    if not profiles.isEmpty():
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        assigned_df = (
            KMeans(k=num_segments, seed=seed, maxIter=100, predictionCol="cluster_no")
            .fit(features_df)
            .transform(features_df)
        )
    else:
        assigned_df = profiles.withColumn("cluster_no", F.lit(0))

    mean_exprs = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    centroids = materialize(
        assigned_df.groupBy("cluster_no").agg(
            F.count("*").alias("listener_count"),
            F.expr(f"array({mean_exprs}) AS centre"),
        )
    )
    # The centroids are small enough to broadcast: one row per segment.
    listeners = assigned_df.join(F.broadcast(centroids), "cluster_no").selectExpr(
        "listener_id",
        "plays",
        "peak_hour",
        "cluster_no",
        "sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b)) AS distance",
    )
    return HabitSegments(listeners, centroids)
