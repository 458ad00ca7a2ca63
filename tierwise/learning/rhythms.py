"""Segment users by the hours of the day at which they start sessions."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    unix_millis,
    zip_with,
)

from tierwise.columns import START, USER
from tierwise.functions.clock import HOUR_MS, time_bucket
from tierwise.learning.convergence import require_convergence
from tierwise.operators.sessions import sessionize
from tierwise.runtime import checkpoint
from tierwise.sources.tables import save_table

_USERS_PER_PARTITION = 50_000


def cluster_activity_profiles(
    events: DataFrame,
    summary_path: str,
    num_segments: int = 4,
    min_sessions: int = 10,
    restarts: int = 3,
    seed: int = 0,
    max_steps: int = 2_000,
) -> DataFrame:
    """Return each user's `sessions`, k-means `segment` and squared `distance` to the segment centroid.

    A profile holds the fraction of a user's sessions that start in each UTC hour. Users with fewer
    than `min_sessions` get a null segment because their profiles are too noisy. The lowest-cost model
    of `restarts` runs is used. Each segment's `users` and `mean_profile` are written to `summary_path`.
    Raises `ConvergenceError` if any run reaches `max_steps` iterations.
    """
    hourly_shares_sql = ", ".join(
        f"count_if(hour = {hour}) / count(*)" for hour in range(24)
    )
    profiles = checkpoint(
        sessionize(events)
        .withColumn("hour", pmod(time_bucket(unix_millis(START), HOUR_MS), lit(24)))
        .groupBy(USER)
        .agg(
            count("*").cast("int").alias("sessions"),
            expr(f"array({hourly_shares_sql})").alias("profile"),
        )
    )
    has_min_sessions = col("sessions") >= min_sessions
    assignments = _assign_clusters(
        profiles.where(has_min_sessions), num_segments, restarts, seed, max_steps
    )
    mean_profile = array(*(avg(col("profile")[hour]) for hour in range(24))).alias(
        "mean_profile"
    )
    summary = save_table(
        assignments.groupBy("segment").agg(count("*").alias("users"), mean_profile),
        summary_path,
    )

    squared_diffs = zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias(
        "distance"
    )
    # Broadcast the summary, which has only one row per segment.
    clustered_users = assignments.join(broadcast(summary), "segment").select(
        USER, "sessions", "segment", distance
    )
    return clustered_users.unionByName(
        profiles.where(~has_min_sessions).select(USER, "sessions"),
        allowMissingColumns=True,
    )


def _assign_clusters(
    profiles: DataFrame, num_segments: int, restarts: int, seed: int, max_steps: int
) -> DataFrame:
    num_users = profiles.count()
    if num_users == 0:
        return profiles.withColumn("segment", lit(0))
    # K-means samples initial centroids by row position, so partitioning and row order must depend only on the data.
    partitioned_df = profiles.repartition(
        math.ceil(num_users / _USERS_PER_PARTITION), USER
    ).sortWithinPartitions(USER)
    features_df = checkpoint(
        partitioned_df.withColumn("features", array_to_vector("profile"))
    )
    models = [
        KMeans(
            k=num_segments,
            seed=seed + restart,
            maxIter=max_steps,
            predictionCol="segment",
        ).fit(features_df)
        for restart in range(restarts)
    ]
    iterations = max(model.summary.numIter for model in models)
    require_convergence("k-means", iterations, iterations < max_steps)
    # Equivalent clusterings differ in cost only by floating-point error. Round so ties go to the first model.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return best_model.transform(features_df)
