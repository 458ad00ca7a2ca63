"""Detect skewed users, whose event counts are high enough that their work should be split across tasks.

Skew detection only selects the execution path for a user's rows. Every path processes all rows and
produces the same result, so a sample is sufficient to choose between them.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, xxhash64

from tierwise.columns import USER

# Minimum event count for a user to be considered skewed. One task processes the default in under a second.
BUSY_EVENTS_SETTING = "spark.tierwise.busyUserEvents"
_DEFAULT_BUSY_EVENTS = 100_000

# Target number of events for one task to sort or aggregate after a shuffle by user.
TASK_EVENTS_SETTING = "spark.tierwise.eventsPerTask"
_DEFAULT_TASK_EVENTS = 1_000_000

# Expected sample size for a user at the threshold. A user at twice the threshold is then missed
# with probability below 1 in 10**14.
_SAMPLED_AT_THRESHOLD = 100

# If more than this many users are skewed, treat all users as skewed.
_LONGEST_LIST = 50_000

# SQL predicates on the user, like the one returned by `find_skewed_users`.
NOBODY = "false"
EVERYBODY = "true"


class Workload(NamedTuple):
    """A SQL predicate for skewed users (`busy`) and the estimated total number of `events` (0 if unknown)."""

    busy: str
    events: float = 0

    def by_user(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` by user, scaling the partition count rather than partition size with event volume."""
        spark = rows.sparkSession
        target_partitions = self.events / int(
            spark.conf.get(TASK_EVENTS_SETTING, str(_DEFAULT_TASK_EVENTS))
        )
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        if target_partitions <= parallelism:
            return rows.repartition(USER)
        return rows.repartition(
            math.ceil(target_partitions / parallelism) * parallelism, USER
        )


def estimate_workload(events: DataFrame) -> Workload:
    """Detect skewed users as in `find_skewed_users` and estimate the total event count in the same Spark job."""
    is_skewed = col("events") >= _resolve_threshold(None, events.sparkSession)
    groups = (
        estimate_event_counts(events)
        .groupBy(when(is_skewed, xxhash64(USER)))
        .sum("events")
        .take(_LONGEST_LIST + 2)
    )
    return Workload(
        _user_hash_predicate(
            [user_hash for user_hash, _ in groups if user_hash is not None]
        ),
        sum(count for _, count in groups),
    )


def find_skewed_users(events: DataFrame, threshold: int | None = None) -> str:
    """Return a SQL predicate matching skewed users. Triggers a Spark job over the user column.

    `threshold` is the minimum event count for a skewed user and defaults to the session setting.
    """
    return skewed_users_from_estimates(
        estimate_event_counts(events, threshold), threshold
    )


def estimate_event_counts(events: DataFrame, threshold: int | None = None) -> DataFrame:
    """Estimate the number of `events` for each user that appears in a sample."""
    sample_rate = _SAMPLED_AT_THRESHOLD / max(
        _resolve_threshold(threshold, events.sparkSession), _SAMPLED_AT_THRESHOLD
    )
    return (
        events.select(USER)
        .sample(sample_rate, seed=0)
        .groupBy(USER)
        .agg(expr(f"count(*) / {sample_rate}D AS events"))
    )


def skewed_users_from_estimates(
    estimates: DataFrame, threshold: int | None = None
) -> str:
    """Build the `find_skewed_users` predicate from `estimate_event_counts` output, allowing multiple rows per user."""
    skewed_users = (
        estimates.groupBy(USER)
        .agg(F.sum("events").alias("events"))
        .where(f"events >= {_resolve_threshold(threshold, estimates.sparkSession)}")
        .select(xxhash64(USER))
        .take(_LONGEST_LIST + 1)
    )
    return _user_hash_predicate([row[0] for row in skewed_users])


def _user_hash_predicate(hashes: list[int]) -> str:
    if len(hashes) > _LONGEST_LIST:
        return EVERYBODY
    hash_literals = ", ".join(f"{user_hash}L" for user_hash in hashes)
    return f"xxhash64({USER}) IN ({hash_literals})" if hashes else NOBODY


def _resolve_threshold(threshold: int | None, spark: SparkSession) -> int:
    return (
        int(spark.conf.get(BUSY_EVENTS_SETTING, str(_DEFAULT_BUSY_EVENTS)))
        if threshold is None
        else threshold
    )
