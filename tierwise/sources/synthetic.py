"""Seeded, uniformly random events for trial runs and load tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, timestamp_millis

from tierwise.columns import EVENT_TIME, PUBLISHED_USER
from tierwise.functions.hashing import hash_to_integer

DEFAULT_START = dt.datetime(2019, 6, 1)
DEFAULT_END = dt.datetime(2019, 7, 1)

# About 128 MB of CSV.
_ROWS_PER_TASK = 4_000_000


def generate_events(
    spark: SparkSession,
    rows: int = 999,
    num_users: int = 5,
    start: dt.datetime = DEFAULT_START,
    end: dt.datetime = DEFAULT_END,
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Generate `rows` events for users u1, u2, ... with millisecond timestamps from `start` to `end` inclusive.

    Naive datetimes are interpreted as UTC. Each row is derived from a hash of its ID and the seed, so the
    result is deterministic regardless of `partitions` or task retries.
    """
    start_ms = _epoch_ms(start)
    end_ms = _epoch_ms(end)
    if rows < 0 or num_users < 1 or end_ms < start_ms:
        raise ValueError("need rows >= 0, users >= 1 and start <= end")
    partitions = partitions or max(
        spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK
    )
    row_id = col("id")
    user_number = 1 + hash_to_integer(row_id, seed, "user", num_users)
    event_ms = start_ms + hash_to_integer(row_id, seed, "time", end_ms - start_ms + 1)
    return spark.range(0, rows, numPartitions=partitions).select(
        concat(lit("u"), user_number.cast("string")).alias(PUBLISHED_USER),
        timestamp_millis(event_ms).alias(EVENT_TIME),
    )


def _epoch_ms(timestamp: dt.datetime) -> int:
    tz_aware = (
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.timezone.utc)
    )
    return (tz_aware - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(
        milliseconds=1
    )
