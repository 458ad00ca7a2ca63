"""Session duration, concurrency and service load metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    stack,
    timestamp_millis,
    unix_millis,
    weekday,
    when,
)

from tierwise.columns import DATE, END, START, TIER
from tierwise.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    time_bucket,
    millis_to_date,
    period_start,
    whole_hours,
)
from tierwise.operators.running import TIME_BLOCK_MS, histogram_percentile, running_sums
from tierwise.operators.sessions import session_duration_ms


def compute_session_length_stats(sessions: DataFrame) -> DataFrame:
    """Compute exact duration percentiles and the time lost to whole-hour truncation, per month and tier."""
    group_cols = ["month_start", TIER]
    histogram = sessions.groupBy(
        period_start(DATE, "month").alias("month_start"),
        TIER,
        session_duration_ms().alias("length"),
    ).agg(count("*").alias("sessions"))
    duration_ms = col("length")
    session_count = col("sessions")
    return (
        running_sums(histogram, group_cols, "length", ["sessions"], MINUTE_MS)
        .groupBy(*group_cols)
        .agg(
            F.sum(session_count).alias("sessions"),
            F.sum(when(duration_ms == 0, session_count).otherwise(0)).alias(
                "zero_length"
            ),
            F.sum(session_count * duration_ms).alias("total_ms"),
            F.sum(session_count * whole_hours(duration_ms)).alias("credited_hours"),
            F.sum(session_count * (duration_ms % HOUR_MS)).alias("lost_ms"),
            histogram_percentile("length", "sessions", 50).alias("median_ms"),
            histogram_percentile("length", "sessions", 90).alias("p90_ms"),
        )
    )


def compute_daily_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute each date's peak number of concurrent sessions and when it was first reached.

    Concurrency is measured per millisecond, with inclusive session bounds.
    """
    boundary_deltas = stack(
        lit(2), unix_millis(START), lit(1), unix_millis(END) + 1, lit(-1)
    )
    net_changes = (
        sessions.select(DATE, boundary_deltas.alias("ms", "change"))
        .groupBy(DATE, "ms")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("opened")
        )
    )
    concurrent_sessions = col("change_before") + col("change")
    earliest_peak_sort_key = concurrent_sessions * (2 * DAY_MS) - col("ms")
    return (
        running_sums(net_changes, [DATE], "ms", ["change", "opened"], TIME_BLOCK_MS)
        .groupBy(DATE)
        .agg(
            F.max(col("opened_before") + col("opened")).alias("sessions"),
            F.max(concurrent_sessions).alias("peak_sessions"),
            timestamp_millis(max_by("ms", earliest_peak_sort_key)).alias("peak_at"),
        )
    )


def aggregate_usage_by_hour_of_week(sessions: DataFrame) -> DataFrame:
    """Aggregate active sessions and session time by tier, weekday (Monday is 1) and UTC hour."""
    start_ms = unix_millis(START)
    end_ms = unix_millis(END)
    hour_start_ms = col("epoch_hour") * HOUR_MS
    return (
        sessions.withColumn(
            "epoch_hour",
            explode(
                sequence(time_bucket(start_ms, HOUR_MS), time_bucket(end_ms, HOUR_MS))
            ),
        )
        .groupBy(
            TIER,
            (weekday(millis_to_date(hour_start_ms)) + 1).alias("weekday"),
            pmod("epoch_hour", lit(24)).cast("int").alias("hour"),
        )
        .agg(
            count("*").alias("sessions"),
            F.sum(
                least(end_ms, hour_start_ms + HOUR_MS)
                - greatest(start_ms, hour_start_ms)
            ).alias("session_ms"),
        )
    )
