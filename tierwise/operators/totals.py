"""Running totals and tiers for sessions, plus aggregates per user-day and per user.

A user has at most 24 sessions a day regardless of event count, so window partition sizes are bounded
by the date range. The windows reuse the output partitioning of `sessionize`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_millis

from tierwise.columns import (
    DATE,
    END,
    HOURS,
    CUMULATIVE_HOURS,
    RECENT_SESSIONS,
    CUMULATIVE_SESSIONS,
    START,
    TIER,
    USER,
)
from tierwise.functions.clock import DAY_MS
from tierwise.functions.tiers import assign_tier
from tierwise.operators.sessions import sessionize
from tierwise.rules import DEFAULT_TIER_RULE, TierRule

START_MS = "start_ms"


def user_history_window(*extra_keys: str) -> WindowSpec:
    """Return a per-user window ordered by session start. Windows derived from it share a single sort."""
    return Window.partitionBy(USER, *extra_keys).orderBy(START_MS)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_totals(sessions: DataFrame, *extra_keys: str) -> DataFrame:
    """Add each user's cumulative sessions and hours, including the current session, and the `START_MS` sort key."""
    lifetime_window = cumulative_window(user_history_window(*extra_keys))
    return sessions.withColumn(START_MS, unix_millis(START)).withColumns(
        {
            CUMULATIVE_SESSIONS: count("*").over(lifetime_window).cast("int"),
            CUMULATIVE_HOURS: F.sum(HOURS).over(lifetime_window).cast("int"),
        }
    )


def trailing_session_count(lookback_days: int | None, *extra_keys: str) -> Column:
    """Count the current session and those starting less than `lookback_days` * 24 hours before it.

    Computed as the cumulative count minus the expired sessions, because Spark evaluates an expanding
    frame incrementally but recomputes a sliding frame for every row.
    """
    if lookback_days is None:
        return col(CUMULATIVE_SESSIONS)
    expired_window = user_history_window(*extra_keys).rangeBetween(
        Window.unboundedPreceding, -lookback_days * DAY_MS
    )
    return col(CUMULATIVE_SESSIONS) - count("*").over(expired_window).cast("int")


def with_tiers(sessions: DataFrame, rule: TierRule = DEFAULT_TIER_RULE) -> DataFrame:
    """Add the running totals and the user's tier as of each session."""
    return (
        with_running_totals(sessions)
        .withColumn(RECENT_SESSIONS, trailing_session_count(rule.lookback_days))
        .withColumn(
            TIER, assign_tier(col(RECENT_SESSIONS), col(CUMULATIVE_HOURS), rule)
        )
    )


def label_sessions(
    events: DataFrame,
    rule: TierRule = DEFAULT_TIER_RULE,
    skewed_users: str | None = None,
) -> DataFrame:
    """Sessionize events and add running totals and tiers.

    Only skewed-user detection runs eagerly, and it is skipped if `skewed_users` is provided.
    """
    return with_tiers(sessionize(events, rule.span_hours, busy=skewed_users), rule)


def daily_user_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by user and date into `first_event`, `last_event`, `sessions` and `hours`."""
    return sessions.groupBy(USER, DATE).agg(*_usage())


def user_totals(sessions: DataFrame, rule: TierRule = DEFAULT_TIER_RULE) -> DataFrame:
    """Aggregate sessions by user into `first_event`, `last_event`, `sessions`, `hours` and the resulting tier."""
    rule.require_lifetime()
    totals = sessions.groupBy(USER).agg(*_usage())
    return totals.withColumn(TIER, assign_tier(col("sessions"), col("hours"), rule))


def sum_columns(*column_names: str) -> list[Column]:
    """Return sum expressions for integer columns, preserving their names and type."""
    return [F.sum(name).cast("int").alias(name) for name in column_names]


def _usage() -> list[Column]:
    return [
        F.min(START).alias("first_event"),
        F.max(END).alias("last_event"),
        count("*").cast("int").alias("sessions"),
        F.sum(HOURS).cast("int").alias("hours"),
    ]
