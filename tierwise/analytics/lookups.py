"""Combine sessions and tiers with raw events, point-in-time lookups and archived sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from tierwise.columns import (
    DATE,
    END,
    EVENT_TIME,
    HOURS,
    CUMULATIVE_HOURS,
    CUMULATIVE_SESSIONS,
    START,
    TIER,
    USER,
)
from tierwise.functions.clock import truncate_to_millis, utc_date, whole_hours
from tierwise.functions.tiers import assign_tier
from tierwise.operators.busy_users import find_skewed_users
from tierwise.operators.joins import lookup_join, salted_join
from tierwise.operators.running import as_of
from tierwise.operators.sessions import to_event_times, sessionize
from tierwise.operators.totals import (
    START_MS,
    label_sessions,
    cumulative_window,
    with_running_totals,
)
from tierwise.rules import DEFAULT_TIER_RULE, TierRule
from tierwise.runtime import checkpoint

_MAX_SHARDS = 256


def enrich_events_with_sessions(
    events: DataFrame, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Add the session start, `session_no` and tier to each event, dropping rows with a null timestamp."""
    valid_events = events.where(col(EVENT_TIME).isNotNull()).withColumn(
        "_date", utc_date(EVENT_TIME)
    )
    skew_predicate = find_skewed_users(valid_events)
    sessions = label_sessions(events, rule, skew_predicate).select(
        USER,
        col(DATE).alias("_date"),
        START,
        END,
        col(CUMULATIVE_SESSIONS).alias("session_no"),
        TIER,
    )
    # Each event joins only the few sessions of its user-day. Only skewed users can have hot keys that need salting.
    salt_buckets = when(
        expr(skew_predicate),
        min(events.sparkSession.sparkContext.defaultParallelism, _MAX_SHARDS),
    ).otherwise(1)
    return (
        salted_join(valid_events, sessions, [USER, "_date"], "inner", salt_buckets)
        .where(truncate_to_millis(EVENT_TIME).between(col(START), col(END)))
        .drop("_date", END)
    )


def join_user_state_as_of(
    events: DataFrame,
    lookups: DataFrame,
    time_column: str,
    rule: TierRule = DEFAULT_TIER_RULE,
) -> DataFrame:
    """Join each row of `lookups` to its user's state as of `time_column`.

    The added columns are `sessions`, `hours`, the tier and `last_event`. Later events are ignored,
    so an open session counts only up to the lookup time. Rows with a null user never match.
    Later events never change an earlier session start, so each user is sessionized only once,
    regardless of their number of lookups.
    """
    rule.require_lifetime()
    lookups_with_ms = lookups.withColumn("ms", unix_millis(time_column))
    user_cutoffs = (
        lookups_with_ms.where(col(USER).isNotNull())
        .groupBy(USER)
        .agg(F.max("ms").alias("asked_until"))
    )
    relevant_events = checkpoint(
        lookup_join(events.select(USER, EVENT_TIME), user_cutoffs, [USER], "inner")
        .where(unix_millis(EVENT_TIME) <= col("asked_until"))
        .drop("asked_until")
    )
    session_starts = with_running_totals(
        sessionize(relevant_events, rule.span_hours)
    ).select(
        USER,
        col(START_MS).alias("ms"),
        col(START_MS).alias("opened_ms"),
        CUMULATIVE_SESSIONS,
        (col(CUMULATIVE_HOURS) - col(HOURS)).alias("earlier_hours"),
    )
    event_times = to_event_times(relevant_events).select(
        USER, "ms", col("ms").alias("seen_ms")
    )
    state_updates = session_starts.unionByName(event_times, allowMissingColumns=True)

    sessions = col(CUMULATIVE_SESSIONS)
    hours = col("earlier_hours") + whole_hours(col("seen_ms") - col("opened_ms"))
    return salted_join(
        lookups_with_ms,
        as_of(lookups_with_ms, state_updates, [USER], "ms"),
        [USER, "ms"],
    ).select(
        *lookups.columns,
        coalesce(sessions, lit(0)).alias("sessions"),
        coalesce(hours, lit(0)).alias("hours"),
        when(sessions.isNotNull(), assign_tier(sessions, hours, rule)).alias(TIER),
        timestamp_millis("seen_ms").alias("last_event"),
    )


def carry_over_archived_totals(
    events: DataFrame, archive: DataFrame, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Sessionize `events`, seeding running totals and tiers from each user's archived sessions.

    To avoid double counting, only archived sessions from before the date of the user's first event
    are included. Archived rows are deduplicated by user and start time, keeping the maximum hours.
    """
    rule.require_lifetime()
    archived_days = (
        archive.where(col(START).isNotNull())
        .groupBy(USER, truncate_to_millis(START).alias(START))
        .agg(greatest(F.max(HOURS), lit(0)).alias(HOURS))
        .groupBy(USER, utc_date(START).alias(DATE))
        .agg(count("*").alias("sessions"), F.sum(HOURS).alias(HOURS))
    )
    current_sessions = sessionize(events, rule.span_hours).select(
        USER, DATE, START, lit(1).alias("sessions"), HOURS
    )
    is_current = col(START).isNotNull()
    lifetime_window = cumulative_window(Window.partitionBy(USER).orderBy(DATE, START))
    return (
        current_sessions.unionByName(archived_days, allowMissingColumns=True)
        .withColumn(
            "first_date",
            F.min(when(is_current, col(DATE))).over(Window.partitionBy(USER)),
        )
        .where(is_current | (col(DATE) < col("first_date")))
        .withColumns(
            {
                CUMULATIVE_SESSIONS: F.sum("sessions").over(lifetime_window),
                CUMULATIVE_HOURS: F.sum(HOURS).over(lifetime_window),
            }
        )
        .where(is_current)
        .withColumn(
            TIER, assign_tier(col(CUMULATIVE_SESSIONS), col(CUMULATIVE_HOURS), rule)
        )
        .select(USER, START, CUMULATIVE_SESSIONS, CUMULATIVE_HOURS, TIER)
    )
