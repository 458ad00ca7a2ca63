"""Queries that return sessions, or events enriched with their sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.analytics.activity import summarise_user_days
from tierwise.analytics.lookups import (
    carry_over_archived_totals,
    enrich_events_with_sessions,
)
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
from tierwise.functions.clock import to_utc_ntz
from tierwise.jobs.reports import published_sessions
from tierwise.jobs.session_table import write_session_table
from tierwise.operators.sessions import (
    sessionize,
    sessionize_with_counts,
    sessionize_with_pauses,
)
from tierwise.operators.timelines import sessionize_timelines
from tierwise.operators.totals import label_sessions, with_running_totals
from tierwise.plans.common_sql import (
    EVENTS_SQL,
    SESSIONS_SQL,
    TRAILING_SESSIONS_SQL,
    truncated_timestamp_sql,
    events_sql,
    utc_timestamp_sql,
    sessions_sql,
    tier_sql,
)
from tierwise.rules import TRAILING_30_DAY_RULE, TierRule
from tierwise.runtime import new_scratch_path
from tierwise.sources.events import as_events
from tierwise.sources.tables import load_table

_BOUNDS = "s AS session_start_timestamp, e AS session_end_timestamp, hours AS session_active_time"


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last event timestamps and the event counts for each user-day."""
    return summarise_user_days(load_table(spark, data_dir, "user_events"))


USER_DAY_ACTIVITY_SQL = f"""
    SELECT user_id, d AS date, min(t) AS first_event, max(t) AS last_event,
           count(*) AS events, count(DISTINCT t) AS instants
    FROM ({EVENTS_SQL}) GROUP BY ALL"""


def anchored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions that last under five hours and do not cross midnight, with their event counts."""
    return sessionize_with_counts(load_table(spark, data_dir, "user_events")).drop(DATE)


ANCHORED_SESSIONS_SQL = f"""
    SELECT a.user_id, {_BOUNDS}, count(*) AS events
    FROM ({SESSIONS_SQL}) a JOIN ({EVENTS_SQL}) b
      ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.d = b.d AND t BETWEEN s AND e
    GROUP BY ALL"""


def session_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with the user's cumulative session count and hours."""
    sessions = with_running_totals(
        sessionize(load_table(spark, data_dir, "user_events"))
    )
    return sessions.select(USER, START, HOURS, CUMULATIVE_SESSIONS, CUMULATIVE_HOURS)


SESSION_RUNNING_TOTALS_SQL = f"""
    SELECT user_id, s AS session_start_timestamp, hours AS session_active_time,
           n AS sessions_so_far, h AS hours_so_far
    FROM ({SESSIONS_SQL})"""


def labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session table with the user's tier as of each session, and read it back."""
    events = load_table(spark, data_dir, "user_events")
    return write_session_table(events, new_scratch_path(spark, "sessions")).sessions


LABELLED_SESSIONS_SQL = f"""SELECT user_id AS "user", {_BOUNDS}, tier AS cohort_status FROM ({SESSIONS_SQL})"""


def trailing_session_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label sessions using a trailing 30-day session count for the power tiers."""
    sessions = label_sessions(
        load_table(spark, data_dir, "user_events"), TRAILING_30_DAY_RULE
    )
    return sessions.select(
        USER, START, END, HOURS, RECENT_SESSIONS, CUMULATIVE_HOURS, TIER
    )


TRAILING_SESSION_COHORTS_SQL = f"""
    SELECT user_id, {_BOUNDS}, recent AS recent_sessions, h AS hours_so_far, trailing_tier AS cohort_status
    FROM ({TRAILING_SESSIONS_SQL})"""


def mapped_log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled sessions from an external event log with custom column names, integer IDs and thresholds."""
    events = as_events(
        load_table(spark, data_dir, "events"), user_column="user_id", time_column="ts"
    )
    sessions = published_sessions(
        label_sessions(events, TierRule(power_sessions=20, ultra_sessions=40))
    )
    return sessions.withColumns({START: to_utc_ntz(START), END: to_utc_ntz(END)})


MAPPED_LOG_SESSIONS_SQL = f"""
    SELECT user_id AS "user", {_BOUNDS}, {tier_sql("n", "h", power=20, ultra=40)} AS cohort_status
    FROM ({sessions_sql(events_sql("events", time="ts"))})"""


def sessions_across_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-hour sessions over each user's full timeline, without splitting at midnight."""
    return sessionize_timelines(load_table(spark, data_dir, "user_events"))


SESSIONS_ACROSS_MIDNIGHT_SQL = f"""
    WITH RECURSIVE
    ev AS MATERIALIZED (SELECT DISTINCT dense_rank() OVER (ORDER BY user_id) AS k, user_id, t FROM ({EVENTS_SQL})),
    hops AS MATERIALIZED (
        SELECT a.k, a.user_id, a.t AS s, b.t AS e, b.following
        FROM ev a ASOF JOIN (SELECT *, lead(t) OVER (PARTITION BY k ORDER BY t) AS following FROM ev) b
          ON a.k = b.k AND a.t + INTERVAL 5 HOUR > b.t),
    walk AS (
        SELECT * FROM hops WHERE (k, s) IN (SELECT k, min(t) FROM ev GROUP BY k)
        UNION ALL
        SELECT hops.* FROM walk JOIN hops ON hops.k = walk.k AND hops.s = walk.following)
    SELECT user_id, {_BOUNDS}, s::DATE <> e::DATE AS crosses_midnight
    FROM (SELECT *, (date_diff('ms', s, e) // 3600000)::INT AS hours FROM walk)"""


def session_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session's duration into active time and idle time (gaps of 30 minutes or more)."""
    return sessionize_with_pauses(load_table(spark, data_dir, "user_events")).drop(
        DATE, END, HOURS
    )


SESSION_IDLE_TIME_SQL = f"""
    SELECT user_id, s AS session_start_timestamp, count(*) FILTER (gap >= 1800000)::INT AS pauses,
           sum(if(gap >= 1800000, gap, 0))::BIGINT AS idle_ms, sum(if(gap < 1800000, gap, 0))::BIGINT AS busy_ms,
           coalesce(max(gap), 0) AS longest_gap_ms
    FROM (SELECT a.user_id, s, date_diff('ms', lag(t) OVER (PARTITION BY a.user_id, s ORDER BY t), t) AS gap
          FROM ({SESSIONS_SQL}) a JOIN ({EVENTS_SQL}) b
            ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.d = b.d AND t BETWEEN s AND e)
    GROUP BY user_id, s"""


def event_session_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw event with its session and tier for event-level analysis."""
    return enrich_events_with_sessions(load_table(spark, data_dir, "user_events"))


EVENT_SESSION_TAGGING_SQL = f"""
    SELECT a.user_id, {utc_timestamp_sql("event_timestamp")} AS event_timestamp, {utc_timestamp_sql("received_at")} AS received_at,
           s AS session_start_timestamp, n AS session_no, tier AS cohort_status
    FROM (SELECT *, {truncated_timestamp_sql("event_timestamp")} AS t FROM user_events) a JOIN ({SESSIONS_SQL}) b
      ON a.user_id IS NOT DISTINCT FROM b.user_id AND t::DATE = d AND t BETWEEN s AND e"""


def archive_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with lifetime totals carried over from an archive whose raw events are no longer available."""
    return carry_over_archived_totals(
        load_table(spark, data_dir, "user_events"),
        load_table(spark, data_dir, "archived_sessions"),
    )


ARCHIVE_CARRY_OVER_SQL = f"""
    WITH live AS ({SESSIONS_SQL}),
    archive AS (
        SELECT user_id, {truncated_timestamp_sql("session_start_timestamp")} AS s, greatest(max(session_active_time), 0) AS hours
        FROM archived_sessions GROUP BY ALL),
    carried AS (
        SELECT a.user_id, count(s) AS n, coalesce(sum(hours), 0) AS h
        FROM (SELECT user_id, min(d) AS first_date FROM live GROUP BY ALL) a
        LEFT JOIN archive b ON a.user_id IS NOT DISTINCT FROM b.user_id AND s::DATE < first_date
        GROUP BY ALL)
    SELECT live.user_id, s AS session_start_timestamp, (live.n + carried.n)::BIGINT AS sessions_so_far,
           (live.h + carried.h)::BIGINT AS hours_so_far, {tier_sql("sessions_so_far", "hours_so_far")} AS cohort_status
    FROM live JOIN carried ON live.user_id IS NOT DISTINCT FROM carried.user_id"""
