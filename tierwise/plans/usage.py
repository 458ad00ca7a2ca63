"""Queries for user activity, retention and session load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.analytics import activity, session_load
from tierwise.operators.sessions import sessionize
from tierwise.operators.totals import label_sessions
from tierwise.plans.common_sql import (
    ALL_DATES_SQL,
    EVENTS_SQL,
    LAST_DATE_SQL,
    SESSIONS_SQL,
)
from tierwise.sources.tables import load_table

_ACTIVE_DATES = f"SELECT DISTINCT user_id, d FROM ({EVENTS_SQL})"


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active user counts and stickiness (DAU/MAU) for every date."""
    return activity.count_rolling_active_users(
        load_table(spark, data_dir, "user_events")
    )


ROLLING_ACTIVE_USERS_SQL = f"""
    SELECT date, count(DISTINCT [user_id]) FILTER (d = date) AS users_1d,
           count(DISTINCT [user_id]) FILTER (d > date - 7) AS users_7d,
           count(DISTINCT [user_id]) FILTER (d > date - 30) AS users_30d, users_1d / nullif(users_30d, 0) AS stickiness
    FROM ({ALL_DATES_SQL}) LEFT JOIN ({_ACTIVE_DATES}) ON d BETWEEN date - 29 AND date GROUP BY date"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for user cohorts defined by first active week."""
    return activity.compute_weekly_retention(load_table(spark, data_dir, "user_events"))


WEEKLY_RETENTION_SQL = f"""
    WITH users AS (
        SELECT list(DISTINCT date_trunc('week', d)::DATE) AS active_weeks, list_min(active_weeks) AS first_week
        FROM ({EVENTS_SQL}) GROUP BY user_id)
    SELECT first_week, weeks_later, count(*) AS cohort_users,
           count(*) FILTER (list_contains(active_weeks, first_week + 7 * weeks_later)) AS retained_users,
           retained_users / cohort_users AS retention
    FROM (SELECT *, unnest(generate_series(0, ({LAST_DATE_SQL} - first_week) // 7))::INT AS weeks_later FROM users)
    GROUP BY first_week, weeks_later"""


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's longest and current streak of consecutive active days."""
    return activity.compute_activity_streaks(load_table(spark, data_dir, "user_events"))


ACTIVITY_STREAKS_SQL = f"""
    SELECT user_id, count(*)::INT AS streaks, max(length) AS longest_days,
           first(first_date ORDER BY length DESC, first_date) AS longest_start,
           max(if(last_date = {LAST_DATE_SQL}, length, 0)) AS current_days
    FROM (SELECT user_id, count(*)::INT AS length, min(d) AS first_date, max(d) AS last_date
          FROM (SELECT *, d - (row_number() OVER (PARTITION BY user_id ORDER BY d))::INT AS run FROM ({_ACTIVE_DATES}))
          GROUP BY user_id, run)
    GROUP BY user_id"""


def daily_usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose active user count is an outlier for that weekday, such as outages and spikes."""
    return activity.detect_usage_anomalies(load_table(spark, data_dir, "user_events"))


DAILY_USAGE_ANOMALIES_SQL = f"""
    WITH daily AS (
        SELECT date, count(d) AS users FROM ({ALL_DATES_SQL}) LEFT JOIN ({_ACTIVE_DATES}) ON d = date GROUP BY date),
    norms AS (
        SELECT a.date, median(b.users::DOUBLE) AS usual, mad(b.users::DOUBLE) AS spread
        FROM daily a JOIN daily b ON a.date - b.date IN (7, 14, 21, 28, 35, 42, 49, 56)
        GROUP BY a.date HAVING count(*) = 8)
    SELECT *, CASE WHEN users - usual > 5 * greatest(spread, 1) THEN 'high'
                   WHEN usual - users > 5 * greatest(spread, 1) THEN 'low'
                   WHEN usual IS NOT NULL THEN 'none' END AS anomaly
    FROM daily LEFT JOIN norms USING (date)"""


def session_length_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session length statistics per month and tier, including time lost by truncating to whole hours."""
    return session_load.compute_session_length_stats(
        label_sessions(load_table(spark, data_dir, "user_events"))
    )


SESSION_LENGTH_BY_TIER_SQL = f"""
    SELECT date_trunc('month', d)::DATE AS month_start, tier AS cohort_status, count(*) AS sessions,
           count(*) FILTER (ms = 0) AS zero_length, sum(ms)::BIGINT AS total_ms, sum(hours)::BIGINT AS credited_hours,
           total_ms - credited_hours * 3600000 AS lost_ms, list(ms ORDER BY ms)[(count(*) + 1) // 2] AS median_ms,
           list(ms ORDER BY ms)[(9 * count(*) + 9) // 10] AS p90_ms
    FROM ({SESSIONS_SQL}) GROUP BY month_start, tier"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per day, for capacity planning."""
    return session_load.compute_daily_peak_concurrency(
        sessionize(load_table(spark, data_dir, "user_events"))
    )


PEAK_CONCURRENT_SESSIONS_SQL = f"""
    WITH cut AS ({SESSIONS_SQL})
    SELECT d AS date, count(*) AS sessions, max(concurrent) AS peak_sessions,
           first(s ORDER BY concurrent DESC, s) AS peak_at
    FROM (SELECT a.user_id, d, a.s, count(*) AS concurrent FROM cut a JOIN cut b USING (d)
          WHERE a.s BETWEEN b.s AND b.e GROUP BY ALL)
    GROUP BY d"""


def hour_of_week_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session time by tier, day of week and hour of day."""
    return session_load.aggregate_usage_by_hour_of_week(
        label_sessions(load_table(spark, data_dir, "user_events"))
    )


HOUR_OF_WEEK_USAGE_SQL = f"""
    SELECT tier AS cohort_status, isodow(slot)::INT AS weekday, hour(slot)::INT AS hour, count(*) AS sessions,
           sum(date_diff('ms', greatest(s, slot), least(e, slot + INTERVAL 1 HOUR)))::BIGINT AS session_ms
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS slot FROM ({SESSIONS_SQL}))
    GROUP BY ALL"""
