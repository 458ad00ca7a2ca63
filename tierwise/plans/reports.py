"""Queries that report users by closing tier: the tier of their last session in a period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import weekofyear

from tierwise.columns import DATE, TIER, USER
from tierwise.jobs.reports import report_stored_sessions
from tierwise.operators.local_days import label_local_sessions
from tierwise.operators.reports import (
    closing_tiers,
    daily_report,
    dated_report,
    weekly_report,
)
from tierwise.operators.totals import label_sessions
from tierwise.plans.common_sql import (
    EVENTS_SQL,
    SESSIONS_SQL,
    truncated_timestamp_sql,
    report_sql,
    sessions_sql,
    tier_counts_sql,
)
from tierwise.runtime import new_scratch_path
from tierwise.sources.csv_output import read_report, write_report
from tierwise.sources.tables import load_table


def _load_labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_sessions(load_table(spark, data_dir, "user_events"))


def _round_trip_report(report: DataFrame, report_name: str) -> DataFrame:
    path = new_scratch_path(report.sparkSession, report_name)
    write_report(report, path)
    return read_report(report.sparkSession, path, report.schema)


def daily_cohort_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per tier by day, write a single CSV file and read it back."""
    return _round_trip_report(
        daily_report(_load_labelled_sessions(spark, data_dir)), "daily-report"
    )


DAILY_COHORT_DISTRIBUTION_SQL = report_sql(SESSIONS_SQL, "d", "date")


def weekly_cohort_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per tier by ISO week number (the `month` column), write a single CSV file and read it back."""
    return _round_trip_report(
        weekly_report(_load_labelled_sessions(spark, data_dir)), "weekly-report"
    )


WEEKLY_COHORT_DISTRIBUTION_SQL = report_sql(
    SESSIONS_SQL, "weekofyear(d)::INT", '"month"'
)


def dated_cohort_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per tier by week, month, quarter and year, keyed by start date for logs crossing a year boundary."""
    return dated_report(_load_labelled_sessions(spark, data_dir))


DATED_COHORT_DISTRIBUTION_SQL = f"""
    SELECT grain, period_start, {tier_counts_sql()}
    FROM (SELECT user_id, grain, date_trunc(grain, d)::DATE AS period_start, arg_max(tier, e) AS tier
          FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM ({SESSIONS_SQL})) GROUP BY ALL)
    GROUP BY ALL"""


def local_day_cohort_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily tier report using each user's local midnight as the session and day boundary."""
    events, accounts = (
        load_table(spark, data_dir, name) for name in ("user_events", "user_accounts")
    )
    return daily_report(label_local_sessions(events, accounts))


_LOCAL_EVENTS = f"""
    SELECT user_id, t, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', t))::DATE AS d
    FROM ({EVENTS_SQL})
    LEFT JOIN (SELECT * FROM user_accounts WHERE time_zone IN (SELECT name FROM pg_timezone_names())) USING (user_id)"""
LOCAL_DAY_COHORT_DISTRIBUTION_SQL = report_sql(sessions_sql(_LOCAL_EVENTS), "d", "date")


def daily_closing_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's closing tier for each active day."""
    return closing_tiers(_load_labelled_sessions(spark, data_dir), DATE).select(
        USER, DATE, TIER, "closed_at", "sessions"
    )


_CLOSING = (
    "arg_max(tier, e) AS cohort_status, max(e) AS closed_at, count(*)::INT AS sessions"
)
DAILY_CLOSING_COHORT_SQL = (
    f"SELECT user_id, d AS date, {_CLOSING} FROM ({SESSIONS_SQL}) GROUP BY ALL"
)


def weekly_closing_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's closing tier for each ISO week number."""
    weekly_tiers = closing_tiers(
        _load_labelled_sessions(spark, data_dir), weekofyear(DATE).alias("week_number")
    )
    return weekly_tiers.select(USER, "week_number", TIER, "closed_at", "sessions")


WEEKLY_CLOSING_COHORT_SQL = f"""
    SELECT user_id, weekofyear(d)::INT AS week_number, {_CLOSING} FROM ({SESSIONS_SQL}) GROUP BY ALL"""


def stored_session_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily and weekly tier reports from the archived session table, counting unknown labels separately."""
    archived_sessions = load_table(spark, data_dir, "archived_sessions")
    return report_stored_sessions(
        archived_sessions, new_scratch_path(spark, "stored-reports")
    )


STORED_SESSION_REPORTS_SQL = f"""
    WITH stored AS (
        SELECT user_id, cohort_status AS tier, {truncated_timestamp_sql("session_start_timestamp")}::DATE AS d,
               {truncated_timestamp_sql("session_end_timestamp")} AS e
        FROM archived_sessions WHERE d IS NOT NULL AND e IS NOT NULL),
    periods AS (
        SELECT *, 'daily' AS report, d::VARCHAR AS period FROM stored
        UNION ALL SELECT *, 'weekly', weekofyear(d)::VARCHAR FROM stored)
    SELECT report, period, {tier_counts_sql()},
           count(*) FILTER (tier IS NULL OR tier NOT IN ('AU', 'EU', 'PU', 'UPU'))::INT AS unknown_user
    FROM (SELECT * FROM periods
          QUALIFY row_number() OVER (PARTITION BY report, period, user_id ORDER BY e DESC, tier DESC NULLS LAST) = 1)
    GROUP BY ALL"""
