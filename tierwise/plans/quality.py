"""Data quality queries for the event feed, uploaded files and stored sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.analytics import quality, settling
from tierwise.plans.common_sql import (
    EVENTS_SQL,
    truncated_timestamp_sql,
    utc_timestamp_sql,
    parsed_lines_sql,
    sessions_sql,
)
from tierwise.sources.csv_events import parse_line_table, validate_files
from tierwise.sources.tables import load_table


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each uploaded CSV file's lines by validation status and report whether strict mode would accept it."""
    return validate_files(parse_line_table(load_table(spark, data_dir, "event_lines")))


CSV_FILE_VALIDATION_SQL = f"""
    SELECT file_id, header_ok, count(*) - 1 AS data_lines, count(*) FILTER (verdict = 'blank') AS blank_lines,
           count(*) FILTER (verdict = 'repeated') AS repeated_headers, count(*) FILTER (verdict = 'shape') AS bad_shape,
           count(*) FILTER (verdict = 'time') AS bad_time, count(*) FILTER (verdict = 'good') AS good_lines,
           count(*) FILTER (verdict = 'good' AND user_id IS NULL) AS missing_users,
           header_ok AND bad_shape = 0 AND bad_time = 0 AS accepted
    FROM ({parsed_lines_sql()}) GROUP BY file_id, header_ok"""


def event_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate, late-arriving and future-dated (clock skew) events per arrival date."""
    return quality.compute_feed_quality(load_table(spark, data_dir, "user_events"))


EVENT_FEED_QUALITY_SQL = f"""
    SELECT r::DATE AS received_date, count(*) AS deliveries,
           count(*) FILTER (user_id IS NULL OR user_id = '') AS missing_user, count(*) - count(t) AS missing_time,
           count(t) FILTER (delivery > 1) AS repeats, count(*) FILTER (r > t + INTERVAL 24 HOUR) AS late,
           count(*) FILTER (r < t) AS ahead, min(t)::DATE AS oldest_event_date
    FROM (SELECT user_id, {utc_timestamp_sql("event_timestamp")} AS t, {utc_timestamp_sql("received_at")} AS r,
                 row_number() OVER (PARTITION BY user_id, event_timestamp ORDER BY received_at) AS delivery
          FROM user_events)
    GROUP BY ALL"""


def report_settling_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily report completeness by days of arrival lag, to size the routine backfill window."""
    return settling.compute_completeness_curve(
        load_table(spark, data_dir, "user_events")
    )


def automated_user_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag user-days with suspected bot or shared-login activity that would inflate tiers."""
    return quality.flag_automated_activity(load_table(spark, data_dir, "user_events"))


AUTOMATED_USER_FLAGS_SQL = f"""
    SELECT user_id, d AS date, count(*) AS instants, max(in_minute)::INT AS peak_per_minute,
           count(DISTINCT hour(t))::INT AS active_hours,
           peak_per_minute >= 30 AS too_fast, active_hours >= 20 AS all_day
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, d ORDER BY epoch_ms(t)
                                   RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS in_minute
          FROM (SELECT DISTINCT * FROM ({EVENTS_SQL})))
    GROUP BY user_id, d HAVING too_fast OR all_day"""


def stored_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows in the archived session table that violate the session and tier rules."""
    return quality.audit_sessions(load_table(spark, data_dir, "archived_sessions"))


STORED_SESSION_AUDIT_SQL = f"""
    WITH stored AS (
        SELECT user_id, {truncated_timestamp_sql("session_start_timestamp")} AS s, {truncated_timestamp_sql("session_end_timestamp")} AS e,
               session_active_time AS hours, cohort_status AS tier,
               list_position(['AU', 'EU', 'PU', 'UPU'], tier) AS level
        FROM archived_sessions),
    findings AS (
        SELECT user_id, s, unnest([
            if(s IS NULL OR e IS NULL OR hours IS NULL OR tier IS NULL, 'missing_value', NULL),
            if(tier IS NOT NULL AND level IS NULL, 'unknown_label', NULL),
            if(e < s, 'backwards', NULL),
            if(e >= s + INTERVAL 5 HOUR, 'too_long', NULL),
            if(e::DATE > s::DATE, 'crosses_midnight', NULL),
            if(e >= s AND hours <> date_diff('ms', s, e) // 3600000, 'wrong_hours', NULL),
            if(count(s) OVER (PARTITION BY user_id, s) > 1, 'repeated', NULL),
            if(EXISTS (FROM stored b WHERE b.user_id IS NOT DISTINCT FROM a.user_id AND b.s::DATE = a.s::DATE
                       AND b.s < a.s AND b.s > a.s - INTERVAL 5 HOUR), 'too_close', NULL),
            if(EXISTS (FROM stored b WHERE b.user_id IS NOT DISTINCT FROM a.user_id
                       AND b.s < a.s AND b.level > a.level), 'tier_fell', NULL)]) AS problem
        FROM stored a)
    SELECT user_id, s AS session_start_timestamp, problem, count(*) AS row_count
    FROM findings WHERE problem IS NOT NULL GROUP BY ALL"""


def stored_session_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the archived session table from its valid start and end timestamps so it satisfies the rules."""
    return quality.repair_sessions(load_table(spark, data_dir, "archived_sessions"))


_BELIEVED_TIMES = f"""
    SELECT user_id, s::DATE AS d, unnest([s, if(e > s AND e < s + INTERVAL 5 HOUR AND e::DATE = d, e, s)]) AS t
    FROM (SELECT user_id, {truncated_timestamp_sql("session_start_timestamp")} AS s, {truncated_timestamp_sql("session_end_timestamp")} AS e
          FROM archived_sessions WHERE s IS NOT NULL)"""
STORED_SESSION_REPAIR_SQL = f"""
    SELECT user_id, s AS session_start_timestamp, e AS session_end_timestamp, hours AS session_active_time,
           tier AS cohort_status
    FROM ({sessions_sql(_BELIEVED_TIMES)})"""
