"""Queries that write files or maintain stored tables, and return the persisted results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierwise.columns import RECEIVED_AT
from tierwise.functions.clock import utc_midnight
from tierwise.jobs.event_store import EventStore
from tierwise.jobs.reports import export_sessions, published_sessions
from tierwise.jobs.retention import RetainedLog
from tierwise.jobs.user_state import UserState
from tierwise.plans.common_sql import (
    EVENTS_SQL,
    VALID_LINES_SQL,
    SESSIONS_SQL,
    csv_record_sql,
    truncated_timestamp_sql,
    events_sql,
    utc_timestamp_sql,
    sessions_sql,
)
from tierwise.runtime import checkpoint, new_scratch_path
from tierwise.sources.csv_events import parse_line_table
from tierwise.sources.csv_output import read_csv, read_records, write_csv
from tierwise.sources.synthetic import generate_events
from tierwise.sources.tables import load_table


def session_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived session table to CSV and return the records as raw text."""
    archived_sessions = load_table(spark, data_dir, "archived_sessions")
    path = new_scratch_path(spark, "session-export")
    export_sessions(archived_sessions, path)
    return read_records(spark, path, published_sessions(archived_sessions).columns)


_ARCHIVED_RECORD = csv_record_sql(
    "user_id",
    truncated_timestamp_sql("session_start_timestamp"),
    truncated_timestamp_sql("session_end_timestamp"),
    "session_active_time",
    "cohort_status",
)
SESSION_CSV_EXPORT_SQL = f"SELECT {_ARCHIVED_RECORD} AS line FROM archived_sessions"


def synthetic_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate seeded random events matching the event log's row count, write them as CSV input and read them back."""
    events = generate_events(
        spark, rows=load_table(spark, data_dir, "user_events").count()
    )
    path = new_scratch_path(spark, "synthetic-events")
    write_csv(events, path)
    return read_csv(spark, path, events.schema)


def event_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the event log and uploads into a deduplicated, date-partitioned store and count by date and source."""
    base_path = new_scratch_path(spark, "event-store")
    store = EventStore(spark, f"{base_path}/events")
    store.merge_log(
        load_table(spark, data_dir, "user_events"), f"{base_path}/timeless_rows"
    )
    parsed_lines = checkpoint(
        parse_line_table(load_table(spark, data_dir, "event_lines"))
    )
    store.merge_files(parsed_lines, f"{base_path}/rejected_lines")
    return store.daily_sources()


EVENT_STORE_MERGE_SQL = f"""
    SELECT d AS date, count(*) AS events, count(*) FILTER (sources = 1) AS log_only,
           count(*) FILTER (sources = 2) AS files_only, count(*) FILTER (sources = 3) AS in_both
    FROM (SELECT user_id, t, d, bit_or(source) AS sources
          FROM (SELECT *, 1 AS source FROM ({EVENTS_SQL}) UNION ALL SELECT *, 2 FROM ({events_sql(f"({VALID_LINES_SQL})")}))
          GROUP BY ALL)
    GROUP BY ALL"""


def user_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's totals and tier from events batched by arrival quarter, and return the current state."""
    state = UserState(spark, new_scratch_path(spark, "user-state"))
    state.load_by_quarter(load_table(spark, data_dir, "user_events"))
    return state.read()


USER_STATE_UPSERT_SQL = f"""
    SELECT user_id, min(s) AS first_event, max(e) AS last_event, count(DISTINCT d)::INT AS active_days,
           max(n) AS sessions, max(h) AS hours, arg_max(tier, s) AS cohort_status
    FROM ({SESSIONS_SQL}) GROUP BY ALL"""


def event_store_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's lifetime totals and tier after two expiry runs with 30-day raw event retention."""
    events = load_table(spark, data_dir, "user_events")
    store = RetainedLog(spark, new_scratch_path(spark, "retained-log"))
    in_first_batch = col(RECEIVED_AT) < utc_midnight(dt.date(2021, 1, 1))
    store.load("through 2020", events.where(in_first_batch))
    store.expire(dt.date(2020, 12, 2))
    store.load("from 2021", events.where(~in_first_batch))
    store.expire(dt.date(2021, 1, 2))
    return store.totals()


EVENT_STORE_EXPIRY_SQL = f"""
    WITH fates AS (
        SELECT user_id, event_timestamp, {utc_timestamp_sql("event_timestamp")} AS time,
               CASE WHEN {utc_timestamp_sql("received_at")} >= '2021-01-01' AND time < '2020-12-02' THEN 'refused'
                    WHEN time < '2021-01-02' THEN 'expired' ELSE 'kept' END AS fate
        FROM user_events WHERE event_timestamp IS NOT NULL),
    counted AS (
        SELECT user_id, count(*) FILTER (fate = 'expired') AS rows_expired,
               count(*) FILTER (fate = 'refused') AS rows_refused, count(*) FILTER (fate = 'kept') AS rows_kept
        FROM fates GROUP BY ALL)
    SELECT counted.*, count(*) FILTER (d < '2021-01-02')::INT AS carried_sessions,
           coalesce(max(h) FILTER (d < '2021-01-02'), 0) AS carried_hours,
           count(s)::INT AS sessions, coalesce(max(h), 0) AS hours, arg_max(tier, s) AS cohort_status
    FROM counted LEFT JOIN ({sessions_sql(events_sql("fates", "fate <> 'refused'"))}) AS found
        ON counted.user_id IS NOT DISTINCT FROM found.user_id
    GROUP BY ALL"""
