"""Filter events by date and resessionize individual user-days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierwise.columns import DATE, EVENT_TIME, RECEIVED_AT, USER
from tierwise.functions.clock import utc_midnight, utc_date
from tierwise.operators.joins import selective_semi_join
from tierwise.operators.sessions import to_event_times, sessionize
from tierwise.runtime import checkpoint


def events_between(
    events: DataFrame, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Return events from UTC date `first` through `last`, filtering on the raw timestamp for predicate pushdown."""
    if first is not None:
        events = events.where(col(EVENT_TIME) >= utc_midnight(first))
    if last is not None:
        events = events.where(col(EVENT_TIME) < utc_midnight(last, days_later=1))
    return events


def active_dates(events: DataFrame) -> DataFrame:
    """Return one row per user and date with at least one event."""
    return to_event_times(events).select(USER, DATE).distinct()


def last_event_date(events: DataFrame) -> Column:
    """Return the latest event date as a scalar subquery that reads only the event time column."""
    return events.agg(utc_date(F.max(EVENT_TIME))).scalar()


def last_arrival_date(events: DataFrame) -> dt.date | None:
    """Return the latest ingestion date, which is unaffected by device clock skew, or None for an empty log.

    Falls back to event time if the log has no ingestion time column.
    """
    return events.agg(
        utc_date(F.max(RECEIVED_AT if RECEIVED_AT in events.columns else EVENT_TIME))
    ).first()[0]


def resessionize_days(
    user_days: DataFrame, batch: DataFrame, event_log: DataFrame, span_hours: int
) -> DataFrame:
    """Recompute sessions for the `user_days` affected by `batch`, using both `batch` and `event_log`.

    A late event can shift every later session start that day, so stored sessions are not enough.
    `event_log` only needs the affected dates. `batch` is read several times, so it should be materialized.
    """
    existing_events = selective_semi_join(
        event_log.withColumn(DATE, utc_date(EVENT_TIME)), user_days, [USER, DATE]
    )
    return sessionize(
        batch.select(USER, EVENT_TIME).union(
            checkpoint(existing_events.select(USER, EVENT_TIME))
        ),
        span_hours,
    )
