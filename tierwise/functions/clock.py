"""UTC date and time arithmetic, independent of the Spark session time zone.

Spark's `to_date`, `hour` and `date_format` follow `spark.sql.session.timeZone`, and `timestampdiff`
counts wall-clock hours. These helpers use epoch milliseconds instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    inline,
    lit,
    struct,
    timestamp_micros,
    timestamp_millis,
    to_date,
    trunc,
    unix_micros,
    unix_millis,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def time_bucket(ms: Column, width_ms: int) -> Column:
    """Return the zero-based index of the `width_ms`-wide bucket containing `ms`."""
    return floor(ms / width_ms)


def whole_hours(duration_ms: Column) -> Column:
    """Round a duration down to whole hours, so 4:59:59.999 becomes 4."""
    return time_bucket(duration_ms, HOUR_MS).cast("int")


def millis_to_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(time_bucket(epoch_ms, DAY_MS).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return millis_to_date(unix_millis(timestamp))


def local_date(timestamp: Column | str, time_zone: Column) -> Column:
    """Return the date of a timestamp in `time_zone`."""
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return timestamp_millis(unix_millis(timestamp))


def utc_midnight(date: dt.date, days_later: int = 0) -> Column:
    """Return midnight UTC on `date` plus `days_later`, as a constant that allows predicate pushdown."""
    return timestamp_millis(
        lit(((date - dt.date(1970, 1, 1)).days + days_later) * DAY_MS)
    )


def is_in_quarter(time_column: str, quarter_start: dt.date) -> Column:
    """Check whether a timestamp falls in the calendar quarter beginning on `quarter_start`."""
    next_quarter_start = (quarter_start + dt.timedelta(days=92)).replace(day=1)
    return (col(time_column) >= utc_midnight(quarter_start)) & (
        col(time_column) < utc_midnight(next_quarter_start)
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    return expr(_NTZ_EPOCH) + expr(_MICROSECOND) * unix_micros(timestamp)


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to a timestamp."""
    elapsed = timestamp_ntz - expr(_NTZ_EPOCH)
    return timestamp_micros(call_function("div", elapsed, expr(_MICROSECOND)))


def period_start(date: Column | str, grain: str) -> Column:
    """Truncate a date to the start of its 'day', 'week' (Monday), 'month', 'quarter' or 'year'."""
    if grain not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown calendar grain {grain!r}")
    return to_date(date) if grain == "day" else trunc(date, grain)


def explode_periods(date: Column | str, grains: tuple[str, ...]) -> Column:
    """Explode a date into one (grain, period_start) row per grain."""
    periods = [
        struct(
            lit(grain).alias("grain"), period_start(date, grain).alias("period_start")
        )
        for grain in grains
    ]
    return inline(array(*periods))
