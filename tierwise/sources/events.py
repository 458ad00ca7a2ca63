"""Normalize any table of user actions to the event schema that the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from tierwise.columns import EVENT_TIME, USER
from tierwise.functions.clock import from_utc_ntz
from tierwise.functions.csv_text import parse_timestamp
from tierwise.functions.names import column


class RejectedInputError(ValueError):
    """Raised in strict mode for invalid input that lenient mode would skip."""


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ValueError if `df` is missing any of the given columns.

    Spark's own check is not enough: it resolves a missing `user` column to the SQL function of
    that name, which would silently merge all users into one.
    """
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing column(s) {missing}; the table has {df.columns}")


def as_events(
    df: DataFrame, user_column: str = USER, time_column: str = EVENT_TIME
) -> DataFrame:
    """Select the user and time columns from `df` and normalize them to the event schema.

    User IDs keep their type. Dates, TIMESTAMP_NTZ values and strings are interpreted as UTC. A string that is not
    a valid yyyy-MM-dd HH:mm:ss[.fraction] timestamp becomes null.
    """
    require_columns(df, user_column, time_column)
    user = column(user_column)
    event_time = column(time_column)
    time_type = df.schema[time_column].dataType
    if isinstance(time_type, (TimestampNTZType, DateType)):
        event_time = from_utc_ntz(event_time.cast("timestamp_ntz"))
    elif isinstance(time_type, StringType):
        event_time = parse_timestamp(event_time)
    elif not isinstance(time_type, TimestampType):
        raise ValueError(
            f"column {time_column!r} holds {time_type.simpleString()}, not times"
        )
    return df.select(user.alias(USER), event_time.alias(EVENT_TIME))


def events_without_timestamp(events: DataFrame) -> DataFrame:
    """Return the events with a null timestamp, which cannot be sessionized."""
    return events.where(col(EVENT_TIME).isNull())
