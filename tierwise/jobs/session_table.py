"""Build the labelled session table from an event log."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from tierwise.columns import EVENT_TIME, USER
from tierwise.jobs.reports import published_sessions
from tierwise.operators.totals import label_sessions
from tierwise.rules import DEFAULT_TIER_RULE, TierRule
from tierwise.sources.events import (
    RejectedInputError,
    as_events,
    events_without_timestamp,
)
from tierwise.sources.tables import save_table

logger = logging.getLogger(__name__)


class SessionTableResult(NamedTuple):
    """The saved sessions and the number of input rows dropped for having a null timestamp."""

    sessions: DataFrame
    timeless_rows: int


def write_session_table(
    event_log: DataFrame,
    path: str,
    rule: TierRule = DEFAULT_TIER_RULE,
    strict: bool = False,
    user_column: str = USER,
    time_column: str = EVENT_TIME,
) -> SessionTableResult:
    """Write the labelled sessions of `event_log` as Parquet, overwriting the table at `path`.

    In `strict` mode, null timestamps raise `RejectedInputError` and the existing table is left unchanged.
    """
    events = as_events(event_log, user_column, time_column)
    if null_timestamp_count := events_without_timestamp(events).count():
        if strict:
            raise RejectedInputError(
                f"{null_timestamp_count} rows have no {time_column}"
            )
        logger.warning(
            "%d rows have no %s and belong to no session",
            null_timestamp_count,
            time_column,
        )
    return SessionTableResult(
        save_table(published_sessions(label_sessions(events, rule)), path),
        null_timestamp_count,
    )
