"""A date-partitioned store of deduplicated events merged from multiple sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    xxhash64,
)

from tierwise.columns import DATE, EVENT_TIME, USER
from tierwise.functions.clock import truncate_to_millis, utc_date
from tierwise.sources.csv_events import valid_events, rejected_lines
from tierwise.sources.events import events_without_timestamp
from tierwise.sources.journal import Journal
from tierwise.sources.tables import PartitionedTable, distinct_values, save_table

# One flag column per event source.
IN_LOG = "in_log"
IN_FILES = "in_files"
_SOURCE_FLAGS = (IN_LOG, IN_FILES)


class EventStore:
    """Event table with one row per user and millisecond, partitioned by event date and flagged by source.

    Merges set source flags but never clear them, so they are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{USER} string, {EVENT_TIME} timestamp, {IN_LOG} boolean, {IN_FILES} boolean, {DATE} date"
        self.table = PartitionedTable(spark, path, schema, DATE)

    def read(self) -> DataFrame:
        """Return the stored events."""
        return self.table.read()

    def merge_log(self, event_log: DataFrame, quarantine_path: str) -> None:
        """Merge an event log, adding rows with a null timestamp to `quarantine_path`."""
        _add_to_quarantine(events_without_timestamp(event_log), quarantine_path)
        self._merge(event_log.where(col(EVENT_TIME).isNotNull()), IN_LOG)

    def merge_files(self, parsed_lines: DataFrame, quarantine_path: str) -> None:
        """Merge parsed CSV lines, adding rejected ones to `quarantine_path`. The input is scanned several times."""
        _add_to_quarantine(rejected_lines(parsed_lines), quarantine_path)
        self._merge(valid_events(parsed_lines), IN_FILES)

    def daily_sources(self) -> DataFrame:
        """Count the stored events per date, broken down by source."""
        in_log, in_files = col(IN_LOG), col(IN_FILES)
        return (
            self.read()
            .groupBy(DATE)
            .agg(
                count("*").alias("events"),
                count_if(~in_files).alias("log_only"),
                count_if(~in_log).alias("files_only"),
                count_if(in_log & in_files).alias("in_both"),
            )
        )

    def _merge(self, events: DataFrame, source_flag: str) -> None:
        incoming = events.select(
            USER,
            truncate_to_millis(EVENT_TIME).alias(EVENT_TIME),
            *(lit(flag == source_flag).alias(flag) for flag in _SOURCE_FLAGS),
            utc_date(EVENT_TIME).alias(DATE),
        )
        dates = distinct_values(incoming, DATE)
        with Journal(self.table.spark, self.table.path).step() as step:
            combined = incoming.unionByName(self.table.read(dates))
            merged = combined.groupBy(EVENT_TIME, USER, DATE).agg(
                *(bool_or(flag).alias(flag) for flag in _SOURCE_FLAGS)
            )
            step.replace(self.table, dates, self.table.gathered(merged))


def _add_to_quarantine(df: DataFrame, path: str) -> None:
    """Write `df` to a `load` partition keyed by content hash, so only an identical load overwrites it."""
    checksum = F.sum(
        xxhash64(to_json(struct("*"), {"timeZone": "UTC"})).cast("decimal(38, 0)")
    )
    save_table(df, f"{path}/load={df.agg(xxhash64(checksum)).first()[0]}")
