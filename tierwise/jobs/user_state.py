"""Incrementally maintain each user's totals and tier, handling arbitrarily late events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, zeroifnull

from tierwise.columns import DATE, EVENT_TIME, RECEIVED_AT, TIER, USER
from tierwise.functions.clock import period_start, utc_date, is_in_quarter
from tierwise.functions.tiers import assign_tier
from tierwise.operators.dates import resessionize_days
from tierwise.operators.joins import null_safe_join, selective_semi_join
from tierwise.operators.totals import sum_columns, daily_user_totals
from tierwise.rules import DEFAULT_TIER_RULE, TierRule
from tierwise.runtime import checkpoint
from tierwise.sources.buckets import BUCKET, UserBuckets, partitions_since
from tierwise.sources.journal import Journal, LoadRecord, Step
from tierwise.sources.tables import PartitionedTable, distinct_values

_PARTITION_SCHEMA = f"{DATE} date, {BUCKET} int"
_EVENTS_SCHEMA = f"{USER} string, {EVENT_TIME} timestamp, {_PARTITION_SCHEMA}"
_DAYS_SCHEMA = f"{USER} string, sessions int, hours int, {_PARTITION_SCHEMA}"
_EVENT_RANGE_SCHEMA = "first_event timestamp, last_event timestamp"
_USERS_SCHEMA = f"{USER} string, {_EVENT_RANGE_SCHEMA}, active_days int, sessions int, hours int, {BUCKET} int"


class UserState:
    """State tables under `root` for incrementally updating user totals from named batches.

    - `events`: partitioned by date and user bucket, since a late event requires resessionizing its user-day.
    - `days`: each batch's session and hour deltas per user-day, partitioned the same way.
    - `users`: each batch's deltas to the user totals, partitioned by bucket.
    - `done`: the names of the processed batches.

    A batch reads only the partitions its events fall in and appends rows only for its own users.
    Each partition's deltas are periodically compacted to bound the file count. All writes share one
    journal step, so a batch is applied exactly once even if a run is interrupted.
    """

    def __init__(
        self, spark: SparkSession, root: str, rule: TierRule = DEFAULT_TIER_RULE
    ):
        rule.require_lifetime()
        self.rule = rule
        self.events = PartitionedTable(
            spark, f"{root}/events", _EVENTS_SCHEMA, DATE, BUCKET
        )
        self.days = PartitionedTable(spark, f"{root}/days", _DAYS_SCHEMA, DATE, BUCKET)
        self.users = PartitionedTable(spark, f"{root}/users", _USERS_SCHEMA, BUCKET)
        self.done = LoadRecord(spark, f"{root}/done")
        self._buckets = UserBuckets(spark, root)
        self._journal = Journal(spark, root)

    def read(self) -> DataFrame:
        """Return one row per user with first and last event times, `active_days`, `sessions`, `hours` and tier."""
        totals = _aggregate_by_user(self.users.read()).drop(BUCKET)
        return totals.withColumn(
            TIER, assign_tier(col("sessions"), col("hours"), self.rule)
        )

    def load(
        self,
        batch_name: str,
        events: DataFrame,
        also: Callable[[Step, DataFrame], None] | None = None,
    ) -> bool:
        """Upsert a batch unless `batch_name` has already been processed. Return whether it was loaded.

        The optional `also` callback can add its own writes to the journal step. It receives the `sessions`
        and `hours` deltas per user-day, and sees the tables as they were before the batch.
        """
        with self._journal.step() as step:
            if batch_name in self.done:
                return False
            valid_events = events.dropna(subset=EVENT_TIME).select(
                col(USER).cast("string"), EVENT_TIME
            )
            batch = checkpoint(
                self._buckets.added_to(
                    valid_events.withColumn(DATE, utc_date(EVENT_TIME))
                )
            )
            partitions = distinct_values(batch, DATE, BUCKET)
            deltas = checkpoint(self._gains(batch, partitions))
            changed_days = deltas.where("sessions != 0 OR hours != 0").select(
                *self.days.schema.names
            )
            step.add(self.events, partitions, batch, lambda df: df.distinct())
            step.add(self.days, partitions, changed_days, _aggregate_by_user_day)
            step.add(
                self.users,
                {bucket for _, bucket in partitions},
                _aggregate_by_user(deltas),
                _aggregate_by_user,
            )
            self.done.add(step, batch_name)
            if also:
                also(step, changed_days)
        return True

    def load_by_quarter(self, event_log: DataFrame) -> list[str]:
        """Load a backlog as one batch per arrival quarter, oldest first, and return the loaded batch names.

        Batch names include the quarter and row count, so a quarter is reloaded if it has new rows.
        """

        def format_batch_name(quarter_start: dt.date, row_count: int) -> str:
            return f"{quarter_start.year}-Q{quarter_start.month // 3 + 1} ({row_count} rows)"

        quarter_counts = sorted(
            event_log.groupBy(period_start(utc_date(RECEIVED_AT), "quarter"))
            .count()
            .collect()
        )
        batches = {
            format_batch_name(start, count): event_log.where(
                is_in_quarter(RECEIVED_AT, start)
            )
            for start, count in quarter_counts
        }
        return [name for name, batch in batches.items() if self.load(name, batch)]

    def days_from(self, affected_keys: DataFrame) -> DataFrame:
        """Return daily totals for the users in `affected_keys`, from the earliest affected date in their bucket."""
        return _aggregate_by_user_day(
            selective_semi_join(
                self.days.read(partitions_since(self.days, affected_keys)),
                affected_keys,
                [USER],
            )
        )

    def totals_of(self, affected_keys: DataFrame) -> DataFrame:
        """Return the stored totals for the users in `affected_keys`."""
        return _aggregate_by_user(
            selective_semi_join(
                self.users.read(distinct_values(affected_keys, BUCKET)),
                affected_keys,
                [USER],
            )
        )

    def _gains(self, batch: DataFrame, partitions: set[tuple]) -> DataFrame:
        """Compute the deltas between the recomputed and stored totals for each user-day in the batch."""
        affected_keys = checkpoint(batch.select(USER, DATE).distinct())
        new_totals = daily_user_totals(
            resessionize_days(
                affected_keys, batch, self.events.read(partitions), self.rule.span_hours
            )
        )
        old_totals = _aggregate_by_user_day(
            selective_semi_join(self.days.read(partitions), affected_keys, [USER, DATE])
        )
        old_totals = old_totals.select(
            USER, DATE, struct("sessions", "hours").alias("before")
        )
        delta_columns = {
            name: col(name) - zeroifnull(f"before.{name}")
            for name in ("sessions", "hours")
        }
        joined = self._buckets.added_to(
            null_safe_join(new_totals, old_totals, [USER, DATE], "left")
        )
        return joined.withColumns(
            {**delta_columns, "active_days": isnull("before").cast("int")}
        ).drop("before")


def _aggregate_by_user_day(additions: DataFrame) -> DataFrame:
    return additions.groupBy(USER, DATE, BUCKET).agg(*sum_columns("sessions", "hours"))


def _aggregate_by_user(additions: DataFrame) -> DataFrame:
    return additions.groupBy(USER, BUCKET).agg(
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        *sum_columns("active_days", "sessions", "hours"),
    )
