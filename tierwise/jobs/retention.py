"""Delete raw events past their retention period while preserving each user's lifetime totals and tier."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tierwise.columns import DATE, EVENT_TIME, HOURS, RECEIVED_AT, TIER, USER
from tierwise.functions.clock import utc_midnight, utc_date
from tierwise.functions.tiers import assign_tier
from tierwise.operators.sessions import sessionize_with_counts
from tierwise.rules import DEFAULT_TIER_RULE, TierRule
from tierwise.runtime import checkpoint
from tierwise.sources.journal import Journal, LoadRecord
from tierwise.sources.tables import PartitionedTable

logger = logging.getLogger(__name__)


class RetainedLog:
    """Event log that stores recent `events` and per-user totals for expired dates (`carried`) under `root`.

    Sessions never cross midnight, so each date can be aggregated independently. A late event for an
    expired date could have changed that date's session boundaries, so it is rejected and only counted.

    Each update is a single journal step, so a failure cannot lose or double-count a date's totals.
    """

    def __init__(
        self, spark: SparkSession, root: str, rule: TierRule = DEFAULT_TIER_RULE
    ):
        rule.require_lifetime()
        self.rule = rule
        schema = f"{USER} string, {EVENT_TIME} timestamp, {RECEIVED_AT} timestamp, {DATE} date"
        self.events = PartitionedTable(spark, f"{root}/events", schema, DATE)
        self.carried = PartitionedTable(
            spark,
            f"{root}/carried",
            f"{USER} string, rows_expired bigint, carried_sessions int, carried_hours int",
        )
        self.refused = PartitionedTable(
            spark, f"{root}/refused", f"{USER} string, rows_refused bigint"
        )
        self._cutoff = PartitionedTable(spark, f"{root}/cutoff", "cutoff date")
        self._done = LoadRecord(spark, f"{root}/done")
        self._journal = Journal(spark, root)

    def cutoff(self) -> dt.date:
        """Return the earliest date for which events are retained."""
        return self._cutoff.read().agg(F.max("cutoff")).first()[0] or dt.date.min

    def load(self, batch_name: str, batch: DataFrame) -> int:
        """Append rows that have a timestamp, once per batch name, and return the number rejected as expired."""
        with self._journal.step() as step:
            if batch_name in self._done:
                return 0
            events = batch.dropna(subset=EVENT_TIME).withColumn(
                DATE, utc_date(EVENT_TIME)
            )
            is_expired = col(EVENT_TIME) < utc_midnight(self.cutoff())
            rejected_counts = checkpoint(
                events.where(is_expired)
                .groupBy(USER)
                .agg(count("*").alias("rows_refused"))
            )
            step.append(self.events, events.where(~is_expired))
            step.add(self.refused, [()], rejected_counts, _sum_per_user)
            self._done.add(step, batch_name)
        if total_rejected := rejected_counts.agg(F.sum("rows_refused")).first()[0] or 0:
            logger.warning(
                "%d rows of %s are for expired dates and were refused",
                total_rejected,
                batch_name,
            )
        return total_rejected

    def expire(self, cutoff: dt.date) -> None:
        """Roll up partitions before `cutoff` into per-user totals and delete them. Later ones are not read or written."""
        with self._journal.step() as step:
            if cutoff <= self.cutoff():
                return
            dates = {date for date in self._dates_kept() if date < cutoff}
            expired_events = self.events.read(dates)
            totals = self._usage(expired_events).toDF(*self.carried.schema.names)
            step.replace(self.carried, [()], _sum_per_user(self.carried.read(), totals))
            step.replace(
                self._cutoff,
                [()],
                expired_events.sparkSession.range(1).select(
                    lit(cutoff).alias("cutoff")
                ),
            )
            step.replace(self.events, dates, expired_events.limit(0))

    def totals(self) -> DataFrame:
        """Return per-user row counts by retention status, carried totals, and lifetime `sessions`, `hours` and tier."""
        retained_usage = self._usage(self.events.read(self._dates_kept()))
        retained_usage = retained_usage.toDF(USER, "rows_kept", "sessions", "hours")
        user_totals = _sum_per_user(
            self.carried.read(), self.refused.read(), retained_usage
        )
        sessions, hours = (
            col(f"carried_{name}") + col(name) for name in ("sessions", "hours")
        )
        return user_totals.select(
            USER,
            *(
                "rows_expired",
                "rows_refused",
                "rows_kept",
                "carried_sessions",
                "carried_hours",
            ),
            sessions.alias("sessions"),
            hours.alias("hours"),
            when(sessions > 0, assign_tier(sessions, hours, self.rule)).alias(TIER),
        )

    def _dates_kept(self) -> set[dt.date]:
        cutoff = self.cutoff()
        return {date for date in self.events.partitions() if date >= cutoff}

    def _usage(self, events: DataFrame) -> DataFrame:
        """Return one row per session with its user, event count, a session count of 1, and hours."""
        return sessionize_with_counts(events, self.rule.span_hours).select(
            USER, "events", lit(1), HOURS
        )


def _sum_per_user(*parts: DataFrame) -> DataFrame:
    """Union `parts` and sum each column per user, preserving data types and treating missing values as 0."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    )
    sums = [
        zeroifnull(F.sum(name)).cast(dtype).alias(name)
        for name, dtype in combined.dtypes
        if name != USER
    ]
    return combined.groupBy(USER).agg(*sums)
