"""Incrementally update the daily tier report from the event stream, accepting arbitrarily late events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tierwise.columns import DATE, RECEIVED_AT, USER
from tierwise.functions.clock import period_start
from tierwise.functions.tiers import assign_tier
from tierwise.jobs.user_state import UserState
from tierwise.operators.joins import null_safe_join
from tierwise.operators.reports import DAILY_SCHEMA
from tierwise.operators.totals import sum_columns
from tierwise.rules import DEFAULT_TIER_RULE, TIER_COLUMNS, TierRule
from tierwise.runtime import checkpoint
from tierwise.sources.journal import Step
from tierwise.sources.tables import PartitionedTable, distinct_values
from tierwise.streaming.control import StreamJob, triggered
from tierwise.streaming.feed import EventFeed

_COUNT_COLUMNS = tuple(TIER_COLUMNS.values())
_USAGE = ("sessions", "hours")


class DailyReportStream(StreamJob):
    """Upserts the dates affected by each micro-batch into `<root>/report`, partitioned by month.

    Without a watermark the state covers the full history, so it is persisted in a `UserState` rather
    than held on the executors. The state and report are committed in one journal step per batch,
    so replaying a batch is idempotent.
    """

    def __init__(self, feed: EventFeed, root: str, rule: TierRule = DEFAULT_TIER_RULE):
        rule.require_lifetime()
        self.feed = feed
        self.root = root
        self.rule = rule

    def start(self, trigger_interval: str | None = None) -> list[StreamingQuery]:
        writer = (
            self.feed.stream()
            .drop(RECEIVED_AT)
            .writeStream.foreachBatch(self.apply_batch)
        )
        return [
            triggered(
                writer, f"{self.root}/checkpoints/report", trigger_interval
            ).start()
        ]

    def report(self) -> DataFrame:
        """Read the stored report."""
        return self._report_table(self.feed.spark).read().select(DATE, *_COUNT_COLUMNS)

    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the user state and the report."""
        state = UserState(events.sparkSession, self.root, self.rule)
        report = self._report_table(events.sparkSession)

        def upsert_report(step: Step, deltas: DataFrame) -> None:
            tier_deltas = compute_tier_count_deltas(
                deltas, state.days_from(deltas), state.totals_of(deltas), self.rule
            )
            tier_deltas = checkpoint(
                tier_deltas.withColumn("month_start", period_start(DATE, "month"))
            )
            months = distinct_values(tier_deltas, "month_start")
            merged = (
                report.read(months)
                .unionByName(tier_deltas)
                .groupBy(DATE, "month_start")
                .agg(*sum_columns(*_COUNT_COLUMNS))
            )
            step.replace(report, months, report.gathered(merged))

        state.load(f"batch {batch_id}", events, also=upsert_report)

    def _report_table(self, spark: SparkSession) -> PartitionedTable:
        return PartitionedTable(
            spark,
            f"{self.root}/report",
            f"{DAILY_SCHEMA}, month_start date",
            "month_start",
        )


def compute_tier_count_deltas(
    deltas: DataFrame, user_days: DataFrame, totals: DataFrame, rule: TierRule
) -> DataFrame:
    """Convert daily usage `deltas` per user into net tier count changes, for dates where a tier assignment changes.

    `totals` and `user_days` hold the affected users' state before the deltas are applied. End-of-day totals are
    lifetime totals minus usage on later days, so days before a user's earliest delta are not needed.
    """
    usage_with_deltas = (
        user_days.unionByName(
            deltas.withColumnsRenamed({name: f"gained_{name}" for name in _USAGE}), True
        )
        .repartition(USER)
        .groupBy(USER, DATE)
        .agg(
            *(
                zeroifnull(F.sum(prefix + name)).alias(prefix + name)
                for prefix in ("", "gained_")
                for name in _USAGE
            )
        )
    )
    lifetime_totals = totals.select(
        USER, *(col(name).alias(f"all_{name}") for name in _USAGE)
    )
    user_window = Window.partitionBy(USER)
    running_window = Window.partitionBy(USER).orderBy(DATE)
    running_totals = usage_with_deltas.withColumns(
        {
            f"later_{name}": F.sum(name).over(user_window)
            - F.sum(name).over(running_window)
            for name in _USAGE
        }
        | {
            f"more_{name}": F.sum(f"gained_{name}").over(running_window)
            for name in _USAGE
        }
    )
    old_totals = [zeroifnull(f"all_{name}") - col(f"later_{name}") for name in _USAGE]
    old_tier = when(col("sessions") > 0, assign_tier(*old_totals, rule))
    new_tier = assign_tier(
        *(total + col(f"more_{name}") for total, name in zip(old_totals, _USAGE)), rule
    )

    def compute_count_delta(tier: str) -> Column:
        return (count_if(col("new") == tier) - count_if(col("old") == tier)).cast("int")

    return (
        null_safe_join(running_totals, lifetime_totals, [USER], "left")
        .select(DATE, old_tier.alias("old"), new_tier.alias("new"))
        .where(~col("new").eqNullSafe(col("old")))
        .groupBy(DATE)
        .agg(
            *(
                compute_count_delta(tier).alias(name)
                for tier, name in TIER_COLUMNS.items()
            )
        )
    )
