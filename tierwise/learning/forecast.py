"""Forecast the daily tier report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    lit,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tierwise.columns import DATE, TIER
from tierwise.operators.dates import events_between
from tierwise.operators.reports import tier_distribution
from tierwise.operators.totals import label_sessions
from tierwise.rules import DEFAULT_TIER_RULE, TIER_COLUMNS, TierRule
from tierwise.runtime import checkpoint
from tierwise.sources.tables import save_table

# Shrinkage weight: above this many user-days, a tier's own weekday seasonality outweighs the pooled estimate.
_SHARED_PATTERN_WEIGHT = 500


def forecast_tiers(
    events: DataFrame,
    as_of: dt.date,
    error_path: str,
    days: int = 14,
    rule: TierRule = DEFAULT_TIER_RULE,
) -> DataFrame:
    """Return `actual` and `forecast` user counts per tier for `days` dates starting at `as_of`.

    Later events cannot change the report for earlier dates, so they do not leak into the forecast.
    The absolute error per tier is written to `error_path`, along with the error of a seasonal naive
    baseline that repeats the last week.
    """
    sessions = label_sessions(
        events_between(events, last=as_of + dt.timedelta(days - 1)), rule
    )
    forecasts = checkpoint(
        forecast_report(tier_distribution(sessions, DATE), as_of, days)
    )
    errors = [
        F.sum(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "last_week")
    ]
    save_table(forecasts.groupBy(TIER).agg(*errors), error_path)
    return forecasts.drop("last_week")


def forecast_report(
    report: DataFrame,
    as_of: dt.date,
    days: int = 14,
    seasonal_half_life: float = 56,
    level_half_life: float = 3,
) -> DataFrame:
    """Forecast a daily report as each tier's recent level times its weekday seasonal index.

    Both are estimated from the full history using exponentially decaying weights, with half-lives
    given in days. Dates missing from the report are treated as outages and excluded from the fit.
    `last_week` is the seasonal naive baseline.
    """
    forecast_dates = report.sparkSession.range(days, numPartitions=1).select(
        date_add(lit(as_of), col("id").cast("int")).alias(DATE)
    )
    tier_cols = [col(name).alias(tier) for tier, name in TIER_COLUMNS.items()]
    offset = col("offset")
    history = col("seen")
    seasonality = col("pattern")
    # Every window covers at most four rows per date.
    tier_window = Window.partitionBy(TIER)
    tier_weekday_window = Window.partitionBy(TIER, "weekday")

    def window_sum(values: Column, window: WindowSpec) -> Column:
        return zeroifnull(F.sum(values).over(window))

    def decay_weight(half_life: float) -> Column:
        return when(history.isNotNull(), F.pow(lit(2), offset / half_life))

    seasonal_weight = decay_weight(seasonal_half_life)
    level_weight = decay_weight(level_half_life)

    def weighted_mean(window: WindowSpec) -> Column:
        return try_divide(
            window_sum(seasonal_weight * history, window),
            window_sum(seasonal_weight, window),
        )

    pooled_seasonality = try_divide(
        weighted_mean(Window.partitionBy("weekday")),
        weighted_mean(Window.partitionBy()),
    )
    observed = window_sum(
        seasonal_weight * history, tier_weekday_window
    ) + _SHARED_PATTERN_WEIGHT * coalesce(pooled_seasonality, lit(1))
    expected = (
        weighted_mean(tier_window) * window_sum(seasonal_weight, tier_weekday_window)
        + _SHARED_PATTERN_WEIGHT
    )
    level = try_divide(
        window_sum(level_weight * history, tier_window),
        window_sum(level_weight * seasonality, tier_window),
    )
    return (
        forecast_dates.join(report, DATE, "full")
        .withColumn("offset", datediff(DATE, lit(as_of)))
        .where(offset < days)
        .unpivot(["offset", DATE], tier_cols, TIER, "users")
        .withColumns({"weekday": weekday(DATE), "seen": when(offset < 0, col("users"))})
        .withColumn("pattern", observed / expected)
        .select(
            "offset",
            DATE,
            TIER,
            zeroifnull("users").alias("actual"),
            F.round(zeroifnull(level * seasonality), 3).alias("forecast"),
            window_sum(when(offset >= -7, history), tier_weekday_window).alias(
                "last_week"
            ),
        )
        .where(offset >= 0)
        .drop("offset")
    )
