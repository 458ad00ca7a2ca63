"""Analytics that use small, mergeable sketches to avoid the large shuffles of exact aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    map_from_arrays,
    months_between,
    percentile_approx,
    pmod,
    sequence,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    unix_millis,
)

from tierwise.columns import DATE, END, TIER, USER
from tierwise.functions.clock import explode_periods, period_start
from tierwise.functions.hashing import hash_id
from tierwise.operators.sessions import to_event_times
from tierwise.operators.totals import START_MS, user_history_window, label_sessions
from tierwise.rules import DEFAULT_TIER_RULE, TierRule


def build_daily_user_sketches(events: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog `sketch` of users per date (by default 16 KB, with a standard error of 0.8%)."""
    sketch = hll_sketch_agg(hash_id(col(USER)), precision_bits)
    return to_event_times(events).groupBy(DATE).agg(sketch.alias("sketch"))


def estimate_active_users(
    daily_sketches: DataFrame,
    grains: tuple[str, ...] = ("day", "week", "month", "year"),
) -> DataFrame:
    """Estimate distinct users per calendar period using only the output of `build_daily_user_sketches`."""
    return (
        daily_sketches.select("sketch", explode_periods(DATE, grains))
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("users"))
    )


def build_monthly_user_sketches(
    events: DataFrame, precision_bits: int = 16
) -> DataFrame:
    """Build a theta `sketch` of users per month (by default under 1 MB, with a standard error of 0.4%).

    Unlike HyperLogLog, theta sketches support set intersection and difference.
    """
    sketch = theta_sketch_agg(hash_id(col(USER)), precision_bits)
    return (
        to_event_times(events)
        .groupBy(period_start(DATE, "month").alias("month_start"))
        .agg(sketch.alias("sketch"))
    )


def estimate_overlaps(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate the shared, lost and gained users between each month and every later month."""
    last_month = monthly_sketches.agg(F.max("month_start")).scalar()
    earlier_sketches = (
        monthly_sketches.withColumn("last_month", last_month)
        .where(col("month_start") < col("last_month"))
        .select(
            col("month_start").alias("earlier_month"),
            col("sketch").alias("earlier"),
            explode(
                sequence(
                    lit(1), months_between("last_month", "month_start").cast("int")
                )
            ).alias("lag"),
        )
        .withColumn("later_month", add_months("earlier_month", "lag"))
    )
    later_sketches = monthly_sketches.select(
        col("month_start").alias("later_month"), col("sketch").alias("later")
    )
    return earlier_sketches.join(later_sketches, "later_month").select(
        "earlier_month",
        "later_month",
        theta_sketch_estimate(theta_intersection("earlier", "later")).alias(
            "shared_users"
        ),
        theta_sketch_estimate(theta_difference("earlier", "later")).alias("lost_users"),
        theta_sketch_estimate(theta_difference("later", "earlier")).alias(
            "gained_users"
        ),
    )


def estimate_return_gap_quantiles(
    events: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
    rule: TierRule = DEFAULT_TIER_RULE,
) -> DataFrame:
    """Estimate per-tier percentiles of the gap between a session's end and the user's next session start.

    Each `gap_ms` is an observed value with a rank error of at most `1 / accuracy` times the tier's `gaps`.
    """
    quantiles = percentile_approx(
        "gap_ms", [percentile / 100 for percentile in percentiles], accuracy
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(percentiles)), "quantiles")
    ).alias("percent", "gap_ms")
    return (
        label_sessions(events, rule)
        .withColumn(
            "gap_ms", lead(START_MS).over(user_history_window()) - unix_millis(END)
        )
        .dropna(subset="gap_ms")
        .groupBy(TIER)
        .agg(count("*").alias("gaps"), quantiles.alias("quantiles"))
        .select(TIER, "gaps", exploded_quantiles)
        .select(TIER, "percent", "gaps", "gap_ms")
    )


def find_heavy_hitters(
    events: DataFrame, percent: float = 1, counters: int = 4096
) -> DataFrame:
    """Find users with at least `percent` % of a month's rows, without aggregating every user.

    The first pass counts rows in `counters` hash buckets per month. A heavy hitter's bucket must also
    meet the threshold, and at most `100 / percent` buckets per month can, so they can be broadcast.
    The second pass computes exact counts for only the users in those buckets.
    """

    def meets_threshold(count_col: str) -> Column:
        return col(count_col) * 100 >= col("month_events") * percent

    bucketed_events = to_event_times(events).select(
        period_start(DATE, "month").alias("month_start"),
        pmod(hash_id(col(USER)), lit(counters)).alias("counter"),
        USER,
    )
    candidate_buckets = (
        bucketed_events.groupBy("month_start", "counter")
        .count()
        .withColumn(
            "month_events", F.sum("count").over(Window.partitionBy("month_start"))
        )
        .where(meets_threshold("count"))
    )
    return (
        bucketed_events.join(broadcast(candidate_buckets), ["month_start", "counter"])
        .groupBy("month_start", USER)
        .agg(count("*").alias("events"), F.max("month_events").alias("month_events"))
        .where(meets_threshold("events"))
    )
