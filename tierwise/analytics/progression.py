"""Tier progression analytics and user rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    least,
    lit,
    max_by,
    product,
    row_number,
    unix_date,
    when,
)

from tierwise.columns import DATE, HOURS, CUMULATIVE_SESSIONS, START, TIER, USER
from tierwise.functions.clock import period_start, utc_date
from tierwise.functions.tiers import assign_tier
from tierwise.operators.dates import events_between, last_arrival_date, last_event_date
from tierwise.operators.sessions import sessionize
from tierwise.operators.totals import (
    user_history_window,
    label_sessions,
    daily_user_totals,
    user_totals,
    with_running_totals,
)
from tierwise.rules import (
    ENGAGED,
    TRAILING_30_DAY_RULE,
    POWER,
    DEFAULT_TIER_RULE,
    ULTRA,
    TierRule,
)


def build_tier_intervals(
    events: DataFrame, rule: TierRule = TRAILING_30_DAY_RULE
) -> DataFrame:
    """Build each user's tier history as contiguous SCD Type 2 intervals [`valid_from`, `valid_to`).

    The current interval has a null `valid_to`.
    """
    is_tier_change = ~col(TIER).eqNullSafe(lag(TIER).over(user_history_window()))
    next_change_index = coalesce(
        lead(CUMULATIVE_SESSIONS).over(user_history_window()),
        col("lifetime_sessions") + 1,
    )
    return (
        label_sessions(events, rule)
        .withColumns(
            {
                "opens_run": is_tier_change,
                "lifetime_sessions": count("*").over(Window.partitionBy(USER)),
            }
        )
        .where("opens_run")
        .select(
            USER,
            col(START).alias("valid_from"),
            lead(START).over(user_history_window()).alias("valid_to"),
            TIER,
            (next_change_index - col(CUMULATIVE_SESSIONS))
            .cast("int")
            .alias("sessions"),
        )
    )


def compute_signup_funnel(
    events: DataFrame, accounts: DataFrame, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Count the accounts that have reached each tier, by sign-up month and channel."""
    user_tiers = user_totals(sessionize(events, rule.span_hours), rule).select(
        USER, TIER
    )
    tier = col(TIER)
    return (
        accounts.join(user_tiers, USER, "left")
        .groupBy(
            period_start(utc_date("signed_up_at"), "month").alias("signup_month"),
            "channel",
        )
        .agg(
            count("*").alias("accounts"),
            count(tier).alias("with_session"),
            count_if(tier.isin(ENGAGED, POWER, ULTRA)).alias("engaged_or_above"),
            count_if(tier.isin(POWER, ULTRA)).alias("power_or_above"),
            count_if(tier == ULTRA).alias("ultra"),
        )
    )


def estimate_time_to_power_tier(
    events: DataFrame, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Estimate the Kaplan-Meier curve of days from a user's first session to the power tier.

    Users who have not reached the tier are right-censored at the last event date, since excluding them
    would bias durations downward. `still_below` estimates the share of users below the tier after `days`.
    """
    rule.require_lifetime()
    user_durations = (
        with_running_totals(sessionize(events, rule.span_hours))
        .groupBy(USER)
        .agg(
            F.min(DATE).alias("first_date"),
            F.min(
                when(col(CUMULATIVE_SESSIONS) >= rule.power_sessions, col(DATE))
            ).alias("power_date"),
        )
        .withColumn(
            "days",
            datediff(coalesce("power_date", last_event_date(events)), "first_date"),
        )
    )
    duration_counts = user_durations.groupBy("days").agg(
        count("power_date").alias("reached"),
        count_if(col("power_date").isNull()).alias("censored"),
    )
    # Both windows are unpartitioned, but process at most one row per day of the log.
    at_risk = F.sum(col("reached") + col("censored")).over(Window.orderBy(desc("days")))
    survival_probability = product(1 - col("reached") / col("at_risk")).over(
        Window.orderBy("days")
    )
    return duration_counts.withColumn("at_risk", at_risk).select(
        "days",
        "at_risk",
        "reached",
        "censored",
        survival_probability.alias("still_below"),
    )


def find_lapsed_power_users(
    events: DataFrame, idle_days: int = 30, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Find power and ultra users who have been inactive for at least `idle_days` as of the last event date.

    `best_30_days` is the user's highest session count in any rolling 30-day window.
    """
    rule.require_lifetime()
    trailing_30_day_window = (
        Window.partitionBy(USER).orderBy(unix_date(DATE)).rangeBetween(-29, 0)
    )
    return (
        daily_user_totals(sessionize(events, rule.span_hours))
        .withColumn("in_30_days", F.sum("sessions").over(trailing_30_day_window))
        .groupBy(USER)
        .agg(
            F.sum("sessions").cast("int").alias("sessions"),
            F.sum("hours").cast("int").alias("hours"),
            F.max("last_event").alias("last_event"),
            F.max("in_30_days").cast("int").alias("best_30_days"),
        )
        .withColumn(
            "idle_days", datediff(last_event_date(events), utc_date("last_event"))
        )
        .where(
            (col("sessions") >= rule.power_sessions) & (col("idle_days") >= idle_days)
        )
        .withColumn(TIER, assign_tier(col("sessions"), col("hours"), rule))
        .select(
            USER, TIER, "sessions", "hours", "last_event", "idle_days", "best_30_days"
        )
    )


def find_promotion_candidates(
    events: DataFrame,
    days: int = 28,
    rule: TierRule = DEFAULT_TIER_RULE,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Find users projected to be promoted to the power or ultra tier within `days`.

    The projection uses each user's session rate over the trailing `days` through `as_of`.
    `sessions_to_go` and `days_to_go` are the remaining sessions and projected days to `next_status`.
    `as_of` defaults to the last arrival date; events dated later are ignored.
    """
    rule.require_lifetime()
    as_of = as_of or last_arrival_date(events)
    sessions = col("sessions")
    recent_sessions = col("recent_sessions")
    remaining_sessions = col("sessions_to_go")
    next_threshold = least(
        *(
            when(sessions < threshold, threshold)
            for threshold in (rule.power_sessions, rule.ultra_sessions)
        )
    )
    return (
        sessionize(events_between(events, last=as_of), rule.span_hours)
        .withColumn("is_recent", datediff(lit(as_of), DATE) < days)
        .groupBy(USER)
        .agg(
            count("*").cast("int").alias("sessions"),
            F.sum(HOURS).alias("hours"),
            count_if("is_recent").cast("int").alias("recent_sessions"),
        )
        .withColumn("sessions_to_go", next_threshold - sessions)
        .where(
            (sessions < rule.ultra_sessions) & (remaining_sessions <= recent_sessions)
        )
        .select(
            USER,
            assign_tier(sessions, col("hours"), rule).alias(TIER),
            assign_tier(next_threshold, col("hours"), rule).alias("next_status"),
            sessions,
            recent_sessions,
            remaining_sessions,
            ceil(remaining_sessions * days / recent_sessions)
            .cast("int")
            .alias("days_to_go"),
        )
    )


def rank_weekly_top_users(
    events: DataFrame, top_n: int = 10, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Return the `top_n` users per week and end-of-week tier, ranked by hours, then sessions, then user ID.

    Spark applies the rank filter in each task before the shuffle, so no single task receives all of a week's users.
    """
    rank_window = Window.partitionBy("week_start", TIER).orderBy(
        desc("hours"), desc("sessions"), asc_nulls_last(USER)
    )
    return (
        label_sessions(events, rule)
        .groupBy(USER, period_start(DATE, "week").alias("week_start"))
        .agg(
            max_by(TIER, START).alias(TIER),
            F.sum(HOURS).cast("int").alias("hours"),
            count("*").cast("int").alias("sessions"),
        )
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select("week_start", TIER, "position", USER, "hours", "sessions")
    )
