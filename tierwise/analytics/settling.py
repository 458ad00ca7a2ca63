"""Impact of late-arriving events on daily report completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tierwise.columns import DATE, END, EVENT_TIME, HOURS, RECEIVED_AT, START, USER
from tierwise.functions.clock import truncate_to_millis, utc_date
from tierwise.functions.tiers import assign_tier
from tierwise.operators.busy_users import find_skewed_users
from tierwise.operators.dates import last_arrival_date
from tierwise.operators.joins import null_safe_join, lookup_join
from tierwise.operators.sessions import sessionize
from tierwise.rules import DEFAULT_TIER_RULE, TierRule
from tierwise.runtime import checkpoint

_STAGES = ("visible", "sessions_final", "settled")
_USAGE_COLUMNS = ("sessions", "hours")


def compute_completeness_curve(
    event_log: DataFrame, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Compute the completeness of a daily report generated `days_after` days after its date has ended.

    Returns one row per delay, from 0 until every user-day is final. `user_days` counts those old
    enough to be observed at that delay. The remaining columns give the share of them for which:

    - `share_visible`: at least one event has arrived;
    - `share_sessions_final`: every session start and end event has arrived;
    - `share_settled`: sessions are final, and no later arrival for that date or an earlier one
      changes the end-of-day tier.

    Use the delay at which `share_settled` is close enough to 1 as the lookback for routine backfills.
    """
    rule.require_lifetime()
    timestamped_events = event_log.dropna(subset=EVENT_TIME)
    delay_days = greatest(
        datediff(utc_date(F.min(RECEIVED_AT)), utc_date(F.min(EVENT_TIME))), lit(0)
    )
    event_keys = [
        USER,
        truncate_to_millis(EVENT_TIME).alias(EVENT_TIME),
        utc_date(EVENT_TIME).alias(DATE),
    ]
    arrivals = checkpoint(
        timestamped_events.groupBy(*event_keys).agg(delay_days.alias("wait"))
    )
    skewed_users = find_skewed_users(arrivals)

    user_days = checkpoint(_compute_session_delays(arrivals, rule, skewed_users))
    delays = null_safe_join(
        user_days,
        _compute_tier_delays(arrivals, user_days, rule, skewed_users),
        [USER, DATE],
        "left",
    ).select(
        datediff(lit(last_arrival_date(event_log)), DATE).alias("age"),
        "visible",
        "sessions_final",
        greatest("sessions_final", "tier_final").alias("settled"),
    )
    delay_histogram = checkpoint(
        delays.where("age >= 0").groupBy("age", *_STAGES).count()
    )
    max_delay = delay_histogram.agg(F.max("settled")).scalar()
    stage_counts = {
        stage: expr(f"sum(IF({stage} <= days_after, count, 0))") for stage in _STAGES
    }
    return (
        delay_histogram.withColumn("longest", max_delay)
        .withColumn("days_after", explode(sequence(lit(0), least("age", "longest"))))
        .groupBy("days_after")
        .agg(
            F.sum("count").alias("user_days"),
            *(
                (count / F.sum("count")).alias(f"share_{stage}")
                for stage, count in stage_counts.items()
            ),
        )
    )


def _compute_session_delays(
    arrivals: DataFrame, rule: TierRule, skewed_users: str
) -> DataFrame:
    """Compute each user-day's `sessions` and `hours`, and the arrival delays (`waits`) at which they may change.

    `visible` and `sessions_final` are the first and last of these delays. Once the start and end
    events of the final sessions have arrived, no other event can change those sessions.
    """
    sessions = sessionize(arrivals, rule.span_hours, busy=skewed_users)
    boundary_events = sessions.select(
        USER, START, HOURS, explode(array_distinct(array(START, END))).alias(EVENT_TIME)
    )
    is_session_start = col(START) == col(EVENT_TIME)
    return (
        null_safe_join(arrivals, boundary_events, [EVENT_TIME, USER], "left")
        .groupBy(USER, DATE)
        .agg(
            count_if(is_session_start).alias("sessions"),
            F.sum(when(is_session_start, col(HOURS))).alias("hours"),
            count_if(is_session_start & (col("wait") == 0)).alias("prompt_sessions"),
            F.min("wait").alias("visible"),
            F.max(when(col(START).isNotNull(), col("wait"))).alias("sessions_final"),
            collect_set("wait").alias("waits"),
        )
        .withColumn(
            "waits", F.filter("waits", lambda delay: delay <= col("sessions_final"))
        )
    )


def _compute_tier_delays(
    arrivals: DataFrame, user_days: DataFrame, rule: TierRule, skewed_users: str
) -> DataFrame:
    """Find user-days whose end-of-day tier is changed by late events, with the last such delay as `tier_final`."""
    user_window = Window.partitionBy(USER).orderBy(DATE)
    running_totals = {
        name: F.sum(name).over(user_window)
        for name in (*_USAGE_COLUMNS, "prompt_sessions")
    }
    # Once on-time events alone put a user in the top tier, late events cannot change their tier.
    candidate_days = checkpoint(
        user_days.withColumns(running_totals).where(
            col("prompt_sessions") < rule.ultra_sessions
        )
    )

    versions = candidate_days.where("sessions_final > 0").select(
        USER, DATE, explode("waits")
    )
    deltas = _compute_late_event_deltas(arrivals, versions, rule, skewed_users)
    affected_day_offsets = explode(sequence(lit(0), col("wait") - 1))
    propagated_deltas = deltas.withColumn("later", affected_day_offsets).select(
        USER,
        date_add(DATE, "later").alias(DATE),
        (col("wait") - col("later")).alias("wait"),
        "gain",
    )
    pending_deltas_window = Window.partitionBy(USER, DATE).orderBy(desc("wait"))
    prior_totals = [
        col(name) - F.sum(f"gain.{name}").over(pending_deltas_window)
        for name in _USAGE_COLUMNS
    ]
    return (
        null_safe_join(
            propagated_deltas,
            candidate_days.select(USER, DATE, *_USAGE_COLUMNS),
            [USER, DATE],
        )
        .withColumn(
            "differed",
            assign_tier(*prior_totals, rule)
            != assign_tier(*map(col, _USAGE_COLUMNS), rule),
        )
        .where("differed")
        .groupBy(USER, DATE)
        .agg(F.max("wait").alias("tier_final"))
    )


def _compute_late_event_deltas(
    arrivals: DataFrame, versions: DataFrame, rule: TierRule, skewed_users: str
) -> DataFrame:
    """Sessionize user-days as of each delay in `versions` and return the usage delta (`gain`) per nonzero delay."""
    visible_events = lookup_join(
        arrivals, versions.toDF(USER, DATE, "version"), [USER, DATE], "inner"
    ).where("wait <= version")
    sessions = sessionize(
        visible_events, rule.span_hours, day=struct(DATE, "version"), busy=skewed_users
    )
    usage = sessions.groupBy(
        USER, col(DATE)[DATE].alias(DATE), col(DATE)["version"].alias("wait")
    ).agg(F.count("*").alias("sessions"), F.sum(HOURS).alias("hours"))
    delay_window = Window.partitionBy(USER, DATE).orderBy("wait")
    delta = struct(
        *(
            (col(name) - lag(name, 1, 0).over(delay_window)).alias(name)
            for name in _USAGE_COLUMNS
        )
    )
    return usage.select(USER, DATE, "wait", delta.alias("gain")).where("wait > 0")
