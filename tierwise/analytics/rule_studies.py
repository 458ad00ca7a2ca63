"""Analyses for evaluating sessionization rules and tier thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    stack,
)

from tierwise.columns import (
    DATE,
    END,
    HOURS,
    CUMULATIVE_HOURS,
    CUMULATIVE_SESSIONS,
    START,
    TIER,
    USER,
)
from tierwise.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, period_start, utc_date
from tierwise.functions.reshape import explode_columns
from tierwise.functions.tiers import assign_tier_by_thresholds, assign_tier
from tierwise.operators.joins import lookup_join
from tierwise.operators.running import histogram_percentile
from tierwise.operators.sessions import (
    interval_bounds,
    session_duration_ms,
    session_bounds,
    sessionize,
    sessionize_each_span,
)
from tierwise.operators.totals import (
    START_MS,
    user_history_window,
    label_sessions,
    cumulative_window,
    with_running_totals,
)
from tierwise.rules import TRAILING_30_DAY_RULE, DEFAULT_TIER_RULE, TIERS, TierRule
from tierwise.sources.tables import distinct_values


def sweep_rules(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Count, per rule and tier, the sessions labelled with that tier and the users whose final tier it is.

    `rules` has any number of rows with a `rule_name` and `TierRule`'s fields; those with a span or
    lookback below 1 are skipped. The log is read and shuffled once. Sessions are built once per span,
    counted once per span and lookback, and aggregated into a histogram of their totals before being
    joined to the rules' thresholds.
    """
    rule_keys = ["span_hours", "lookback_days"]
    # All spans of a day or more produce the same sessions, so at most 24 spans need sessionizing.
    rules = rules.where("span_hours >= 1 AND coalesce(lookback_days, 1) >= 1")
    rules = rules.withColumn("span_hours", least("span_hours", lit(24)))
    spans = distinct_values(rules, "span_hours") or {DEFAULT_TIER_RULE.span_hours}
    sessions = with_running_totals(
        sessionize_each_span(events, list(spans)), "span_hours"
    )
    sessions = sessions.withColumn(
        "is_last", lead(START).over(user_history_window("span_hours")).isNull()
    )

    # Each session contributes +1 at its start and -1 at its expiry. On ties, expiries sort first.
    expiry_ms = col(START_MS) + col("lookback_days").cast("bigint") * DAY_MS
    count_deltas = stack(lit(2), START_MS, lit(1), expiry_ms, lit(-1)).alias(
        "at", "step"
    )
    histogram = (
        lookup_join(
            sessions, rules.select(*rule_keys).distinct(), ["span_hours"], "inner"
        )
        .select(USER, *rule_keys, CUMULATIVE_HOURS, "is_last", count_deltas)
        .dropna(subset="at")
        .withColumn(
            "counted",
            F.sum("step").over(
                cumulative_window(
                    Window.partitionBy(USER, *rule_keys).orderBy("at", "step")
                )
            ),
        )
        .where("step = 1")
        .groupBy(*rule_keys, "counted", CUMULATIVE_HOURS)
        .agg(count("*").alias("sessions"), count_if("is_last").alias("users"))
    )
    thresholds = map(col, ("engaged_hours", "power_sessions", "ultra_sessions"))
    tier = assign_tier_by_thresholds(col("counted"), col(CUMULATIVE_HOURS), *thresholds)
    return (
        lookup_join(histogram, rules, rule_keys, "inner")
        .select("rule_name", tier.alias(TIER), "sessions", "users")
        .union(rules.select("rule_name", explode(lit(list(TIERS))), lit(0), lit(0)))
        .groupBy("rule_name", TIER)
        .agg(F.sum("sessions").alias("sessions"), F.sum("users").alias("users"))
    )


def compare_lifetime_and_lookback_tiers(
    events: DataFrame, rule: TierRule = TRAILING_30_DAY_RULE
) -> DataFrame:
    """Count sessions and users by month, lifetime tier and tier under the rule's lookback."""
    lifetime_tier = assign_tier(col(CUMULATIVE_SESSIONS), col(CUMULATIVE_HOURS), rule)
    group_cols = {
        "month_start": period_start(DATE, "month"),
        "lifetime_status": lifetime_tier,
        "trailing_status": col(TIER),
    }
    return (
        label_sessions(events, rule)
        .withColumns(group_cols)
        .groupBy(USER, *group_cols)
        .count()
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("sessions"), count("*").alias("users"))
    )


def compare_session_rules(events: DataFrame) -> DataFrame:
    """Compare monthly sessions and hours under the anchored rule and three rules used by other tools.

    'gap_5h' and 'gap_30m' are inactivity timeouts; 'fixed_5h' splits each date into five-hour tumbling
    windows. None of the three can split a clock-aligned 30-minute bucket, so they only need the
    first and last event of each bucket, and a user has at most 48 buckets per day.
    """
    bucket_bounds = interval_bounds(events, 30 * MINUTE_MS)
    first_ms = col("first")
    user_window = Window.partitionBy(USER).orderBy("first")

    def assign_gap_session_id(timeout_ms: int) -> Column:
        return count_if(col("silence") >= timeout_ms).over(
            cumulative_window(user_window)
        )

    session_ids = {
        "gap_5h": assign_gap_session_id(5 * HOUR_MS),
        "gap_30m": assign_gap_session_id(30 * MINUTE_MS),
        "fixed_5h": first_ms - pmod(first_ms, lit(DAY_MS)) % (5 * HOUR_MS),
    }
    alternative_sessions = (
        bucket_bounds.withColumn("silence", first_ms - lag("last").over(user_window))
        .withColumns(session_ids)
        .select(
            USER, "first", "last", explode_columns(session_ids).alias("rule", "session")
        )
        .groupBy(USER, "rule", "session")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .selectExpr("rule", *session_bounds("first", "last"))
    )
    anchored_sessions = sessionize(events).withColumn("rule", lit("anchored"))
    return (
        alternative_sessions.unionByName(
            anchored_sessions.select("rule", START, END, HOURS)
        )
        .groupBy("rule", period_start(utc_date(START), "month").alias("month_start"))
        .agg(
            count("*").alias("sessions"),
            F.sum(HOURS).alias("hours"),
            F.max(session_duration_ms()).alias("longest_ms"),
        )
    )


def compute_usage_concentration(
    events: DataFrame, span_hours: int = DEFAULT_TIER_RULE.span_hours
) -> DataFrame:
    """Compute the monthly percentiles, top-decile share and Gini coefficient of sessions per user.

    All metrics come from a histogram of users by session count, whose size is bounded by the
    maximum number of sessions that fit in a month.
    """
    histogram = (
        sessionize(events, span_hours)
        .groupBy(USER, period_start(DATE, "month").alias("month_start"))
        .agg(count("*").cast("int").alias("each"))
        .groupBy("month_start", "each")
        .agg(count("*").alias("users"))
    )
    month_window = Window.partitionBy("month_start")
    sessions_per_user, users, users_below, total_users = (
        col(name) for name in ("each", "users", "users_before", "users_overall")
    )
    users_above = total_users - users_below - users
    top_decile_users = greatest(
        least(users, ceil(total_users / 10) - users_above), lit(0)
    )
    total_sessions = F.sum(sessions_per_user * users)
    # Over all pairs, a count is added once per user with fewer sessions and subtracted once per user with more.
    pairwise_diff_sum = F.sum(
        (sessions_per_user * users).cast("double") * (users_below - users_above)
    )
    return (
        histogram.withColumn(
            "users_before",
            F.sum(users).over(month_window.orderBy(sessions_per_user)) - users,
        )
        .withColumn("users_overall", F.sum(users).over(month_window))
        .groupBy("month_start")
        .agg(
            F.sum(users).alias("users"),
            total_sessions.alias("sessions"),
            *(
                histogram_percentile("each", "users", percentile).alias(
                    f"p{percentile}"
                )
                for percentile in (50, 90, 99)
            ),
            (F.sum(sessions_per_user * top_decile_users) / total_sessions).alias(
                "top_tenth_share"
            ),
            (pairwise_diff_sum / F.sum(users) / total_sessions).alias("gini"),
        )
    )
