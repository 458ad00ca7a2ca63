"""Queries that compare session rules and tier thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.analytics import rule_studies
from tierwise.plans.common_sql import (
    EVENTS_SQL,
    SESSIONS_SQL,
    TRAILING_SESSIONS_SQL,
    sessions_sql,
    tier_sql,
)
from tierwise.sources.tables import load_table


def tier_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tier sizes for each span, threshold and lookback configuration in the `tier_rules` table."""
    rules = load_table(spark, data_dir, "tier_rules")
    return rule_studies.sweep_rules(load_table(spark, data_dir, "user_events"), rules)


_RULES = (
    "SELECT * FROM tier_rules WHERE span_hours >= 1 AND coalesce(lookback_days, 1) >= 1"
)
_EVENTS_PER_RULE = f"""
    SELECT {{'rule': rule_name, 'id': user_id}} AS user_id, t, d, span_hours FROM ({EVENTS_SQL}) JOIN ({_RULES}) ON TRUE"""
TIER_RULE_SWEEP_SQL = f"""
    WITH labelled AS (
        SELECT rule_name, n = max(n) OVER (PARTITION BY user_id) AS is_last,
               count(*) OVER (PARTITION BY user_id ORDER BY epoch_ms(s)
                              RANGE coalesce(lookback_days, 9999999)::BIGINT * 86400000 - 1 PRECEDING) AS counted,
               {tier_sql("counted", "h", "power_sessions", "ultra_sessions", "engaged_hours")} AS cohort_status
        FROM ({sessions_sql(_EVENTS_PER_RULE, "span_hours")}) JOIN tier_rules ON rule_name = user_id.rule)
    SELECT rule_name, cohort_status, count(is_last) AS sessions, count(*) FILTER (is_last) AS users
    FROM (SELECT rule_name, unnest(['AU', 'EU', 'PU', 'UPU']) AS cohort_status FROM ({_RULES}))
    LEFT JOIN labelled USING (rule_name, cohort_status)
    GROUP BY ALL"""


def lifetime_versus_trailing_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tiers based on lifetime and trailing 30-day session counts, by month."""
    return rule_studies.compare_lifetime_and_lookback_tiers(
        load_table(spark, data_dir, "user_events")
    )


LIFETIME_VERSUS_TRAILING_TIERS_SQL = f"""
    SELECT date_trunc('month', d)::DATE AS month_start, tier AS lifetime_status, trailing_tier AS trailing_status,
           count(*) AS sessions, count(DISTINCT [user_id]) AS users
    FROM ({TRAILING_SESSIONS_SQL}) GROUP BY ALL"""


def session_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and hours under the anchored five-hour, inactivity-gap and fixed-window rules."""
    return rule_studies.compare_session_rules(
        load_table(spark, data_dir, "user_events")
    )


SESSION_RULE_COMPARISON_SQL = f"""
    WITH gaps AS (
        SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS gap FROM (SELECT DISTINCT * FROM ({EVENTS_SQL}))),
    numbered AS (
        SELECT *, count(*) FILTER (gap >= INTERVAL 5 HOUR) OVER so_far AS long_gaps,
               count(*) FILTER (gap >= INTERVAL 30 MINUTE) OVER so_far AS short_gaps
        FROM gaps WINDOW so_far AS (PARTITION BY user_id ORDER BY t)),
    cut AS (
        SELECT 'anchored' AS rule, s, e FROM ({SESSIONS_SQL})
        UNION ALL SELECT 'gap_5h', min(t), max(t) FROM numbered GROUP BY user_id, long_gaps
        UNION ALL SELECT 'gap_30m', min(t), max(t) FROM numbered GROUP BY user_id, short_gaps
        UNION ALL SELECT 'fixed_5h', min(t), max(t) FROM numbered GROUP BY user_id, d, hour(t) // 5)
    SELECT rule, date_trunc('month', s)::DATE AS month_start, count(*) AS sessions,
           sum(date_diff('ms', s, e) // 3600000)::BIGINT AS hours, max(date_diff('ms', s, e)) AS longest_ms
    FROM cut GROUP BY ALL"""


def monthly_usage_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the monthly distribution of sessions per user, to help choose tier thresholds."""
    return rule_studies.compute_usage_concentration(
        load_table(spark, data_dir, "user_events")
    )


MONTHLY_USAGE_CONCENTRATION_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY c) AS place,
               count(*) OVER (PARTITION BY month_start) AS everyone
        FROM (SELECT user_id, date_trunc('month', d)::DATE AS month_start, count(*)::INT AS c
              FROM ({SESSIONS_SQL}) GROUP BY ALL)),
    pairs AS (
        SELECT month_start, sum(abs(a.c - b.c)) AS differences FROM ranked a JOIN ranked b USING (month_start)
        GROUP BY ALL)
    SELECT month_start, count(*) AS users, sum(c)::BIGINT AS sessions,
           min(c) FILTER (place * 100 >= everyone * 50) AS p50, min(c) FILTER (place * 100 >= everyone * 90) AS p90,
           min(c) FILTER (place * 100 >= everyone * 99) AS p99,
           sum(c) FILTER (place > everyone - (everyone + 9) // 10) / sum(c) AS top_tenth_share,
           any_value(differences) / (2 * count(*) * sum(c)) AS gini
    FROM ranked JOIN pairs USING (month_start) GROUP BY month_start"""
