"""Queries for user tier distribution and tier transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.analytics import population, progression
from tierwise.analytics.lookups import join_user_state_as_of
from tierwise.plans.common_sql import (
    ALL_DATES_SQL,
    EVENTS_SQL,
    LAST_DATE_SQL,
    SESSIONS_SQL,
    TRAILING_SESSIONS_SQL,
    utc_timestamp_sql,
    sessions_sql,
    tier_counts_sql,
    tier_sql,
)
from tierwise.rules import TRAILING_30_DAY_RULE
from tierwise.runtime import new_scratch_path
from tierwise.sources.tables import load_table, save_table


def daily_tier_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all users seen up to each date by tier, including idle users."""
    return population.compute_tier_population(
        load_table(spark, data_dir, "user_events")
    )


DAILY_TIER_POPULATION_SQL = f"""
    SELECT date, {tier_counts_sql()}
    FROM (SELECT date, user_id, arg_max(tier, s) AS tier FROM ({ALL_DATES_SQL}) JOIN ({SESSIONS_SQL}) ON d <= date GROUP BY ALL)
    GROUP BY ALL"""


def trailing_tier_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per tier at the end of each day under the 30-day rule, which demotes idle power users."""
    return population.compute_tier_population(
        load_table(spark, data_dir, "user_events"), TRAILING_30_DAY_RULE
    )


TRAILING_TIER_POPULATION_SQL = f"""
    SELECT date, {tier_counts_sql()}
    FROM (SELECT date, {tier_sql("count(*) FILTER (d > date - 30)", "sum(hours)")} AS tier
          FROM ({ALL_DATES_SQL}) JOIN ({SESSIONS_SQL}) ON d <= date GROUP BY date, user_id)
    GROUP BY ALL"""


def weekly_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week tier transitions, including new and idle users."""
    return population.count_weekly_transitions(
        load_table(spark, data_dir, "user_events")
    )


WEEKLY_TIER_TRANSITIONS_SQL = f"""
    WITH closing AS (
        SELECT user_id, date_trunc('week', d)::DATE AS w, arg_max(tier, s) AS tier FROM ({SESSIONS_SQL}) GROUP BY ALL),
    weeks AS (
        SELECT user_id, unnest(generate_series(min(w), {LAST_DATE_SQL}, INTERVAL 7 DAY))::DATE AS week_start
        FROM closing GROUP BY user_id),
    states AS (
        SELECT week_start, coalesce(tier, 'IDLE') AS to_state,
               lag(to_state, 1, 'NEW') OVER (PARTITION BY weeks.user_id ORDER BY week_start) AS from_state
        FROM weeks LEFT JOIN closing ON weeks.user_id IS NOT DISTINCT FROM closing.user_id AND week_start = w)
    SELECT week_start, from_state, to_state, count(*) AS users FROM states GROUP BY ALL"""


def tier_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the tier distribution of current users over twelve weeks from historical weekly transitions."""
    return population.project_tier_mix(weekly_tier_transitions(spark, data_dir))


TIER_MIX_PROJECTION_SQL = f"""
    WITH RECURSIVE
    moves AS MATERIALIZED ({WEEKLY_TIER_TRANSITIONS_SQL}),
    all_states AS (SELECT unnest(['AU', 'EU', 'PU', 'UPU', 'IDLE']) AS state),
    pooled AS (
        SELECT a.state AS origin, b.state AS target, coalesce(sum(users), 0) AS n
        FROM all_states a JOIN all_states b ON TRUE LEFT JOIN moves ON from_state = a.state AND to_state = b.state
        GROUP BY ALL),
    shares AS MATERIALIZED (
        SELECT *, sum(n) OVER (PARTITION BY origin) AS total, if(total > 0, n / total, (origin = target)::INT) AS share
        FROM pooled),
    mix AS (
        SELECT 0 AS weeks_ahead, state, coalesce(sum(users), 0)::DOUBLE AS users
        FROM all_states LEFT JOIN moves ON to_state = state AND week_start = (SELECT max(week_start) FROM moves)
        GROUP BY ALL
        UNION ALL
        SELECT weeks_ahead + 1, target, sum(users * share) FROM mix JOIN shares ON origin = state
        WHERE weeks_ahead < 12 GROUP BY ALL)
    SELECT * FROM mix"""


def tier_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's tier history under the 30-day rule as validity intervals, then read it back."""
    intervals = progression.build_tier_intervals(
        load_table(spark, data_dir, "user_events")
    )
    return save_table(intervals, new_scratch_path(spark, "tier-history"))


TIER_HISTORY_INTERVALS_SQL = f"""
    SELECT user_id, min(s) AS valid_from, lead(min(s)) OVER (PARTITION BY user_id ORDER BY min(s)) AS valid_to,
           trailing_tier AS cohort_status, count(*)::INT AS sessions
    FROM (SELECT *, n - row_number() OVER (PARTITION BY user_id, trailing_tier ORDER BY s) AS run
          FROM ({TRAILING_SESSIONS_SQL}))
    GROUP BY user_id, trailing_tier, run"""


def signup_tier_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that reach each tier, by sign-up month and channel."""
    events, accounts = (
        load_table(spark, data_dir, name) for name in ("user_events", "user_accounts")
    )
    return progression.compute_signup_funnel(events, accounts)


SIGNUP_TIER_FUNNEL_SQL = f"""
    SELECT date_trunc('month', {utc_timestamp_sql("signed_up_at")})::DATE AS signup_month, channel, count(*) AS accounts,
           count(tier) AS with_session, count(*) FILTER (tier <> 'AU') AS engaged_or_above,
           count(*) FILTER (tier IN ('PU', 'UPU')) AS power_or_above, count(*) FILTER (tier = 'UPU') AS ultra
    FROM user_accounts
    LEFT JOIN (SELECT user_id, arg_max(tier, s) AS tier FROM ({SESSIONS_SQL}) GROUP BY ALL) USING (user_id)
    GROUP BY ALL"""


def time_to_power_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier curve of days to the power tier, right-censoring users who have not reached it."""
    return progression.estimate_time_to_power_tier(
        load_table(spark, data_dir, "user_events")
    )


TIME_TO_POWER_SURVIVAL_SQL = f"""
    WITH durations AS (
        SELECT (coalesce(min(d) FILTER (n = 40), {LAST_DATE_SQL}) - min(d))::INT AS days, max(n) >= 40 AS made_it
        FROM ({SESSIONS_SQL}) GROUP BY user_id),
    steps AS (
        SELECT days, (SELECT count(*) FROM durations b WHERE b.days >= a.days) AS at_risk,
               count(*) FILTER (made_it) AS reached, count(*) FILTER (NOT made_it) AS censored
        FROM durations a GROUP BY days)
    SELECT *, product(1 - reached / at_risk) OVER (ORDER BY days) AS still_below FROM steps"""


def lapsed_power_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find power users who have been inactive for at least 30 days, for re-engagement."""
    return progression.find_lapsed_power_users(
        load_table(spark, data_dir, "user_events")
    )


LAPSED_POWER_USERS_SQL = f"""
    SELECT user_id, arg_max(tier, s) AS cohort_status, max(n) AS sessions, max(h) AS hours, max(e) AS last_event,
           ({LAST_DATE_SQL} - max(d))::INT AS idle_days, max(ahead)::INT AS best_30_days
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY d
                                   RANGE BETWEEN CURRENT ROW AND INTERVAL 29 DAY FOLLOWING) AS ahead
          FROM ({SESSIONS_SQL}))
    GROUP BY user_id HAVING max(n) >= 40 AND max(d) <= {LAST_DATE_SQL} - 30"""


def next_tier_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who would reach their next power tier within four weeks at their recent session rate."""
    return progression.find_promotion_candidates(
        load_table(spark, data_dir, "user_events")
    )


_LAST_ARRIVAL = (
    f"(SELECT max({utc_timestamp_sql('received_at')})::DATE FROM user_events)"
)
NEXT_TIER_CANDIDATES_SQL = f"""
    SELECT user_id, cohort_status, if(sessions < 40, 'PU', 'UPU') AS next_status, sessions, recent_sessions,
           if(sessions < 40, 40, 100) - sessions AS sessions_to_go,
           (28 * sessions_to_go + recent_sessions - 1) // recent_sessions AS days_to_go
    FROM (SELECT user_id, arg_max(tier, s) AS cohort_status, max(n) AS sessions,
                 count(*) FILTER (d > {_LAST_ARRIVAL} - 28)::INT AS recent_sessions
          FROM ({SESSIONS_SQL}) WHERE d <= {_LAST_ARRIVAL} GROUP BY user_id)
    WHERE sessions_to_go BETWEEN 1 AND recent_sessions"""


def weekly_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users per tier and week."""
    return progression.rank_weekly_top_users(load_table(spark, data_dir, "user_events"))


WEEKLY_TOP_USERS_SQL = f"""
    SELECT week_start, cohort_status, (row_number() OVER ranking)::INT AS position, user_id, hours, sessions
    FROM (SELECT user_id, date_trunc('week', d)::DATE AS week_start, arg_max(tier, s) AS cohort_status,
                 sum(hours)::INT AS hours, count(*)::INT AS sessions
          FROM ({SESSIONS_SQL}) GROUP BY ALL)
    WINDOW ranking AS (PARTITION BY week_start, cohort_status ORDER BY hours DESC, sessions DESC, user_id NULLS LAST)
    QUALIFY position <= 10"""


def tier_at_erasure_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's totals and tier as of each erasure request."""
    events, requests = (
        load_table(spark, data_dir, name)
        for name in ("user_events", "erasure_requests")
    )
    return join_user_state_as_of(events, requests, "requested_at").drop("requested_at")


_EVENTS_PER_REQUEST = f"""
    SELECT request_id AS user_id, t, d FROM erasure_requests r JOIN ({EVENTS_SQL}) v
      ON r.user_id = v.user_id AND t <= {utc_timestamp_sql("requested_at")}"""
TIER_AT_ERASURE_REQUEST_SQL = f"""
    SELECT request_id, r.user_id, coalesce(max(n), 0) AS sessions, coalesce(max(h), 0) AS hours,
           arg_max(tier, s) AS cohort_status, max(e) AS last_event
    FROM erasure_requests r LEFT JOIN ({sessions_sql(_EVENTS_PER_REQUEST)}) cut ON cut.user_id = request_id
    GROUP BY request_id, r.user_id"""
