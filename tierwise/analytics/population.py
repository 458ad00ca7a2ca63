"""Tier distribution of the whole user base over time, including inactive users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    date_add,
    datediff,
    element_at,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    posexplode_outer,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from tierwise.columns import DATE, TIER, USER
from tierwise.functions.clock import period_start
from tierwise.functions.tiers import assign_tier
from tierwise.operators.dates import last_event_date
from tierwise.operators.reports import closing_tiers
from tierwise.operators.sessions import sessionize
from tierwise.operators.spells import count_spells, pivot_users
from tierwise.operators.totals import (
    label_sessions,
    cumulative_window,
    daily_user_totals,
)
from tierwise.rules import DEFAULT_TIER_RULE, TIER_COLUMNS, TIERS, TierRule

# States for a week without sessions: NEW before the user's first session, IDLE after it.
NEW = "NEW"
IDLE = "IDLE"


def compute_tier_population(
    events: DataFrame, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Count all users seen to date by their end-of-day tier, for every date in the log's range.

    With a lookback, sessions count on their own date and the `lookback_days - 1` days after it, so a
    user can drop a tier on a date without events.
    """
    daily_deltas = daily_user_totals(sessionize(events, rule.span_hours))
    if rule.lookback_days is not None:
        expiry_delta = (date_add(DATE, rule.lookback_days), -col("sessions"), lit(0))
        stacked_deltas = stack(lit(2), DATE, "sessions", "hours", *expiry_delta).alias(
            DATE, "sessions", "hours"
        )
        daily_deltas = (
            daily_deltas.select(USER, stacked_deltas)
            .groupBy(USER, DATE)
            .agg(F.sum("sessions").alias("sessions"), F.sum("hours").alias("hours"))
        )
    user_window = Window.partitionBy(USER).orderBy(DATE)
    sessions, hours = (
        F.sum(name).over(cumulative_window(user_window))
        for name in ("sessions", "hours")
    )
    intervals = daily_deltas.select(
        assign_tier(sessions, hours, rule).alias(TIER),
        col(DATE).alias("since"),
        lead(DATE).over(user_window).alias("until"),
    )
    return pivot_users(
        count_spells(intervals, [TIER], last_event_date(events)),
        TIER,
        TIER_COLUMNS,
        "int",
    )


def count_weekly_transitions(
    events: DataFrame, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Count users per week by previous and current state: a closing tier, 'NEW' or 'IDLE'.

    Each active week emits intervals for its own transition and for the inactivity that follows, so
    the cost does not grow with the length of an inactive period.
    """
    weekly_tiers = closing_tiers(
        label_sessions(events, rule), period_start(DATE, "week").alias("week")
    )
    user_window = Window.partitionBy(USER).orderBy("week")
    gap_days = datediff("week", lag("week").over(user_window))
    previous_state = (
        when(gap_days == 7, lag(TIER).over(user_window))
        .when(gap_days > 7, IDLE)
        .otherwise(NEW)
    )

    def build_transition(
        from_state: Column, to_state: Column, week_offset: int, repeats: bool = False
    ) -> Column:
        since = date_add("week", 7 * week_offset)
        until = col("next_week") if repeats else least("next_week", date_add(since, 7))
        return struct(
            from_state.alias("from_state"),
            to_state.alias("to_state"),
            since.alias("since"),
            until.alias("until"),
        )

    transitions = array(
        build_transition(col("came_from"), col(TIER), 0),
        build_transition(col(TIER), lit(IDLE), 1),
        build_transition(lit(IDLE), lit(IDLE), 2, repeats=True),
    )
    intervals = (
        weekly_tiers.withColumns(
            {"came_from": previous_state, "next_week": lead("week").over(user_window)}
        )
        .select(inline(transitions))
        .where(col("until").isNull() | (col("since") < col("until")))
    )
    counts = count_spells(
        intervals, ["from_state", "to_state"], last_event_date(events), step_days=7
    )
    return counts.where(col("users") > 0).select(
        col(DATE).alias("week_start"), "from_state", "to_state", "users"
    )


def project_tier_mix(transitions: DataFrame, weeks_ahead: int = 12) -> DataFrame:
    """Forecast expected users per state in the coming weeks with a Markov chain, assuming no new users.

    The output of `count_weekly_transitions` is aggregated into one transition matrix and applied to the
    last week's counts. A state with no observed outgoing transitions is treated as absorbing.
    """
    states = (*TIERS, IDLE)

    def build_state_counts_sql(condition: str) -> str:
        sums = (
            f"double(zeroifnull(sum(users) FILTER (WHERE {condition} AND to_state = '{to_state}')))"
            for to_state in states
        )
        return f"array({', '.join(sums)})"

    def to_probabilities(counts: Column, from_index: Column) -> Column:
        total = aggregate(counts, lit(0.0), lambda acc, users: acc + users)
        return transform(
            counts,
            lambda users, to_index: coalesce(
                try_divide(users, total), (to_index == from_index).cast("int")
            ),
        )

    def append_next_week(mixes: Column, _: Column) -> Column:
        mix = element_at(mixes, -1)
        matrix = col("matrix")
        next_mix = transform(
            mix,
            lambda _, to_index: sum(
                mix[i] * matrix[i][to_index] for i in range(len(states))
            ),
        )
        return array_append(mixes, next_mix)

    # An unpartitioned window is safe here: the input has at most 30 rows per week.
    is_last_week = col("week_start") == F.max("week_start").over(Window.partitionBy())
    return (
        transitions.withColumn("is_last_week", is_last_week)
        .agg(
            expr(build_state_counts_sql("is_last_week")).alias("mix"),
            array(
                *(
                    expr(build_state_counts_sql(f"from_state = '{from_state}'"))
                    for from_state in states
                )
            ).alias("moves"),
        )
        .withColumn("matrix", transform("moves", to_probabilities))
        .withColumn(
            "mixes",
            aggregate(
                array_repeat(lit(0), weeks_ahead), array("mix"), append_next_week
            ),
        )
        .select(posexplode_outer("mixes").alias("weeks_ahead", "mix"))
        .select(
            "weeks_ahead",
            explode(map_from_arrays(lit(list(states)), "mix")).alias("state", "users"),
        )
    )
