"""Count users per tier and period.

Each user is counted once per period, under the tier of their latest-ending session in it (the
closing tier). Sessions are first deduplicated to that row, so only partial counts are shuffled by
period. This also means weekly counts are not the sum of daily counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, weekofyear

from tierwise.columns import DATE, END, TIER, USER
from tierwise.functions.clock import explode_periods
from tierwise.functions.tiers import validate_tier, is_valid_tier
from tierwise.rules import TIER_COLUMNS

# Consumers of the weekly report read the ISO week number from a column of this name.
WEEK_NUMBER = "month"

UNKNOWN_USERS = "unknown_user"

_COUNTS_SCHEMA = ", ".join(f"{name} int" for name in TIER_COLUMNS.values())
DAILY_SCHEMA = f"{DATE} date, {_COUNTS_SCHEMA}"
WEEKLY_SCHEMA = f"{WEEK_NUMBER} int, {_COUNTS_SCHEMA}"


def closing_tiers(sessions: DataFrame, *period_columns: Column | str) -> DataFrame:
    """Return the closing tier, `closed_at` and number of `sessions` for each user and period.

    If stored sessions have the same end time, the greatest tier label breaks the tie.
    """
    return (
        sessions.groupBy(USER, *period_columns)
        .agg(
            F.max(struct(END, TIER)).alias("closing"),
            count("*").cast("int").alias("sessions"),
        )
        .withColumns({TIER: col("closing")[TIER], "closed_at": col("closing")[END]})
        .drop("closing")
    )


def tier_distribution(
    sessions: DataFrame, *period_columns: str, strict: bool = True
) -> DataFrame:
    """Return one row per period that has a session, with a user count column per tier. Rows are unordered.

    An invalid closing tier fails the job if `strict`, and is counted in `unknown_user` otherwise.
    """
    tier_col = col(TIER)
    user_tiers = closing_tiers(sessions, *period_columns)
    conditions = {name: tier_col == tier for tier, name in TIER_COLUMNS.items()}
    if strict:
        user_tiers = user_tiers.withColumn(TIER, validate_tier(tier_col))
    else:
        conditions[UNKNOWN_USERS] = ~is_valid_tier(tier_col)
    counts = [
        count_if(condition).cast("int").alias(name)
        for name, condition in conditions.items()
    ]
    return user_tiers.groupBy(*period_columns).agg(*counts)


def daily_report(sessions: DataFrame, strict: bool = True) -> DataFrame:
    """Count users per tier for each date with a session, in ascending date order."""
    return tier_distribution(sessions, DATE, strict=strict).orderBy(DATE)


def weekly_report(sessions: DataFrame, strict: bool = True) -> DataFrame:
    """Count users per tier by ascending ISO week number. The same week number is merged across years."""
    sessions_with_week = sessions.withColumn(WEEK_NUMBER, weekofyear(DATE))
    return tier_distribution(sessions_with_week, WEEK_NUMBER, strict=strict).orderBy(
        WEEK_NUMBER
    )


def dated_report(
    sessions: DataFrame, grains: tuple[str, ...] = ("week", "month", "quarter", "year")
) -> DataFrame:
    """Count users per tier by `grain` and `period_start`, keeping different years separate."""
    daily_tiers = closing_tiers(sessions, DATE).withColumnRenamed("closed_at", END)
    periods = daily_tiers.select(USER, END, TIER, explode_periods(DATE, grains))
    return tier_distribution(periods, "grain", "period_start")
