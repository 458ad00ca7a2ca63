"""Date-based user activity metrics that do not require sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    max_by,
    row_number,
    shiftleft,
    sort_array,
    timestamp_millis,
    transform,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tierwise.columns import DATE, USER
from tierwise.functions.clock import period_start
from tierwise.operators.busy_users import estimate_workload
from tierwise.operators.dates import active_dates, last_event_date
from tierwise.operators.sessions import to_event_times
from tierwise.operators.spells import count_spells, pivot_users


def summarise_user_days(events: DataFrame) -> DataFrame:
    """Return the first and last event time, event count and distinct millisecond count per user and date.

    Spark counts distinct values with two shuffles, the first of them by value. Only skewed users need
    that extra distribution; for the others one shuffle by user is enough.
    """

    def summarise(df: DataFrame) -> DataFrame:
        return df.groupBy(USER, DATE).agg(
            timestamp_millis(F.min("ms")).alias("first_event"),
            timestamp_millis(F.max("ms")).alias("last_event"),
            count("*").alias("events"),
            count_distinct("ms").alias("instants"),
        )

    event_times = to_event_times(events)
    workload = estimate_workload(events)
    non_skewed_times = workload.by_user(event_times.where(f"NOT ({workload.busy})"))
    return summarise(non_skewed_times).unionByName(
        summarise(event_times.where(workload.busy))
    )


def count_rolling_active_users(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct users in the rolling windows ending on each date.

    `stickiness` is the shortest window's count divided by the longest's. Each active date opens an
    interval that ends after the window length or at the user's next active date, whichever is first.
    This avoids double counting users and exploding rows for each day of the window.
    """
    column_names = {days: f"users_{days}d" for days in sorted(window_days)}
    intervals = (
        active_dates(events)
        .withColumn(
            "next_date", lead(DATE).over(Window.partitionBy(USER).orderBy(DATE))
        )
        .withColumn("days", explode(lit(list(column_names))))
        .withColumns(
            {"since": col(DATE), "until": least("next_date", date_add(DATE, "days"))}
        )
    )
    counts = pivot_users(
        count_spells(intervals, ["days"], last_event_date(events)),
        "days",
        column_names,
        "bigint",
    )
    return counts.withColumn(
        "stickiness",
        try_divide(column_names[min(column_names)], column_names[max(column_names)]),
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for each cohort of users, grouped by their first active week."""
    active_weeks = (
        to_event_times(events)
        .select(USER, period_start(DATE, "week").alias("since"))
        .distinct()
    )
    intervals = active_weeks.withColumns(
        {
            "first_week": F.min("since").over(Window.partitionBy(USER)),
            "until": date_add("since", 7),
        }
    )
    return (
        count_spells(intervals, ["first_week"], last_event_date(events), step_days=7)
        .withColumn(
            "cohort_users",
            first("users").over(Window.partitionBy("first_week").orderBy(DATE)),
        )
        .select(
            "first_week",
            (datediff(DATE, "first_week") / 7).cast("int").alias("weeks_later"),
            "cohort_users",
            col("users").alias("retained_users"),
            (col("users") / col("cohort_users")).alias("retention"),
        )
    )


def compute_activity_streaks(events: DataFrame) -> DataFrame:
    """Return each user's streak count and their longest and current streaks of consecutive active dates."""
    # Gaps and islands: the date minus the row number is constant across consecutive dates.
    streak_key = date_sub(
        DATE, row_number().over(Window.partitionBy(USER).orderBy(DATE))
    )
    longest_then_earliest = shiftleft(col("days").cast("bigint"), 32) - unix_date(
        "first"
    )
    is_current = col("last") == last_event_date(events)
    return (
        active_dates(events)
        .withColumn("run", streak_key)
        .groupBy(USER, "run")
        .agg(
            count("*").cast("int").alias("days"),
            F.min(DATE).alias("first"),
            F.max(DATE).alias("last"),
        )
        .withColumn("current_days", when(is_current, col("days")).otherwise(0))
        .groupBy(USER)
        .agg(
            count("*").cast("int").alias("streaks"),
            F.max("days").alias("longest_days"),
            max_by("first", longest_then_earliest).alias("longest_start"),
            F.max("current_days").alias("current_days"),
        )
    )


def detect_usage_anomalies(
    events: DataFrame, weeks: int = 8, tolerance: float = 5
) -> DataFrame:
    """Flag anomalies in daily active users against the same weekday in the previous `weeks` weeks.

    `usual` is the baseline median and `spread` the median absolute deviation (MAD), so one outage does not
    mask the next. `anomaly` is 'high' or 'low' when the deviation exceeds `tolerance * max(spread, 1)`.
    """
    # The window input is small: one row per date.
    baseline_window = (
        Window.partitionBy(weekday(DATE)).orderBy(DATE).rowsBetween(-weeks, -1)
    )
    deviation = col("users") - col("usual")
    threshold = tolerance * greatest("spread", lit(1))
    anomaly = (
        when(deviation > threshold, "high")
        .when(-deviation > threshold, "low")
        .when(deviation.isNotNull(), "none")
    )
    intervals = active_dates(events).select(
        lit("active").alias("state"),
        col(DATE).alias("since"),
        date_add(DATE, 1).alias("until"),
    )
    return (
        count_spells(intervals, ["state"], last_event_date(events))
        .withColumn("earlier", collect_list("users").over(baseline_window))
        .withColumn("earlier", when(F.size("earlier") == weeks, col("earlier")))
        .withColumn("usual", _median(col("earlier"), weeks))
        .withColumn(
            "spread",
            _median(transform("earlier", lambda n: F.abs(n - col("usual"))), weeks),
        )
        .select(DATE, "users", "usual", "spread", anomaly.alias("anomaly"))
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2
