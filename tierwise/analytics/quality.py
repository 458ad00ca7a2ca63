"""Data quality checks for the event feed and stored session tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from tierwise.columns import (
    DATE,
    END,
    EVENT_TIME,
    HOURS,
    RECEIVED_AT,
    START,
    TIER,
    USER,
)
from tierwise.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    time_bucket,
    utc_date,
    whole_hours,
)
from tierwise.functions.reshape import explode_columns
from tierwise.functions.tiers import tier_rank
from tierwise.operators.running import TIME_BLOCK_MS, running_maxima
from tierwise.operators.sessions import (
    collect_sorted_per_user,
    to_event_times,
    session_duration_ms,
)
from tierwise.operators.totals import label_sessions
from tierwise.rules import DEFAULT_TIER_RULE, TIERS, TierRule


def compute_feed_quality(event_log: DataFrame, late_hours: int = 24) -> DataFrame:
    """Count incomplete, duplicate, late and future-timestamped deliveries per arrival date.

    The earliest delivery of an event is the original. Duplicates are counted as deliveries
    minus originals, which avoids ranking the copies of each event.
    """
    received_date = utc_date(RECEIVED_AT).alias("received_date")
    delay_micros = unix_micros(RECEIVED_AT) - unix_micros(EVENT_TIME)
    delivery_stats = event_log.groupBy(received_date).agg(
        count("*").alias("deliveries"),
        count_if(coalesce(col(USER).cast("string"), lit("")) == "").alias(
            "missing_user"
        ),
        count_if(col(EVENT_TIME).isNull()).alias("missing_time"),
        count(EVENT_TIME).alias("timed"),
        count_if(delay_micros > late_hours * HOUR_MS * 1000).alias("late"),
        count_if(delay_micros < 0).alias("ahead"),
        utc_date(F.min(EVENT_TIME)).alias("oldest_event_date"),
    )
    original_counts = (
        event_log.where(col(EVENT_TIME).isNotNull())
        .groupBy(EVENT_TIME, USER)
        .agg(F.min(RECEIVED_AT).alias(RECEIVED_AT))
        .groupBy(received_date)
        .agg(count("*").alias("originals"))
    )
    duplicate_count = (col("timed") - coalesce("originals", lit(0))).alias("repeats")
    return delivery_stats.join(original_counts, "received_date", "left").select(
        "received_date",
        "deliveries",
        "missing_user",
        "missing_time",
        duplicate_count,
        "late",
        "ahead",
        "oldest_event_date",
    )


def flag_automated_activity(
    events: DataFrame, events_per_minute: int = 30, hours_per_day: int = 20
) -> DataFrame:
    """Flag user-days with at least `events_per_minute` events in any 60 seconds or `hours_per_day` active hours.

    Each day is processed in 15-minute blocks. Each block also includes the following minute,
    so every 60-second sliding window is fully contained in at least one block.
    """
    ms = col("ms")
    times = col("times")
    block_end = (col("block") + 1) * TIME_BLOCK_MS

    def update_peak(peak: Column, index: Column) -> Column:
        """Increment `peak` if the event at `index` and the preceding `peak` events span less than a minute."""
        return when(times[index] - times[index - peak] < MINUTE_MS, peak + 1).otherwise(
            peak
        )

    block_ids = sequence(
        time_bucket(ms - MINUTE_MS, TIME_BLOCK_MS), time_bucket(ms, TIME_BLOCK_MS)
    )
    block_events = to_event_times(events).withColumn("block", explode(block_ids))
    block_stats = collect_sorted_per_user(
        block_events, [DATE, "block"], "collect_set(ms)", "times"
    ).select(
        USER,
        DATE,
        size(F.filter(times, lambda time: time < block_end)).alias("instants"),
        aggregate(sequence(lit(0), size(times) - 1), lit(0), update_peak).alias("peak"),
        pmod(time_bucket(times[0], HOUR_MS), lit(24)).cast("int").alias("hour"),
    )
    return (
        block_stats.groupBy(USER, DATE)
        .agg(
            F.sum("instants").alias("instants"),
            F.max("peak").alias("peak_per_minute"),
            bit_count(bit_or(expr("shiftleft(1, hour)"))).alias("active_hours"),
        )
        .withColumn("too_fast", col("peak_per_minute") >= events_per_minute)
        .withColumn("all_day", col("active_hours") >= hours_per_day)
        .where(col("too_fast") | col("all_day"))
    )


def audit_sessions(
    stored_sessions: DataFrame, span_hours: int = DEFAULT_TIER_RULE.span_hours
) -> DataFrame:
    """Validate stored sessions and count the failing rows per user, session start and `problem`.

    In addition to the row-level checks, there are three cross-row checks: 'repeated' (duplicate user
    and start), 'too_close' (less than `span_hours` after an earlier start on the same date) and
    'tier_fell' (an earlier start has a higher tier). A check reports nothing if a value it needs is null.
    """
    span_ms = span_hours * HOUR_MS
    duration_ms = session_duration_ms()
    row_checks = {
        "missing_value": isnull(START) | isnull(END) | isnull(HOURS) | isnull(TIER),
        "unknown_label": ~col(TIER).isin(*TIERS),
        "backwards": duration_ms < 0,
        "too_long": duration_ms >= span_ms,
        "crosses_midnight": utc_date(END) > utc_date(START),
        "wrong_hours": (duration_ms >= 0) & (col(HOURS) != whole_hours(duration_ms)),
    }
    stats_by_start = stored_sessions.groupBy(USER, unix_millis(START).alias("ms")).agg(
        count("*").alias("rows"),
        F.max(when(col(START).isNotNull(), tier_rank(col(TIER)))).alias("rank"),
        array(
            *(count_if(col(TIER).isin(*TIERS[:n])) for n in range(1, len(TIERS)))
        ).alias("rows_up_to_rank"),
        *(
            count_if(condition).alias(check_name)
            for check_name, condition in row_checks.items()
        ),
    )
    start_ms = col("ms")
    prev_start_ms = col("ms_before")
    row_count = col("rows")
    cross_row_checks = {
        "repeated": when(start_ms.isNotNull() & (row_count > 1), row_count),
        "too_close": when(
            (start_ms - prev_start_ms < span_ms)
            & (time_bucket(start_ms, DAY_MS) == time_bucket(prev_start_ms, DAY_MS)),
            row_count,
        ),
        "tier_fell": get("rows_up_to_rank", col("rank_before").cast("int") - 2),
    }
    check_results = explode_columns([*row_checks, *cross_row_checks]).alias(
        "problem", "row_count"
    )
    return (
        running_maxima(stats_by_start, [USER], "ms", ["ms", "rank"], TIME_BLOCK_MS)
        .withColumns(cross_row_checks)
        .select(USER, timestamp_millis(start_ms).alias(START), check_results)
        .where(col("row_count") > 0)
    )


def repair_sessions(
    stored_sessions: DataFrame, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Rebuild a valid session table from stored sessions when the source events are no longer available.

    Stored starts and ends are real event timestamps, so they are re-sessionized, and hours and tiers
    are recomputed. An end is used only if it is within the session span and on the same date as its
    start. A table that is already valid is returned unchanged.
    """
    is_valid_end = session_duration_ms().between(0, rule.span_hours * HOUR_MS - 1) & (
        utc_date(END) == utc_date(START)
    )
    event_times = array(col(START), when(is_valid_end, col(END)))
    events = stored_sessions.select(USER, explode(event_times).alias(EVENT_TIME))
    return label_sessions(events, rule).select(USER, START, END, HOURS, TIER)
