"""Group events into sessions that are anchored at their first event and end by midnight.

On each date a user's first event starts a session, as does any event at least one span (five hours
by default) after the current session's *start*. This is not an inactivity gap, so `session_window`
does not apply, and each boundary depends on the previous one.

Events are shuffled once, by user, and each user-day is scanned in time order. Running totals and
other downstream per-user steps need no further shuffle.

A skewed user, such as a shared login, would cause a straggler task. Skewed users are therefore
sessionized first, in parallel, and their sessions are shuffled instead of their events. This relies
on *bursts*: runs of events that cannot contain a session boundary, so only their first and last
timestamps matter. A single event is a burst, and so is a whole session.

To find bursts, time is divided into buckets of one sixtieth of the span, and buckets a whole number
of spans apart form a *lane*. A session starts and expires in the same lane, so each lane of a
user-day can be split independently at its candidate session starts. At the default span a lane holds
at most 1.5 million distinct milliseconds, and a user-day at most 900 bursts.

For example, 01:00-01:05 and 06:00-06:05 are buckets of one lane. With events at 01:02, 06:00, 06:01,
06:03 and 06:04, a session could start at 01:02 or 06:00, the first in their buckets, or at 06:03,
after one from 01:02 has expired. The bursts are therefore 01:02, 06:00-06:01 and 06:03-06:04.

Rows with a null timestamp are ignored, timestamps are truncated to milliseconds, and a null user ID
is treated as a regular user.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, unix_millis

from tierwise.columns import DATE, END, EVENT_TIME, HOURS, START, USER
from tierwise.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, time_bucket, utc_date
from tierwise.functions.runs import (
    array_sum,
    find_candidate_session_starts,
    adjacent_gaps,
    find_session_starts,
    split_at_positions,
)
from tierwise.operators.busy_users import (
    NOBODY,
    Workload,
    find_skewed_users,
    estimate_workload,
)
from tierwise.rules import DEFAULT_TIER_RULE, checked_span

NUM_TIME_BUCKETS = 60

# Upper bound on a calendar day in any time zone. All longer spans give one session per day.
MAX_DAY_HOURS = 48

SESSION_COLUMNS = (USER, DATE, START, END, HOURS)


def sessionize(
    events: DataFrame,
    span_hours: int = DEFAULT_TIER_RULE.span_hours,
    day: Column | None = None,
    busy: str | None = None,
) -> DataFrame:
    """Return one row per session with its user, date, start, end and completed hours.

    `day` is the date expression for each event and defaults to its UTC date.

    `busy` is a SQL predicate matching skewed users. By default they are detected from `events`, which
    is then read once more for the skewed users, if any, and once for the rest. If `events` is
    expensive to compute, run `find_skewed_users` upstream, or pass `EVERYBODY` for a single read.
    """

    def sessionize_skewed(event_times: DataFrame) -> DataFrame:
        return _merge_bursts_into_sessions(
            _collect_daily_bursts(_aggregate_bursts(event_times, [span_hours])),
            span_hours,
        )

    event_times = to_event_times(events, day)
    workload = Workload(busy) if busy else estimate_workload(event_times)
    bursts = _preaggregate_skewed_users(event_times, sessionize_skewed, workload.busy)
    return _select_session_columns(
        _merge_bursts_into_sessions(
            _collect_daily_bursts(workload.by_user(bursts)), span_hours
        )
    )


def sessionize_stream(
    events: DataFrame, watermark_ms: int, span_hours: int = DEFAULT_TIER_RULE.span_hours
) -> DataFrame:
    """Sessionize a stream's buffered events, emitting a date's sessions once the watermark passes that date."""
    return sessionize(
        events.where(unix_millis(EVENT_TIME) < watermark_ms // DAY_MS * DAY_MS),
        span_hours,
    )


def sessionize_each_span(events: DataFrame, spans_hours: Sequence[int]) -> DataFrame:
    """Return the sessions for each span, identified by `span_hours`, using one shuffle by user-day."""
    spans = sorted(set(map(checked_span, spans_hours)))
    daily_bursts = _collect_daily_bursts(
        _preaggregate_skewed_users(
            to_event_times(events),
            lambda event_times: _aggregate_bursts(event_times, spans),
        )
    )
    return _select_session_columns(
        _merge_bursts_into_sessions(
            daily_bursts.withColumn("span_hours", explode(lit(spans))), "span_hours"
        ),
        "span_hours",
    )


def sessionize_with_counts(
    events: DataFrame, span_hours: int = DEFAULT_TIER_RULE.span_hours
) -> DataFrame:
    """Return sessions with an `events` column that counts their rows, including duplicates."""

    def merge_bursts(bursts: DataFrame) -> DataFrame:
        return _merge_bursts_into_sessions(
            _collect_daily_bursts(bursts, "events"), span_hours
        ).selectExpr("*", f"{array_sum('bursts.events')} AS events")

    def sessionize_skewed(event_times: DataFrame) -> DataFrame:
        event_counts = event_times.groupBy("ms", USER, DATE).agg(
            count("*").alias("events")
        )
        bursts = _aggregate_bursts(
            event_counts,
            [span_hours],
            collect="collect_list(struct(ms, events))",
            time_at="items[{}].ms",
        )
        return merge_bursts(
            bursts.selectExpr("*", f"{array_sum('items.events')} AS events")
        )

    bursts = _preaggregate_skewed_users(
        to_event_times(events), sessionize_skewed, of_lone_event=["1L AS events"]
    )
    return _select_session_columns(merge_bursts(bursts.repartition(USER)), "events")


def sessionize_with_pauses(
    events: DataFrame,
    pause_minutes: float = 30,
    span_hours: int = DEFAULT_TIER_RULE.span_hours,
) -> DataFrame:
    """Return sessions with their duration split into idle and active time.

    A gap between consecutive distinct timestamps is a pause if it lasts at least `pause_minutes`. Adds
    `pauses` (their count), `idle_ms` (their total duration), `busy_ms` (the rest) and `longest_gap_ms`.
    Gaps within a burst are computed per lane, and gaps between bursts when the bursts are merged.
    """
    pauses_sql = (
        f"filter(gaps, gap -> gap >= {max(math.ceil(pause_minutes * MINUTE_MS), 1)})"
    )
    measures = ("pauses", "idle_ms", "longest_gap_ms")

    def merge_bursts(bursts: DataFrame) -> DataFrame:
        sessions = _merge_bursts_into_sessions(
            _collect_daily_bursts(bursts, *measures), span_hours
        )
        return sessions.selectExpr(
            "*", f"{adjacent_gaps('bursts', 'later.first - earlier.last')} AS gaps"
        ).selectExpr(
            "*",
            f"size({pauses_sql}) + {array_sum('bursts.pauses')} AS pauses",
            f"{array_sum(pauses_sql)} + {array_sum('bursts.idle_ms')} AS idle_ms",
            "greatest(array_max(gaps), array_max(bursts.longest_gap_ms), 0) AS longest_gap_ms",
        )

    def sessionize_skewed(event_times: DataFrame) -> DataFrame:
        bursts = _aggregate_bursts(event_times, [span_hours]).selectExpr(
            "*", f"{adjacent_gaps('items')} AS gaps"
        )
        burst_measures = [
            f"size({pauses_sql}) AS pauses",
            f"{array_sum(pauses_sql)} AS idle_ms",
            "array_max(gaps) AS longest_gap_ms",
        ]
        return merge_bursts(bursts.selectExpr("*", *burst_measures))

    bursts = _preaggregate_skewed_users(
        to_event_times(events),
        sessionize_skewed,
        of_lone_event=[f"0L AS {name}" for name in measures],
    )
    output_exprs = (
        "int(pauses) AS pauses",
        "idle_ms",
        "last - first - idle_ms AS busy_ms",
        "longest_gap_ms",
    )
    return _select_session_columns(
        merge_bursts(bursts.repartition(USER)), *output_exprs
    )


def to_event_times(events: DataFrame, day: Column | None = None) -> DataFrame:
    """Select the user, date and epoch milliseconds (`ms`) of events with a non-null timestamp."""
    day = utc_date(EVENT_TIME) if day is None else day
    valid_events = events.where(f"{EVENT_TIME} IS NOT NULL")
    return valid_events.select(
        USER, day.alias(DATE), expr(f"unix_millis({EVENT_TIME}) AS ms")
    )


def interval_bounds(events: DataFrame, width_ms: int) -> DataFrame:
    """Return each user's `first` and `last` event time (epoch ms) per `width_ms` interval, partitioned by user."""

    def aggregate_bounds(df: DataFrame) -> DataFrame:
        groups = df.groupBy(USER, time_bucket(col("first"), width_ms).alias("interval"))
        return groups.agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        ).drop("interval")

    event_times = to_event_times(events).selectExpr(USER, "ms AS first", "ms AS last")
    workload = estimate_workload(event_times)
    return aggregate_bounds(
        workload.by_user(
            event_times.where(f"NOT ({workload.busy})").union(
                aggregate_bounds(event_times.where(workload.busy))
            )
        )
    )


def session_bounds(first_ms: str, last_ms: str) -> list[str]:
    """Return SQL expressions for a session's start, end and hours, given its first and last event times."""
    return [
        f"timestamp_millis({first_ms}) AS {START}",
        f"timestamp_millis({last_ms}) AS {END}",
        f"CAST(({last_ms} - {first_ms}) div {HOUR_MS} AS INT) AS {HOURS}",
    ]


def session_duration_ms() -> Column:
    """Return the session duration in milliseconds."""
    return unix_millis(END) - unix_millis(START)


def collect_sorted_per_user(
    df: DataFrame, period_columns: list[str], collect: str, output_col: str
) -> DataFrame:
    """Group by user and `period_columns`, returning the SQL aggregate `collect` as a sorted array.

    The caller must ensure group sizes are bounded. Spark sorts its input to build such arrays, so the
    grouping keys start with a numeric sort key that resolves nearly every comparison. Its high 32 bits
    come from `period_columns`, which preserves memory locality for time-ordered input.
    """
    period_hash = f"shiftleft(bigint(hash({', '.join(period_columns) or 0})), 32)"
    groups = df.groupBy(
        expr(f"{period_hash} + hash({USER}) AS sort_key"), USER, *period_columns
    )
    return groups.agg(expr(f"sort_array({collect}) AS {output_col}")).drop("sort_key")


def _preaggregate_skewed_users(
    event_times: DataFrame,
    preaggregate: Callable[[DataFrame], DataFrame],
    busy: str | None = None,
    of_lone_event: Sequence[str] = (),
) -> DataFrame:
    """Return the bursts from `preaggregate` for skewed users, and one burst per event for all other users.

    `of_lone_event` gives the single-event SQL expressions for any extra columns `preaggregate` adds.
    """
    busy = busy or find_skewed_users(event_times)
    single_event_bursts = event_times.where(f"NOT ({busy})").selectExpr(
        USER, DATE, "ms AS first", "ms AS last", *of_lone_event
    )
    return (
        single_event_bursts
        if busy == NOBODY
        else single_event_bursts.union(
            preaggregate(event_times.where(busy)).select(*single_event_bursts.columns)
        )
    )


def _aggregate_bursts(
    event_times: DataFrame,
    spans_hours: Sequence[int],
    collect: str = "collect_set(ms)",
    time_at: str = "items[{}]",
) -> DataFrame:
    """Group events into bursts of `items` that none of the spans can split, with `first` and `last` epoch ms.

    `collect` aggregates a lane into one item per distinct millisecond, and `time_at` is a SQL template
    for the timestamp at a given index. By default the items are the timestamps themselves.
    """
    spans_ms = sorted(
        {min(checked_span(hours), MAX_DAY_HOURS) * HOUR_MS for hours in spans_hours}
    )
    bucket_ms = math.gcd(*spans_ms) // NUM_TIME_BUCKETS
    starts_per_span = [
        find_candidate_session_starts("items", time_at, span_ms, bucket_ms)
        for span_ms in spans_ms
    ]
    start_positions = (
        starts_per_span[0]
        if len(starts_per_span) == 1
        else f"sort_array(array_distinct(concat({', '.join(starts_per_span)})))"
    )
    events_with_lane = event_times.selectExpr(
        "*", f"pmod(ms, {bucket_ms * NUM_TIME_BUCKETS}) div {bucket_ms} AS lane"
    )
    return (
        collect_sorted_per_user(events_with_lane, [DATE, "lane"], collect, "items")
        .selectExpr("*", f"{start_positions} AS openings")
        .selectExpr(
            USER, DATE, f"explode({split_at_positions('items', 'openings')}) AS items"
        )
        .selectExpr(
            "*",
            f"{time_at.format(0)} AS first",
            f"{time_at.format('size(items) - 1')} AS last",
        )
    )


def _collect_daily_bursts(bursts: DataFrame, *measures: str) -> DataFrame:
    """Collect each user-day's `bursts` into a time-ordered array of their bounds and `measures`."""
    return collect_sorted_per_user(
        bursts,
        [DATE],
        f"collect_list(struct({', '.join(['first', 'last', *measures])}))",
        "bursts",
    )


def _merge_bursts_into_sessions(
    daily_bursts: DataFrame, span_hours: int | str
) -> DataFrame:
    """Return one row per session, with its `bursts` and its `first` and `last` epoch ms.

    `span_hours` is a number of hours, or the name of a column that holds it.
    """
    hours = span_hours if isinstance(span_hours, str) else checked_span(span_hours)
    start_positions = find_session_starts(
        "bursts", "bursts[{}].first", f"{hours} * {HOUR_MS}L"
    )
    return (
        daily_bursts.selectExpr("*", f"{start_positions} AS openings")
        .selectExpr(
            "* EXCEPT (bursts, openings)",
            f"explode({split_at_positions('bursts', 'openings')}) AS bursts",
        )
        .selectExpr(
            "*", "bursts[0].first AS first", "element_at(bursts, -1).last AS last"
        )
    )


def _select_session_columns(sessions: DataFrame, *extra_exprs: str) -> DataFrame:
    return sessions.selectExpr(
        USER, DATE, *session_bounds("first", "last"), *extra_exprs
    )
