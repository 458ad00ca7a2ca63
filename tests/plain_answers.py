"""Pure-Python reference implementations of the named queries, operating on lists of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict, namedtuple
from itertools import groupby, pairwise

from tests.brute_force import HOUR, truncate_to_millis, sessions

MS = dt.timedelta(milliseconds=1)
DAY = dt.timedelta(days=1)
TIERS = ("AU", "EU", "PU", "UPU")

Session = namedtuple(
    "Session", "user start end hours number total_hours tier trailing_tier"
)


def tier(count, hours, engaged=5, power=40, ultra=100):
    return (
        "UPU"
        if count >= ultra
        else "PU" if count >= power else "EU" if hours >= engaged else "AU"
    )


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def build_session_histories(events, span_hours=5, lookback_days=30, thresholds=()):
    """Return each user's sessions in chronological order."""
    histories = defaultdict(list)
    for user, start, end, hours in sessions(events, span_hours):
        history = histories[user]
        session_number = len(history) + 1
        total_hours = hours + sum(session.hours for session in history)
        trailing_count = 1 + sum(
            lookback_days is None or (start - session.start) / DAY < lookback_days
            for session in history
        )
        tiers = tier(session_number, total_hours, *thresholds), tier(
            trailing_count, total_hours, *thresholds
        )
        history.append(
            Session(user, start, end, hours, session_number, total_hours, *tiers)
        )
    return histories


def build_all_sessions(tables):
    return [
        session
        for history in build_session_histories(tables["user_events"]).values()
        for session in history
    ]


def timed(tables):
    return [
        (user, truncate_to_millis(time))
        for user, time, _ in tables["user_events"]
        if time
    ]


def month(time):
    return time and time.date().replace(day=1)


def get_week_start(time):
    return time.date() - time.weekday() * DAY


def archive_carry_over(tables):
    for user, history in build_session_histories(tables["user_events"]).items():
        archived_rows = [
            row for row in tables["archived_sessions"] if row[0] == user and row[1]
        ]
        archived_by_start = group_rows(
            (row for row in archived_rows if row[1].date() < history[0].start.date()),
            lambda row: truncate_to_millis(row[1]),
        )
        archived_hours = sum(
            max(0, *(row[3] or 0 for row in rows))
            for rows in archived_by_start.values()
        )
        for session in history:
            totals = (
                session.number + len(archived_by_start),
                session.total_hours + archived_hours,
            )
            yield user, session.start, *totals, tier(*totals)


def event_feed_quality(tables):
    deliveries = group_rows(
        (row for row in tables["user_events"] if row[1]), lambda row: row[:2]
    )
    duplicate_counts = Counter(
        row[2].date()
        for rows in deliveries.values()
        for row in sorted(rows, key=lambda r: r[2])[1:]
    )
    for date, rows in group_rows(
        tables["user_events"], lambda row: row[2].date()
    ).items():
        delays = [received_at - time for _, time, received_at in rows if time]
        late_count = sum(delay > DAY for delay in delays)
        future_count = sum(delay < 0 * DAY for delay in delays)
        min_event_date = min((time.date() for _, time, _ in rows if time), default=None)
        missing_counts = sum(not row[0] for row in rows), len(rows) - len(delays)
        yield date, len(rows), *missing_counts, duplicate_counts[
            date
        ], late_count, future_count, min_event_date


def event_session_tagging(tables):
    histories = build_session_histories(tables["user_events"])
    for user, time, received_at in tables["user_events"]:
        for session in histories[user] if time else []:
            if session.start <= truncate_to_millis(time) <= session.end:
                yield user, time, received_at, session.start, session.number, session.tier


def hour_of_week_usage(tables):
    durations_by_bucket = defaultdict(list)
    for session in build_all_sessions(tables):
        for hour in range(session.start.hour, session.end.hour + 1):
            hour_start = dt.datetime.combine(session.start, dt.time(hour))
            overlap = min(session.end, hour_start + HOUR) - max(
                session.start, hour_start
            )
            durations_by_bucket[session.tier, session.start.isoweekday(), hour].append(
                overlap // MS
            )
    return [
        (*key, len(durations), sum(durations))
        for key, durations in durations_by_bucket.items()
    ]


def lapsed_power_users(tables):
    as_of_date = max(time for _, time in timed(tables)).date()
    for user, (*prior_sessions, last_session) in build_session_histories(
        tables["user_events"]
    ).items():
        dates = [session.start.date() for session in (*prior_sessions, last_session)]
        peak_session_count = max(
            sum(window_start <= date < window_start + 30 * DAY for date in dates)
            for window_start in dates
        )
        if last_session.number >= 40 and as_of_date - dates[-1] >= 30 * DAY:
            yield user, last_session.tier, last_session.number, last_session.total_hours, last_session.end, (
                as_of_date - dates[-1]
            ).days, peak_session_count


def lifetime_versus_trailing_tiers(tables):
    groups = group_rows(
        build_all_sessions(tables),
        lambda session: (month(session.start), session.tier, session.trailing_tier),
    )
    return [
        (*key, len(group), len({session.user for session in group}))
        for key, group in groups.items()
    ]


def linked_person_tiers(tables):
    components = {}
    for user_id, linked_user_id, _ in tables["user_links"]:
        if None not in (user_id, linked_user_id):
            merged = components.get(user_id, {user_id}) | components.get(
                linked_user_id, {linked_user_id}
            )
            components |= dict.fromkeys(merged, merged)
    events = [
        (min(components.get(user, {user})), time, user) for user, time in timed(tables)
    ]
    for person_id, (*_, last_session) in build_session_histories(events).items():
        yield person_id, len(
            {row[2] for row in events if row[0] == person_id}
        ), last_session.number, last_session.total_hours, last_session.tier


def rolling_active_users(tables):
    user_days = {(user, time.date()) for user, time in timed(tables)}
    first_date, last_date = (
        aggregate(date for _, date in user_days) for aggregate in (min, max)
    )
    for as_of_date in (
        first_date + n * DAY for n in range((last_date - first_date).days + 1)
    ):
        counts = [
            len(
                {
                    user
                    for user, date in user_days
                    if as_of_date - n * DAY < date <= as_of_date
                }
            )
            for n in (1, 7, 30)
        ]
        yield as_of_date, *counts, counts[0] / counts[2] if counts[2] else None


def session_length_by_tier(tables):
    for key, group in group_rows(
        build_all_sessions(tables), lambda session: (month(session.start), session.tier)
    ).items():
        durations, hours = sorted(
            (session.end - session.start) // MS for session in group
        ), sum(session.hours for session in group)
        percentiles = (
            durations[-(-len(group) * percent // 100) - 1] for percent in (50, 90)
        )
        yield *key, len(group), durations.count(0), sum(durations), hours, sum(
            durations
        ) - hours * HOUR // MS, *percentiles


def session_rule_comparison(tables):
    boundary_rules = {
        "anchored": lambda session, time: time - session[0] >= 5 * HOUR
        or time.date() > session[0].date(),
        "gap_5h": lambda session, time: time - session[-1] >= 5 * HOUR,
        "gap_30m": lambda session, time: time - session[-1] >= HOUR / 2,
        "fixed_5h": lambda session, time: (time.date(), time.hour // 5)
        > (session[0].date(), session[0].hour // 5),
    }
    for rule, starts_new_session in boundary_rules.items():
        rule_sessions = []
        for rows in group_rows(timed(tables), lambda row: row[0]).values():
            for index, time in enumerate(sorted(time for _, time in rows)):
                if index == 0 or starts_new_session(rule_sessions[-1], time):
                    rule_sessions.append([])
                rule_sessions[-1].append(time)
        for month_start, group in group_rows(
            rule_sessions, lambda session: month(session[0])
        ).items():
            durations = [session[-1] - session[0] for session in group]
            yield rule, month_start, len(group), sum(
                duration // HOUR for duration in durations
            ), max(durations) // MS


def signup_tier_funnel(tables):
    tier_ranks = {
        user: TIERS.index(history[-1].tier) + 1
        for user, history in build_session_histories(tables["user_events"]).items()
    }
    for key, accounts in group_rows(
        tables["user_accounts"], lambda row: (month(row[1]), row[3])
    ).items():
        yield *key, *(
            sum(tier_ranks.get(row[0], 0) >= rank for row in accounts)
            for rank in range(5)
        )


def tier_history_intervals(tables):
    for user, history in build_session_histories(tables["user_events"]).items():
        tier_runs = [
            list(run)
            for _, run in groupby(history, lambda session: session.trailing_tier)
        ]
        for run, next_run in pairwise([*tier_runs, None]):
            yield user, run[0].start, next_run and next_run[0].start, run[
                0
            ].trailing_tier, len(run)


def tier_rule_sweep(tables):
    for name, span_hours, *thresholds, lookback_days in tables["tier_rules"]:
        if span_hours >= 1 and (lookback_days is None or lookback_days >= 1):
            histories = build_session_histories(
                tables["user_events"], min(span_hours, 24), lookback_days, thresholds
            ).values()
            tier_histories = [
                [session.trailing_tier for session in history] for history in histories
            ]
            for label in TIERS:
                yield name, label, sum(
                    user_tiers.count(label) for user_tiers in tier_histories
                ), sum(user_tiers[-1] == label for user_tiers in tier_histories)


def weekly_retention(tables):
    weeks_per_user = [
        {get_week_start(time) for _, time in rows}
        for rows in group_rows(timed(tables), lambda row: row[0]).values()
    ]
    for cohort_week, cohort in group_rows(weeks_per_user, min).items():
        for week_offset in range(
            (max(map(max, weeks_per_user)) - cohort_week).days // 7 + 1
        ):
            retained = sum(
                cohort_week + 7 * week_offset * DAY in active_weeks
                for active_weeks in cohort
            )
            yield cohort_week, week_offset, len(cohort), retained, retained / len(
                cohort
            )


def weekly_top_users(tables):
    user_weeks = group_rows(
        build_all_sessions(tables),
        lambda session: (session.user, get_week_start(session.start)),
    ).values()
    for key, group in group_rows(
        user_weeks,
        lambda user_week: (get_week_start(user_week[0].start), user_week[-1].tier),
    ).items():
        rows = [
            (
                user_week[0].user,
                sum(session.hours for session in user_week),
                len(user_week),
            )
            for user_week in group
        ]
        rows.sort(key=lambda row: (-row[1], -row[2], row[0] is None, row[0]))
        yield from ((*key, rank, *row) for rank, row in enumerate(rows[:10], start=1))


def user_day_activity(tables):
    for key, rows in group_rows(
        timed(tables), lambda row: (row[0], row[1].date())
    ).items():
        times = [time for _, time in rows]
        yield *key, min(times), max(times), len(times), len(set(times))


def next_tier_candidates(tables):
    as_of_date = max(row[2] for row in tables["user_events"]).date()
    for user, history in build_session_histories(
        [row for row in timed(tables) if row[1].date() <= as_of_date]
    ).items():
        next_threshold = 40 if len(history) < 40 else 100
        recent_count = sum(
            as_of_date - session.start.date() < 28 * DAY for session in history
        )
        if 0 < (sessions_needed := next_threshold - len(history)) <= recent_count:
            yield user, history[-1].tier, tier(next_threshold, 0), len(
                history
            ), recent_count, sessions_needed, math.ceil(
                28 * sessions_needed / recent_count
            )


def report_settling_curve(tables):
    event_log = [row for row in tables["user_events"] if row[1]]
    arrival_dates = sorted({row[2].date() for row in tables["user_events"]})

    def build_snapshot(as_of_date):
        known_sessions = (
            session
            for history in build_session_histories(
                [row for row in event_log if row[2].date() <= as_of_date]
            ).values()
            for session in history
        )
        sessions_by_user_day = group_rows(
            known_sessions, lambda session: (session.user, session.start.date())
        )
        return {
            user_day: (True, [session[1:3] for session in group], group[-1].tier)
            for user_day, group in sessions_by_user_day.items()
        }

    # Replay the event log and record when each user-day's presence, sessions or tier last changed.
    days_to_last_change, previous_snapshot = {}, {}
    for as_of_date in arrival_dates:
        snapshot = build_snapshot(as_of_date)
        for user_day, state in snapshot.items():
            for stage in range(3):
                if (
                    state[: stage + 1]
                    != previous_snapshot.get(user_day, ())[: stage + 1]
                ):
                    days_to_last_change[user_day, stage] = max(
                        (as_of_date - user_day[1]).days, 0
                    )
        previous_snapshot = snapshot
    for lag_days in range(max(days_to_last_change.values()) + 1):
        eligible_user_days = [
            user_day
            for user_day in previous_snapshot
            if user_day[1] + lag_days * DAY <= arrival_dates[-1]
        ]
        settled_counts = (
            sum(
                days_to_last_change[user_day, stage] <= lag_days
                for user_day in eligible_user_days
            )
            for stage in range(3)
        )
        yield lag_days, len(eligible_user_days), *(
            count / len(eligible_user_days) for count in settled_counts
        )
