"""Pure-Python reference implementation of the sessionization and tier rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from tests.support import sort_rows

HOUR = dt.timedelta(hours=1)


def truncate_to_millis(time: dt.datetime) -> dt.datetime:
    return time.replace(microsecond=time.microsecond // 1000 * 1000)


def sessionize_events(
    events: list[tuple], span_hours: int = 5, midnight: bool = True
) -> list[tuple]:
    """Return (user, times) for each session, in chronological order per user."""
    times_by_user = defaultdict(list)
    for user, time, *_ in events:
        if time is not None:
            times_by_user[user].append(truncate_to_millis(time))
    user_sessions = []
    for user, times in times_by_user.items():
        session = None
        for time in sorted(times):
            if (
                not session
                or time - session[0] >= span_hours * HOUR
                or (midnight and time.date() > session[0].date())
            ):
                session = []
                user_sessions.append((user, session))
            session.append(time)
    return user_sessions


def sessions(
    events: list[tuple], span_hours: int = 5, midnight: bool = True
) -> list[tuple]:
    """Return (user, start, end, hours) for each session."""
    user_sessions = sessionize_events(events, span_hours, midnight)
    return sort_rows(
        (user, times[0], times[-1], (times[-1] - times[0]) // HOUR)
        for user, times in user_sessions
    )


def build_labelled_sessions(events: list[tuple]) -> list[tuple]:
    """Return (user, start, end, hours, tier) for each session."""
    counts, totals, rows = Counter(), Counter(), []
    for user, start, end, hours in sessions(events):
        counts[user] += 1
        totals[user] += hours
        tier = (
            "UPU"
            if counts[user] >= 100
            else "PU" if counts[user] >= 40 else "EU" if totals[user] >= 5 else "AU"
        )
        rows.append((user, start, end, hours, tier))
    return rows


def build_tier_report(events: list[tuple], period=dt.datetime.date) -> list[tuple]:
    """Return (period, AU, EU, PU, UPU) rows that count users by their latest tier in each period."""
    latest_tiers = {
        (period(start), user): tier
        for user, start, _, _, tier in build_labelled_sessions(events)
    }
    counts = Counter((key, tier) for (key, _), tier in latest_tiers.items())
    return sort_rows(
        {
            (key, *(counts[key, tier] for tier in ("AU", "EU", "PU", "UPU")))
            for key, _ in latest_tiers
        }
    )


def week_number(time: dt.datetime) -> int:
    return time.isocalendar().week
