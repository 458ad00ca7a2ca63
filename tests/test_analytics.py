"""Tests for analytics using small, hand-computed examples and general invariants."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import odd_tables
from tests.support import parse_utc, create_events_df, create_df, collect_sorted_rows
from tierwise import label_sessions, sessionize
from tierwise.analytics import (
    activity,
    lookups,
    population,
    progression,
    quality,
    rule_studies,
    session_load,
)
from tierwise.columns import END, HOURS, START, TIER, USER
from tierwise.rules import TierRule
from tierwise.sources.tables import load_table

MONDAY = dt.date(2020, 3, 2)


def date_at_offset(days):
    return MONDAY + dt.timedelta(days)


def create_daily_events(spark, **days_by_user):
    """Create one event per user for each listed day offset from MONDAY."""
    rows = [
        (user, parse_utc("09:00") + dt.timedelta(offset))
        for user, days in days_by_user.items()
        for offset in days
    ]
    return create_events_df(spark, rows)


def test_idle_users_stay_in_population_and_are_demoted_when_sessions_expire(spark):
    counts_df = population.compute_tier_population(
        create_daily_events(spark, a=[0, 1], b=[4]),
        TierRule(power_sessions=2, lookback_days=3),
    )
    expected = [
        (date_at_offset(0), 1, 0),
        (date_at_offset(1), 0, 1),
        (date_at_offset(2), 0, 1),
        (date_at_offset(3), 1, 0),
        (date_at_offset(4), 2, 0),
    ]
    assert (
        collect_sorted_rows(counts_df, "date", "active_user", "power_user") == expected
    )


def test_weekly_transitions_and_tier_mix_projection(spark):
    transitions_df = population.count_weekly_transitions(
        create_daily_events(spark, a=[0, 28])
    )
    states = ["NEW", "AU", "IDLE", "IDLE", "IDLE", "AU"]
    assert collect_sorted_rows(transitions_df) == [
        (date_at_offset(7 * week), *states[week : week + 2], 1) for week in range(5)
    ]
    active_rows = collect_sorted_rows(
        population.project_tier_mix(transitions_df, weeks_ahead=3).where("state = 'AU'")
    )
    assert [users for *_, users in active_rows] == pytest.approx([1, 0, 1 / 3, 2 / 9])


def test_survival_curve_counts_censored_users_as_at_risk(spark):
    survival_df = progression.estimate_time_to_power_tier(
        create_daily_events(spark, a=[0, 1], b=[0, 5], c=[2], d=[0]),
        TierRule(power_sessions=2),
    )
    assert collect_sorted_rows(survival_df) == [
        (1, 4, 1, 0, 0.75),
        (3, 3, 0, 1, 0.75),
        (5, 2, 1, 1, 0.375),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    assert collect_sorted_rows(
        activity.compute_activity_streaks(
            create_daily_events(spark, a=[0, 1, 3, 4, 6], b=[5])
        )
    ) == [
        ("a", 3, 2, date_at_offset(0), 1),
        ("b", 1, 1, date_at_offset(5), 0),
    ]


def test_outage_is_flagged_without_shifting_baseline(spark):
    events_df = create_daily_events(
        spark,
        **{f"u{n}": [offset for offset in range(70) if offset != 60] for n in range(6)},
    )
    daily_rows = collect_sorted_rows(activity.detect_usage_anomalies(events_df))
    assert [row[4] for row in daily_rows] == [None] * 56 + ["none"] * 4 + ["low"] + [
        "none"
    ] * 9
    assert daily_rows[67] == (date_at_offset(67), 6, 6.0, 0.0, "none")


def test_usage_concentration_with_one_heavy_and_three_light_users(spark):
    events_df = create_daily_events(spark, a=[0], b=[0], c=[0], d=range(9))
    assert collect_sorted_rows(rule_studies.compute_usage_concentration(events_df)) == [
        (dt.date(2020, 3, 1), 4, 12, 1, 9, 9, 0.75, 0.5)
    ]


def test_sessions_sharing_one_millisecond_are_concurrent(spark):
    events = [
        ("a", "09:00"),
        ("a", "10:00"),
        ("b", "10:00"),
        ("c", "10:00:00.001"),
        ("c", "12:00"),
        ("d", "11:00"),
    ]
    sessions_df = sessionize(
        create_events_df(spark, [(user, parse_utc(time)) for user, time in events])
    )
    assert collect_sorted_rows(
        session_load.compute_daily_peak_concurrency(sessions_df)
    ) == [(MONDAY, 4, 2, parse_utc("10:00"))]


def test_event_burst_is_detected_across_blocks_but_not_across_midnight(spark):
    burst_starts = {
        "across blocks": parse_utc("09:59:30"),
        "across midnight": parse_utc("23:59:30"),
    }
    events = [
        (user, start + dt.timedelta(seconds=2 * n))
        for user, start in burst_starts.items()
        for n in range(31)
    ]
    flags_df = quality.flag_automated_activity(create_events_df(spark, events))
    assert collect_sorted_rows(flags_df) == [
        ("across blocks", MONDAY, 31, 30, 2, True, False)
    ]


def test_as_of_join_counts_open_session_only_up_to_lookup_time(spark):
    times = ("00:00", "04:00", "06:00", "07:00")
    events_df = create_events_df(
        spark, [(user, parse_utc(time)) for user in ("a", None) for time in times]
    )
    probe_rows = [
        ("a", parse_utc("2020-03-01")),
        ("a", parse_utc("06:59:59.999999")),
        ("a", parse_utc("07:00")),
        (None, parse_utc("07:00")),
    ]
    user_state_df = lookups.join_user_state_as_of(
        events_df,
        create_df(spark, probe_rows, "user_id string, asked timestamp"),
        "asked",
    )
    assert [row[2:] for row in collect_sorted_rows(user_state_df)] == [
        (0, 0, None, None),
        (0, 0, None, None),
        (2, 4, "AU", parse_utc("06:00")),
        (2, 5, "EU", parse_utc("07:00")),
    ]


def test_audit_reports_every_violation_per_row(spark):
    rows = [
        ("a", parse_utc("20:00"), parse_utc("20:00"), 0, "EU"),
        *[("a", parse_utc("22:00"), parse_utc("2020-03-03 03:00"), 4, "AU")] * 2,
    ]
    findings_df = quality.audit_sessions(
        create_df(spark, rows, odd_tables.SCHEMAS["archived_sessions"])
    )
    violations = [
        "crosses_midnight",
        "repeated",
        "tier_fell",
        "too_close",
        "too_long",
        "wrong_hours",
    ]
    assert collect_sorted_rows(findings_df) == [
        ("a", parse_utc("22:00"), violation, 2) for violation in violations
    ]


def test_repair_fixes_invalid_sessions_and_leaves_valid_table_unchanged(spark, folders):
    invalid_df = load_table(spark, folders["odd"], "archived_sessions")
    assert not quality.audit_sessions(invalid_df).isEmpty()
    assert quality.audit_sessions(quality.repair_sessions(invalid_df)).isEmpty()

    valid_df = label_sessions(load_table(spark, folders["odd"], "user_events")).select(
        USER, START, END, HOURS, TIER
    )
    assert collect_sorted_rows(
        quality.repair_sessions(valid_df)
    ) == collect_sorted_rows(valid_df)
