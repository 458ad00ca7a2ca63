"""Boundary tests for tier thresholds and period reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    parse_utc,
    create_events_df,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tierwise import TierRule, daily_report, label_sessions, weekly_report
from tierwise.analytics.progression import rank_weekly_top_users
from tierwise.columns import END, START, TIER
from tierwise.operators.reports import dated_report
from tierwise.operators.totals import user_totals
from tierwise.rules import TRAILING_30_DAY_RULE, DEFAULT_TIER_RULE

# Five zero-duration sessions per day for twenty days.
TIER_PROGRESSION_TIMES = [
    f"2020-03-{day:02} {hour:02}:00" for day in range(1, 21) for hour in range(0, 24, 5)
]
EXPECTED_TIER_PROGRESSION = ["AU"] * 39 + ["PU"] * 60 + ["UPU"]
FIVE_ACTIVE_HOURS_TIMES = ["00:00", "04:00", "06:00", "07:00"]
TWO_IN_30_DAYS_RULE = TierRule(power_sessions=2, lookback_days=30)


def create_labelled_sessions(spark, times, rule=DEFAULT_TIER_RULE):
    return label_sessions(
        create_events_df(spark, [("a", parse_utc(time)) for time in times]), rule
    )


@pytest.mark.parametrize(
    ("times", "rule", "tiers"),
    [
        pytest.param(
            FIVE_ACTIVE_HOURS_TIMES,
            DEFAULT_TIER_RULE,
            ["AU", "EU"],
            id="exactly five hours",
        ),
        pytest.param(
            ["00:00", "02:59", "06:00", "08:59"],
            DEFAULT_TIER_RULE,
            ["AU", "AU"],
            id="hours are cut before summing",
        ),
        pytest.param(
            [*TIER_PROGRESSION_TIMES, "2020-06-01"],
            DEFAULT_TIER_RULE,
            [*EXPECTED_TIER_PROGRESSION, "UPU"],
            id="sessions count for life",
        ),
        pytest.param(
            [*TIER_PROGRESSION_TIMES, "2020-06-01"],
            TRAILING_30_DAY_RULE,
            [*EXPECTED_TIER_PROGRESSION, "AU"],
            id="a lookback demotes",
        ),
        pytest.param(
            ["2020-03-01", "2020-03-31"],
            TWO_IN_30_DAYS_RULE,
            ["AU", "AU"],
            id="outside the lookback",
        ),
        pytest.param(
            ["2020-03-01", "2020-03-30 23:59:59.999"],
            TWO_IN_30_DAYS_RULE,
            ["AU", "PU"],
            id="inside the lookback",
        ),
    ],
)
def test_assigns_expected_tier_to_each_session(spark, times, rule, tiers):
    assert [
        tier
        for _, tier in collect_sorted_rows(
            create_labelled_sessions(spark, times, rule), START, TIER
        )
    ] == tiers


def test_daily_report_counts_user_once_in_closing_tier_and_omits_inactive_days(spark):
    report = daily_report(
        create_labelled_sessions(spark, [*FIVE_ACTIVE_HOURS_TIMES, "2020-03-04 10:00"])
    )
    assert collect_sorted_rows(report) == [
        (dt.date(2020, 3, 2), 0, 1, 0, 0),
        (dt.date(2020, 3, 4), 0, 1, 0, 0),
    ]


def test_week_numbers_merge_across_years_but_dated_weeks_do_not(spark):
    sessions = create_labelled_sessions(spark, ["2019-01-01 10:00", "2019-12-30 10:00"])
    assert weekly_report(sessions).columns[0] == "month"
    assert collect_sorted_rows(weekly_report(sessions)) == [(1, 1, 0, 0, 0)]
    weeks = dated_report(sessions, ("week",))
    assert collect_sorted_rows(weeks, "period_start") == [
        (dt.date(2018, 12, 31),),
        (dt.date(2019, 12, 30),),
    ]


@pytest.mark.parametrize("report", [daily_report, weekly_report])
def test_reports_are_sorted_by_period(spark, report):
    sessions = create_labelled_sessions(
        spark, [f"2020-{month:02}-15" for month in range(12, 0, -1)]
    )
    periods = [row[0] for row in report(sessions).collect()]
    assert len(periods) == 12 and periods == sorted(periods)


@pytest.mark.parametrize("label", ["au", "PU ", None])
def test_only_closing_tier_label_is_validated(spark, label):
    def create_sessions_df(*labels):
        rows = [
            ("a", dt.date(2020, 3, 2), parse_utc(f"{10 + n}:00"), tier)
            for n, tier in enumerate(labels)
        ]
        return create_df(
            spark, rows, f"user_id string, date date, {END} timestamp, {TIER} string"
        )

    assert collect_sorted_rows(daily_report(create_sessions_df(label, "EU"))) == [
        (dt.date(2020, 3, 2), 0, 1, 0, 0)
    ]
    assert collect_sorted_rows(
        daily_report(create_sessions_df("EU", label), strict=False)
    ) == [(dt.date(2020, 3, 2), 0, 0, 0, 0, 1)]
    with pytest.raises(PySparkException, match="unknown tier label"):
        daily_report(create_sessions_df("EU", label)).collect()


def test_top_users_ranking_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        rank_weekly_top_users(create_events_df(spark, [("a", parse_utc("09:00"))]))
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_rejects_invalid_rules(spark):
    for settings in ({"span_hours": 0}, {"lookback_days": 0}):
        with pytest.raises(ValueError, match="at least 1"):
            TierRule(**settings)
    with pytest.raises(ValueError, match="lifetime totals only"):
        user_totals(
            create_labelled_sessions(spark, FIVE_ACTIVE_HOURS_TIMES),
            TRAILING_30_DAY_RULE,
        )
