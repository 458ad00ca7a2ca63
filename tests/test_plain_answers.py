"""Boundary-value tests comparing named queries with reference implementations that share no code or SQL with them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.functions import expr

from tests import odd_tables, plain_answers
from tests.plain_answers import DAY, MS
from tests.support import (
    parse_utc,
    create_events_df,
    create_df,
    sort_rows,
    collect_sorted_rows,
)
from tierwise.analytics.lookups import enrich_events_with_sessions
from tierwise.analytics.progression import find_promotion_candidates
from tierwise.analytics.rule_studies import sweep_rules
from tierwise.analytics.settling import compute_completeness_curve
from tierwise.plans import named_queries

QUERIES_WITH_REFERENCE = [
    name for name in named_queries() if hasattr(plain_answers, name)
]


@pytest.fixture(scope="module")
def edge_tables(spark, tmp_path_factory):
    """Extend the edge-case tables with users whose 40th session, idle time or session rate is at or near a threshold."""
    tables = odd_tables.build_tables()
    events = tables["user_events"]
    max_event_time = max(row[1] for row in events if row[1])
    max_arrival_time = max(row[2] for row in events)

    def create_twice_daily_events(user, count, end_time):
        return [
            (user, end_time - n * DAY / 2, end_time - n * DAY / 2) for n in range(count)
        ]

    last_evening = max_event_time.replace(hour=18, minute=0, second=0, microsecond=0)
    for user, idle_days, lookback in (
        ("on the limits", 30, 30 * DAY),
        ("just inside", 29, 30 * DAY - MS),
    ):
        events += create_twice_daily_events(
            user, 39, last_evening - idle_days * DAY
        ) + create_twice_daily_events(
            user, 1, last_evening - idle_days * DAY - lookback
        )
    for days_ago in (27, 28):
        events += create_twice_daily_events(
            f"paced {days_ago}", 39, max_arrival_time.replace(hour=6) - days_ago * DAY
        )
    events += [
        row
        for n in range(12)
        for row in create_twice_daily_events(f"tied {n}", 1, last_evening)
    ]
    return tables, odd_tables.write(tmp_path_factory.mktemp("edges"), tables)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_query_matches_reference_implementation(
    request, side_by_side, edge_tables, name
):
    def check_query(spark, name):
        tables, data_dir = edge_tables
        expected = sort_rows(getattr(plain_answers, name)(tables))
        assert (
            collect_sorted_rows(named_queries()[name](spark, data_dir))
            == expected
            != []
        )

    side_by_side(request.node, check_query)


def test_rule_sweep_handles_large_rule_set(spark):
    events = [
        ("a", parse_utc("09:00") + n * dt.timedelta(minutes=150)) for n in range(30)
    ]
    rules = [
        (str(n), 1 + n % 7, n % 11, n % 13, n % 17, n % 1200 or None)
        for n in range(1500)
    ]
    result_df = sweep_rules(
        create_events_df(spark, events),
        create_df(spark, rules, odd_tables.SCHEMAS["tier_rules"]),
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        plain_answers.tier_rule_sweep({"user_events": events, "tier_rules": rules})
    )


def test_late_event_delays_completeness_of_later_date_whose_tier_changes(spark):
    # The late event adds four hours, making "a" engaged on the next day even though that day's events arrived on time.
    on_time_events = [
        ("a", parse_utc(time))
        for time in ("09:00", "2020-03-03 09:00", "2020-03-03 10:00")
    ] + [("b", parse_utc("2020-03-09"))]
    events = [(user, time, time) for user, time in on_time_events] + [
        ("a", parse_utc("13:00"), parse_utc("2020-03-05 12:00"))
    ]
    assert collect_sorted_rows(
        compute_completeness_curve(create_events_df(spark, events))
    ) == [
        (0, 3, 1, 2 / 3, 1 / 3),
        (1, 2, 1, 1 / 2, 0),
        (2, 2, 1, 1 / 2, 1 / 2),
        (3, 2, 1, 1, 1),
    ]


def test_device_clock_skew_does_not_affect_promotion_candidates(spark):
    events = [
        ("a", parse_utc("09:00") + n * DAY, parse_utc("09:00") + n * DAY)
        for n in range(30)
    ]
    for rows in (events, [*events, ("b", parse_utc("2099-01-01"), parse_utc("09:00"))]):
        assert collect_sorted_rows(
            find_promotion_candidates(create_events_df(spark, rows))
        ) == [("a", "AU", "PU", 30, 28, 10, 10)]


def test_session_enrichment_supports_map_columns(spark):
    events_df = create_events_df(spark, [("a", parse_utc("09:00"))] * 200).withColumn(
        "properties", expr("map('page', 1)")
    )
    assert [
        (row["properties"], row["session_no"])
        for row in enrich_events_with_sessions(events_df).collect()
    ] == [({"page": 1}, 1)] * 200
