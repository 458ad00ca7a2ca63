"""Tests for sessionization: boundary cases, parity with a brute-force reference, and query plans."""

from __future__ import annotations

import datetime as dt
import random
from itertools import pairwise
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests import brute_force
from tests.support import (
    parse_utc,
    get_data_dir,
    create_events_df,
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tierwise import as_events, label_sessions, sessionize
from tierwise.columns import DATE, END, HOURS, START, USER
from tierwise.operators import busy_users
from tierwise.operators import sessions as sessionizer
from tierwise.operators.busy_users import EVERYBODY, NOBODY
from tierwise.operators.local_days import label_local_sessions, valid_time_zones
from tierwise.operators.timelines import sessionize_timelines
from tierwise.runtime import session_settings
from tierwise.sources.tables import load_table

SESSION_BOUND_COLUMNS = (USER, START, END, HOURS)
EVERY_FIVE_HOURS = ["00:00", "05:00", "10:00", "15:00", "20:00"]

# Each case holds the input event times and the expected sessions as (start, end, hours).
CASES = {
    "lone event": (["09:00"], [("09:00", "09:00", 0)]),
    "four hours": (["09:00", "13:00"], [("09:00", "13:00", 4)]),
    "just under the span": (["09:00", "13:59:59.999"], [("09:00", "13:59:59.999", 4)]),
    "exactly the span": (
        ["09:00", "14:00"],
        [("09:00", "09:00", 0), ("14:00", "14:00", 0)],
    ),
    "not an idle gap": (
        ["00:00", "03:00", "06:00", "09:00", "12:00"],
        [("00:00", "03:00", 3), ("06:00", "09:00", 3), ("12:00", "12:00", 0)],
    ),
    "not fixed blocks": (
        ["00:00", "09:00", "11:00"],
        [("00:00", "00:00", 0), ("09:00", "11:00", 2)],
    ),
    "midnight": (
        ["23:59", "2020-03-03 00:01"],
        [("23:59", "23:59", 0), ("2020-03-03 00:01", "2020-03-03 00:01", 0)],
    ),
    "fullest day": (EVERY_FIVE_HOURS, [(time, time, 0) for time in EVERY_FIVE_HOURS]),
    "unsorted": (["13:00", "09:00", "11:00"], [("09:00", "13:00", 4)]),
    "repeated first event": (["09:00", "09:00", "10:00"], [("09:00", "10:00", 1)]),
    "repeated last event": (["09:00", "12:00", "12:00"], [("09:00", "12:00", 3)]),
    "microseconds": (
        ["09:00:00.000900", "14:00:00.000100"],
        [("09:00", "09:00", 0), ("14:00", "14:00", 0)],
    ),
    "cut inside a cell": (
        ["01:02", "06:01", "06:03", "06:04", "11:02", "11:03"],
        [("01:02", "06:01", 4), ("06:03", "11:02", 4), ("11:03", "11:03", 0)],
    ),
    "before 1970": (
        ["1969-12-31 19:00:00.0005", "1969-12-31 23:59:59.9995", "1970-01-01 00:00"],
        [
            ("1969-12-31 19:00", "1969-12-31 23:59:59.999", 4),
            ("1970-01-01 00:00", "1970-01-01 00:00", 0),
        ],
    ),
    "missing time": (["09:00", None], [("09:00", "09:00", 0)]),
    "only missing times": ([None], []),
    None: (["09:00", "10:00"], [("09:00", "10:00", 1)]),
}


@pytest.fixture(
    params=[1, 100, 10**9], ids=["all thinned", "some thinned", "none thinned"]
)
def every_route(request, spark):
    with session_settings(spark, {busy_users.BUSY_EVENTS_SETTING: str(request.param)}):
        yield


@pytest.fixture(
    scope="module", params=[EVERYBODY, NOBODY], ids=["thinned", "not thinned"]
)
def case_sessions(request, spark):
    events = [
        (case, parse_utc(time)) for case, (times, _) in CASES.items() for time in times
    ]
    return collect_sorted_rows(
        sessionize(create_events_df(spark, events), busy=request.param),
        *SESSION_BOUND_COLUMNS,
    )


@pytest.fixture(scope="module")
def crowded():
    """Generate events for sparse to dense users, on time grids coarse enough for gaps of exactly one span."""
    rng, rows = random.Random(5), []
    for count in (3, 30, 300, 3000):
        for grid_ms in (1, 60_000, 1_800_000):
            offsets_ms = (
                rng.randrange(4 * 86_400_000 // grid_ms) * grid_ms for _ in range(count)
            )
            rows += [
                (
                    f"{count} on {grid_ms}",
                    parse_utc("00:00") + dt.timedelta(milliseconds=ms),
                )
                for ms in offsets_ms
            ]
    return rows + [(None, time) for _, time in rows[::40]]


@pytest.mark.parametrize("case", CASES)
def test_boundary_case(case_sessions, case):
    expected = [
        (case, parse_utc(start), parse_utc(end), hours)
        for start, end, hours in CASES[case][1]
    ]
    assert [row for row in case_sessions if row[0] == case] == expected


@pytest.mark.parametrize("span_hours", [1, 5, 7, 24, 1000])
def test_sessions_match_brute_force(spark, crowded, every_route, span_hours):
    sessions = sessionize(create_events_df(spark, crowded), span_hours)
    assert collect_sorted_rows(
        sessions, *SESSION_BOUND_COLUMNS
    ) == brute_force.sessions(crowded, span_hours)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "", "a"]), st.integers(0, 9), st.integers(-3, 3)
        ),
        min_size=20,
    )
)
def test_sessions_are_invariant_to_order_duplicates_and_partitioning(spark, samples):
    rows = [
        (user, parse_utc("00:02") + dt.timedelta(hours=5 * span, milliseconds=ms))
        for user, span, ms in samples
    ]
    sessions = sessionize(
        create_events_df(spark, rows + rows[::-2]).repartition(3),
        busy="user_id <=> 'a'",
    )
    assert collect_sorted_rows(
        sessions, *SESSION_BOUND_COLUMNS
    ) == brute_force.sessions(rows)


def test_multi_span_sessions_match_single_span_results(spark, crowded, every_route):
    sessions = sessionizer.sessionize_each_span(
        create_events_df(spark, crowded), [2, 3, 5, 24]
    )
    expected = [
        (span, *row)
        for span in (2, 3, 5, 24)
        for row in brute_force.sessions(crowded, span)
    ]
    assert (
        collect_sorted_rows(sessions, "span_hours", *SESSION_BOUND_COLUMNS) == expected
    )


def test_every_row_is_counted_in_exactly_one_session(spark, crowded, every_route):
    expected = sort_rows(
        (user, times[0], len(times))
        for user, times in brute_force.sessionize_events(crowded)
    )
    assert (
        collect_sorted_rows(
            sessionizer.sessionize_with_counts(create_events_df(spark, crowded)),
            USER,
            START,
            "events",
        )
        == expected
    )


@pytest.mark.parametrize("pause_minutes", [2, 30])
def test_pauses_match_brute_force(spark, crowded, every_route, pause_minutes):
    expected = []
    for user, times in brute_force.sessionize_events(crowded):
        gaps = [
            (later - earlier) // dt.timedelta(milliseconds=1)
            for earlier, later in pairwise(times)
        ]
        pauses = [gap for gap in gaps if gap >= pause_minutes * 60_000]
        expected.append(
            (
                user,
                times[0],
                len(pauses),
                sum(pauses),
                sum(gaps) - sum(pauses),
                max(gaps, default=0),
            )
        )
    sessions = sessionizer.sessionize_with_pauses(
        create_events_df(spark, crowded), pause_minutes
    )
    assert collect_sorted_rows(sessions.drop(DATE, END, HOURS)) == sort_rows(expected)


@pytest.mark.parametrize(
    ("busy", "children"),
    [(NOBODY, 64), (None, 64), (EVERYBODY, 64), (EVERYBODY, 3)],
    ids=["all folded", "mixed", "all scanned", "a deep tree"],
)
def test_timeline_sessions_match_brute_force(spark, crowded, busy, children):
    rows = crowded + [
        ("once", parse_utc("09:00")),
        ("long away", parse_utc("09:00")),
        ("long away", parse_utc("2020-03-12 09:00")),
    ]
    rows += [
        ("never silent", parse_utc("09:00") + dt.timedelta(minutes=37 * n + n * n % 31))
        for n in range(1500)
    ]
    expected = [
        (*row, row[1].date() != row[2].date())
        for row in brute_force.sessions(rows, midnight=False)
    ]
    assert (
        collect_sorted_rows(
            sessionize_timelines(
                create_events_df(spark, rows), busy=busy, most_children=children
            )
        )
        == expected
    )


def test_local_sessions_use_local_dates_and_elapsed_hours(spark):
    def berlin_to_utc(text):
        return (
            parse_utc(text)
            .replace(tzinfo=ZoneInfo("Europe/Berlin"))
            .astimezone(dt.UTC)
            .replace(tzinfo=None)
        )

    # DST starts that night, so the last two events are 5:20 apart in wall-clock time but 4:20 in elapsed time.
    times = [
        berlin_to_utc(text)
        for text in ("2020-03-28 23:50", "2020-03-29 00:10", "2020-03-29 05:30")
    ]
    accounts = create_df(
        spark, [("a", "Europe/Berlin")], "user_id string, time_zone string"
    )
    sessions = label_local_sessions(
        create_events_df(spark, [("a", time) for time in times]), accounts
    )
    assert collect_sorted_rows(sessions, DATE, START, HOURS) == [
        (dt.date(2020, 3, 28), times[0], 0),
        (dt.date(2020, 3, 29), times[1], 4),
    ]


def test_only_exact_iana_names_are_valid_time_zones(spark):
    names = [
        "Asia/Kolkata",
        "EST",
        "ROC",
        "Etc/GMT+5",
        "IST",
        "+05:30",
        "UTC+1",
        "asia/kolkata",
        "Factory",
        "",
        None,
    ]
    accounts = create_df(
        spark, [(name, name) for name in names], "user_id string, time_zone string"
    )
    assert collect_sorted_rows(valid_time_zones(accounts), USER) == sort_rows(
        [name] for name in names[:4]
    )


def test_skewed_user_day_aggregates_to_bounded_burst_count(spark):
    events = spark.range(0, 86_400_000, 211).selectExpr(
        "'kiosk' AS user_id", "timestamp_millis(id) AS event_timestamp"
    )
    bursts = sessionizer._aggregate_bursts(sessionizer.to_event_times(events), [5])
    [(burst_count, event_count)] = collect_sorted_rows(
        bursts.agg(F.count("*"), F.sum(size("items")))
    )
    assert burst_count <= 900 and event_count == events.count()


def test_detects_skewed_users_from_sample(spark, monkeypatch):
    events = spark.range(900_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'kiosk' WHEN 1 THEN string(id) END AS user_id"
    )
    with session_settings(spark, {busy_users.BUSY_EVENTS_SETTING: "100000"}):
        assert collect_sorted_rows(
            events.where(busy_users.find_skewed_users(events)).distinct()
        ) == [(None,), ("kiosk",)]
        assert busy_users.find_skewed_users(events.limit(90_000)) == NOBODY
        monkeypatch.setattr(busy_users, "_LONGEST_LIST", 1)
        assert busy_users.find_skewed_users(events) == EVERYBODY


@pytest.mark.parametrize(
    ("busy_events", "scans", "shuffles"), [(100_000, 1, 1), (100, 2, 3)]
)
def test_labelling_uses_one_pruned_scan_and_one_shuffle_unless_skewed(
    spark, busy_events, scans, shuffles
):
    with session_settings(spark, {busy_users.BUSY_EVENTS_SETTING: str(busy_events)}):
        plan = get_physical_plan(
            label_sessions(load_table(spark, get_data_dir("sf0.001"), "user_events"))
        )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)
    assert "received_at" not in plan and "Python" not in plan
    assert "PushedFilters: [IsNotNull(event_timestamp)]" in plan


@pytest.mark.parametrize(
    ("value", "kind", "expected"),
    [
        (
            parse_utc("2020-03-08 02:30:00.000007"),
            "timestamp_ntz",
            parse_utc("2020-03-08 02:30:00.000007"),
        ),
        (dt.date(2020, 3, 8), "date", parse_utc("2020-03-08 00:00")),
        ("2020-03-08 02:30:00.5", "string", parse_utc("2020-03-08 02:30:00.5")),
        ("yesterday", "string", None),
    ],
)
def test_as_events_maps_columns_by_name_and_parses_as_utc(spark, value, kind, expected):
    log = create_df(
        spark,
        [(value, "ignored", 7)],
        f"`seen.at` {kind}, user_id string, `member id` int",
    )
    assert collect_sorted_rows(as_events(log, "member id", "seen.at")) == [
        (7, expected)
    ]


def test_invalid_columns_and_span_raise_clear_errors(spark):
    log = create_df(
        spark, [("a", parse_utc("09:00"), 1)], "name string, time timestamp, clicks int"
    )
    with pytest.raises(ValueError, match=r"missing column\(s\) \['user'\]"):
        as_events(log, "user", "time")
    with pytest.raises(ValueError, match="holds int, not times"):
        as_events(log, "name", "clicks")
    with pytest.raises(ValueError, match="at least 1 hour"):
        sessionize(as_events(log, "name", "time"), span_hours=0)
