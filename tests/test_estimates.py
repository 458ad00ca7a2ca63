"""Tests comparing sketch estimates and user samples with exact results."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests import brute_force, odd_tables
from tests.support import create_events_df, sort_rows, collect_sorted_rows
from tierwise.analytics import summaries
from tierwise.jobs.panel import sample_events_by_user, write_panel

EVENT_LOG = odd_tables.generate_event_log(random.Random(8))
TIMESTAMPED_EVENTS = [(user, time) for user, time, _ in EVENT_LOG if time]


@pytest.fixture(scope="module")
def crowd(spark):
    """Return events for 300,000 users in each of January, February and April, shifting IDs by 100,000 each time."""
    return spark.range(900_000).selectExpr(
        "concat('u', id % 300000 + 100000 * (id div 300000)) AS user_id",
        "timestamp_seconds(array(0, 31, 90)[int(id div 300000)] * 86400) AS event_timestamp",
    )


def group_users_by_period(truncate_date):
    users_by_period = defaultdict(set)
    for user, time in TIMESTAMPED_EVENTS:
        users_by_period[truncate_date(time.date())].add(user)
    return users_by_period


def test_low_cardinality_counts_are_exact_and_distinguish_null_from_empty_ids(spark):
    truncate_fns = {
        "day": lambda date: date,
        "week": lambda date: date - dt.timedelta(date.weekday()),
        "month": lambda date: date.replace(day=1),
        "year": lambda date: date.replace(month=1, day=1),
    }
    expected = [
        (grain, start, len(users))
        for grain in truncate_fns
        for start, users in group_users_by_period(truncate_fns[grain]).items()
    ]
    sketches_df = summaries.build_daily_user_sketches(
        create_events_df(spark, EVENT_LOG)
    )
    assert collect_sorted_rows(
        summaries.estimate_active_users(sketches_df)
    ) == sort_rows(expected)


def test_high_cardinality_sketches_are_compact_and_accurate(crowd):
    sketches_df = summaries.build_daily_user_sketches(crowd)
    assert all(
        len(sketch) < 20_000 for sketch, in collect_sorted_rows(sketches_df, "sketch")
    )
    for grain, _, user_count in collect_sorted_rows(
        summaries.estimate_active_users(sketches_df)
    ):
        assert user_count == pytest.approx(
            500_000 if grain == "year" else 300_000, rel=0.03
        )


def test_monthly_overlaps_are_exact_at_low_cardinality(spark):
    monthly_users = sorted(
        group_users_by_period(lambda date: date.replace(day=1)).items()
    )
    expected = [
        (earlier, later, len(a & b), len(a - b), len(b - a))
        for (earlier, a), (later, b) in combinations(monthly_users, 2)
    ]
    assert (
        collect_sorted_rows(
            summaries.estimate_overlaps(
                summaries.build_monthly_user_sketches(
                    create_events_df(spark, EVENT_LOG)
                )
            )
        )
        == expected
    )


def test_monthly_overlaps_are_within_tolerance_at_high_cardinality(crowd):
    overlaps = collect_sorted_rows(
        summaries.estimate_overlaps(summaries.build_monthly_user_sketches(crowd))
    )
    assert [(earlier.month, later.month) for earlier, later, *_ in overlaps] == [
        (1, 2),
        (1, 4),
        (2, 4),
    ]
    for (_, _, *estimates), shared_count in zip(overlaps, (200_000, 100_000, 200_000)):
        assert estimates == pytest.approx(
            [shared_count, 300_000 - shared_count, 300_000 - shared_count], abs=6_000
        )


def test_gap_quantiles_are_observed_values_within_rank_tolerance(spark):
    gaps_by_tier = defaultdict(list)
    for (user, _, end, _, tier), (next_user, start, *_) in pairwise(
        brute_force.build_labelled_sessions(EVENT_LOG)
    ):
        if user == next_user:
            gaps_by_tier[tier].append((start - end) // dt.timedelta(milliseconds=1))
    quantiles = collect_sorted_rows(
        summaries.estimate_return_gap_quantiles(create_events_df(spark, EVENT_LOG))
    )
    assert [row[:3] for row in quantiles] == [
        (t, p, len(gaps_by_tier[t]))
        for t in sorted(gaps_by_tier)
        for p in (25, 50, 75, 90, 99)
    ]
    for tier, percentile, count, gap in quantiles:
        assert gap in gaps_by_tier[tier]
        assert (
            sum(observed < gap for observed in gaps_by_tier[tier])
            <= (percentile + 0.1) / 100 * count
        )
        assert (
            sum(observed <= gap for observed in gaps_by_tier[tier])
            >= (percentile - 0.1) / 100 * count
        )


def test_heavy_hitters_are_exact_despite_counter_collisions(spark):
    user_month_counts = Counter(
        (time.date().replace(day=1), user) for user, time in TIMESTAMPED_EVENTS
    )
    monthly_totals = Counter(
        time.date().replace(day=1) for _, time in TIMESTAMPED_EVENTS
    )
    expected = [
        (month, user, n, monthly_totals[month])
        for (month, user), n in user_month_counts.items()
        if n * 10 >= monthly_totals[month]
    ]
    assert collect_sorted_rows(
        summaries.find_heavy_hitters(
            create_events_df(spark, EVENT_LOG), percent=10, counters=3
        )
    ) == sort_rows(expected)


def test_panel_samples_full_user_histories_independently_of_other_users(
    spark, tmp_path
):
    panel_rows = collect_sorted_rows(
        write_panel(create_events_df(spark, EVENT_LOG), str(tmp_path), share=0.5)
    )
    sampled_users = {user for user, *_ in panel_rows}
    assert panel_rows == sort_rows(
        row for row in EVENT_LOG if row[0] in sampled_users
    ) and 0 < len(panel_rows) < len(EVENT_LOG)
    event_subset = EVENT_LOG[:99]
    assert collect_sorted_rows(
        sample_events_by_user(create_events_df(spark, event_subset), 0.5)
    ) == sort_rows(row for row in event_subset if row[0] in sampled_users)


def test_samples_have_expected_size_are_nested_and_vary_by_seed(spark):
    users_df = spark.range(40_000).selectExpr("concat('u', id) AS user_id")
    sample_10pct, sample_20pct, reseeded_sample = (
        set(collect_sorted_rows(sample_events_by_user(users_df, *args)))
        for args in ((0.1, 0), (0.2, 0), (0.1, 1))
    )
    assert (
        abs(len(sample_10pct) - 4_000) < math.sqrt(40_000)
        and sample_10pct < sample_20pct
    )
    assert len(sample_10pct & reseeded_sample) == pytest.approx(400, abs=80)
