"""Tests for model holdout accuracy, temporal data leakage and parameter recovery on synthetic data."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force, odd_tables
from tests.support import (
    parse_utc,
    get_data_dir,
    create_events_df,
    create_df,
    sort_rows,
    collect_sorted_rows,
)
from tierwise.cli import main
from tierwise.learning.churn import score_churn
from tierwise.learning.classifier import train_classifier
from tierwise.learning.convergence import ConvergenceError
from tierwise.learning.forecast import forecast_report, forecast_tiers
from tierwise.learning.propensity import score_propensity
from tierwise.learning.rhythms import cluster_activity_profiles
from tierwise.learning.states import (
    HiddenMarkovModel,
    fit_states,
    label_weeks,
    learn_states,
)
from tierwise.learning.timeout import compute_event_gaps, learn_timeout
from tierwise.operators.dates import events_between
from tierwise.operators.reports import DAILY_SCHEMA
from tierwise.sources.tables import load_table

HISTORY_SCHEMA = "user_id int, first_week date, sessions array<int>, hours array<int>"


@pytest.fixture(scope="module")
def log(spark):
    return load_table(spark, get_data_dir("sf0.01"), "user_events").dropna(
        subset="event_timestamp"
    )


@pytest.fixture(scope="module")
def log_rows(log):
    return collect_sorted_rows(log, "user_id", "event_timestamp")


@pytest.fixture(scope="module")
def starts(log_rows):
    """Return each user's session start times in chronological order."""
    starts_by_user = defaultdict(list)
    for user, start, *_ in brute_force.sessions(log_rows):
        starts_by_user[user].append(start)
    return starts_by_user


def compute_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def assert_competitive_with_baselines(metrics, probabilities, baseline_scores, labels):
    assert metrics["auc"] == pytest.approx(compute_auc(probabilities, labels))
    assert metrics["baseline_auc"] == pytest.approx(
        compute_auc(baseline_scores, labels)
    )
    assert metrics["squared_error"] == pytest.approx(
        np.mean((np.array(probabilities) - labels) ** 2)
    )
    assert metrics["constant_error"] == pytest.approx(np.var(labels))
    assert (
        metrics["auc"] >= metrics["baseline_auc"] - 0.03
        and metrics["squared_error"] < metrics["constant_error"]
    )


def test_churn_model_predicts_holdout_month_without_leakage(
    spark, log, starts, tmp_path
):
    as_of = dt.date(2021, 1, 4)
    scores = collect_sorted_rows(score_churn(log, as_of, str(tmp_path)))
    expected = []
    for user, times in starts.items():
        days_ago = {(as_of - time.date()).days for time in times}
        if recent_days := days_ago & set(range(1, 29)):
            expected.append((user, min(recent_days), not days_ago & set(range(-27, 1))))
    assert [row[:3] for row in scores] == sort_rows(expected)
    _, idle_days, labels, risks = zip(*scores)
    assert_competitive_with_baselines(
        spark.read.parquet(f"{tmp_path}/quality").first(), risks, idle_days, labels
    )

    history_df = events_between(log, last=as_of - dt.timedelta(1)).repartition(5)
    assert [
        row[3]
        for row in collect_sorted_rows(score_churn(history_df, as_of, str(tmp_path)))
    ] == list(risks)


def test_propensity_model_scores_holdout_users_from_first_14_days_only(
    spark, log, log_rows, starts, tmp_path
):
    split_date = dt.date(2020, 7, 1)
    last_date = max(time for _, time in log_rows).date()
    scores = collect_sorted_rows(score_propensity(log, split_date, str(tmp_path)))
    expected = []
    for user, times in starts.items():
        first_date, day_offsets = times[0].date(), [
            (time.date() - times[0].date()).days for time in times
        ]
        reached_power_tier = (
            sum(day < 120 for day in day_offsets) >= 40
            if (last_date - first_date).days >= 119
            else None
        )
        if first_date >= split_date:
            expected.append(
                (
                    user,
                    first_date,
                    sum(day < 14 for day in day_offsets),
                    reached_power_tier,
                )
            )
    assert [row[:4] for row in scores] == sort_rows(expected)
    _, _, early_session_counts, labels, propensities = zip(
        *(row for row in scores if row[3] is not None)
    )
    assert_competitive_with_baselines(
        spark.read.parquet(f"{tmp_path}/quality").first(),
        propensities,
        early_session_counts,
        labels,
    )

    first_dates = {user: first_date for user, first_date, *_ in scores}
    truncated_events = [
        (user, time)
        for user, time in log_rows
        if (time.date() - first_dates.get(user, last_date)).days < 14
    ]
    rescored = collect_sorted_rows(
        score_propensity(
            create_events_df(spark, truncated_events), split_date, str(tmp_path)
        )
    )
    assert [row[4] for row in rescored] == [row[4] for row in scores]


def test_activity_clusters_are_compact_and_deterministic(spark, log, starts, tmp_path):
    rows = collect_sorted_rows(cluster_activity_profiles(log, str(tmp_path / "a")))
    assert [(user, n, segment is None) for user, n, segment, _ in rows] == sort_rows(
        (user, len(times), len(times) < 10) for user, times in starts.items()
    )
    users, _, segments, distances = map(
        np.array, zip(*(row for row in rows if row[2] is not None))
    )
    hourly_counts = np.array(
        [
            np.bincount([start.hour for start in starts[user]], minlength=24)
            for user in users
        ]
    )
    profiles = hourly_counts / hourly_counts.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        squared_distances[np.arange(len(users)), segments]
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.99
    assert distances.sum() <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()

    _, sizes, saved_centroids = zip(
        *collect_sorted_rows(spark.read.parquet(str(tmp_path / "a")))
    )
    assert list(sizes) == np.bincount(segments).tolist() and np.allclose(
        saved_centroids, centroids
    )
    rerun_df = cluster_activity_profiles(log.repartition(3), str(tmp_path / "b"))
    assert collect_sorted_rows(rerun_df.drop("distance")) == [row[:3] for row in rows]


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, log, log_rows, tmp_path
):
    as_of = dt.date(2021, 1, 18)
    report = {date: counts for date, *counts in brute_force.build_tier_report(log_rows)}
    observed = np.array([report[as_of + dt.timedelta(n)] for n in range(14)]).ravel()
    naive_forecasts = np.array(
        [report[as_of + dt.timedelta(n % 7 - 7)] for n in range(14)]
    ).ravel()
    _, _, actuals, forecasts = zip(
        *collect_sorted_rows(forecast_tiers(log, as_of, str(tmp_path)))
    )
    errors = (
        np.abs(forecasts - observed).sum(),
        np.abs(naive_forecasts - observed).sum(),
    )
    assert list(actuals) == observed.tolist() and errors[0] < errors[1]
    saved_errors = (
        spark.read.parquet(str(tmp_path))
        .agg(F.sum("forecast_error"), F.sum("last_week_error"))
        .first()
    )
    assert tuple(saved_errors) == pytest.approx(errors)

    history_df = events_between(log, last=as_of - dt.timedelta(1))
    assert [
        row[3]
        for row in collect_sorted_rows(forecast_tiers(history_df, as_of, str(tmp_path)))
    ] == list(forecasts)


def test_forecast_of_weekly_seasonality_is_robust_to_outage(spark):
    as_of = dt.date(2021, 1, 18)
    dates = [as_of + dt.timedelta(n) for n in range(-84, 14) if n != -2]
    report_df = create_df(
        spark,
        [(date, *[50 if date.weekday() > 4 else 100] * 3, 0) for date in dates],
        DAILY_SCHEMA,
    )
    actuals, forecasts = zip(
        *collect_sorted_rows(forecast_report(report_df, as_of), "actual", "forecast")
    )
    assert forecasts == pytest.approx(actuals, abs=0.01)


def test_forecast_uses_weekly_seasonality_from_older_history(spark):
    as_of = dt.date(2021, 1, 18)
    is_old_by_date = {as_of + dt.timedelta(n): n < -84 for n in range(-300, 0)}
    rows = [
        (date, 50 if is_old and date.weekday() == 6 else 100, 0, 0, 0)
        for date, is_old in is_old_by_date.items()
    ]
    forecast_df = forecast_report(
        create_df(spark, rows, DAILY_SCHEMA), as_of, days=7
    ).where("cohort_status = 'AU'")
    *other_days, sunday = (
        users for _, users in collect_sorted_rows(forecast_df, "date", "forecast")
    )
    assert 50 < sunday < 0.9 * min(other_days)


@pytest.mark.parametrize("model", ["states", "timeout", "rhythms", "classifier"])
def test_fit_raises_convergence_error_at_iteration_limit(spark, log, tmp_path, model):
    training_df = spark.range(99).selectExpr("id / 10 AS x", "id % 70 > 40 AS y")
    fit_model = {
        "states": lambda: learn_states(log, str(tmp_path), max_passes=2),
        "timeout": lambda: learn_timeout(log, max_steps=2),
        "rhythms": lambda: cluster_activity_profiles(
            log, str(tmp_path), restarts=1, max_steps=1
        ),
        "classifier": lambda: train_classifier(
            training_df, ["x"], "y", str(tmp_path), max_steps=1
        ),
    }[model]
    with pytest.raises(ConvergenceError):
        fit_model()
    assert not list(tmp_path.iterdir())


def test_device_clock_skew_does_not_add_idle_weeks(spark, tmp_path):
    events = [
        ("a", parse_utc("09:00"), parse_utc("09:00")),
        ("b", parse_utc("2099-01-01"), parse_utc("2020-03-09")),
    ]
    weeks = collect_sorted_rows(
        learn_states(create_events_df(spark, events), str(tmp_path)),
        "user_id",
        "week_start",
        "sessions",
    )
    assert weeks == [("a", dt.date(2020, 3, 2), 1), ("a", dt.date(2020, 3, 9), 0)]


def compute_gaps_ms(events):
    times_by_user_day = defaultdict(set)
    for user, time, *_ in events:
        if time:
            times_by_user_day[user, time.date()].add(
                brute_force.truncate_to_millis(time)
            )
    pairs = (
        pair
        for times in times_by_user_day.values()
        for pair in itertools.pairwise(sorted(times))
    )
    return sorted(
        (later - earlier) // dt.timedelta(milliseconds=1) for earlier, later in pairs
    )


def test_event_gaps_match_reference_implementation(spark):
    events = odd_tables.generate_event_log(random.Random(6))
    assert [
        gap
        for gap, in collect_sorted_rows(
            compute_event_gaps(create_events_df(spark, events))
        )
    ] == compute_gaps_ms(events)


def test_mixture_is_em_fixed_point_on_exact_gaps(log, log_rows):
    fit = learn_timeout(log).first()
    log_gaps = np.log(np.array(compute_gaps_ms(log_rows)) / 1000)

    def short_posterior(values):
        short_density = (
            fit.short_weight
            / fit.short_sd
            * np.exp(-(((values - fit.short_mean) / fit.short_sd) ** 2) / 2)
        )
        long_density = (
            (1 - fit.short_weight)
            / fit.long_sd
            * np.exp(-(((values - fit.long_mean) / fit.long_sd) ** 2) / 2)
        )
        return short_density / (short_density + long_density)

    refit_params = [short_posterior(log_gaps).mean()]
    for weights in (short_posterior(log_gaps), 1 - short_posterior(log_gaps)):
        mean = np.average(log_gaps, weights=weights)
        refit_params += [
            mean,
            np.sqrt(np.average((log_gaps - mean) ** 2, weights=weights)),
        ]
    assert fit.gaps == len(log_gaps) and list(fit[1:6]) == pytest.approx(
        refit_params, abs=1e-4
    )
    assert fit.short_mean < math.log(fit.timeout_seconds) < fit.long_mean
    assert short_posterior(math.log(fit.timeout_seconds)) == pytest.approx(0.5)


def test_mixture_is_not_fitted_with_too_few_distinct_long_gaps(spark):
    gap_seconds = [*range(1, 30), *range(1800, 1809), 1800]
    events = [
        (str(n), parse_utc("09:00") + dt.timedelta(seconds=s))
        for n, gap in enumerate(gap_seconds)
        for s in (0, gap)
    ]
    assert collect_sorted_rows(learn_timeout(create_events_df(spark, events))) == [
        (len(gap_seconds), *[None] * 6)
    ]


def test_hmm_recovers_simulated_states_for_holdout_users(spark):
    rng = np.random.default_rng(0)
    rates = np.array([[0.05, 0.02], [4, 2], [18, 30]])
    transitions = np.array([[0.9, 0.08, 0.02], [0.2, 0.7, 0.1], [0.05, 0.15, 0.8]])
    histories, true_states = [], []
    for user in range(600):
        path = [rng.integers(3)]
        for _ in range(rng.integers(0, 40)):
            path.append(rng.choice(3, p=transitions[path[-1]]))
        histories.append(
            (user, dt.date(2020, 3, 2), *rng.poisson(rates[path]).T.tolist())
        )
        true_states.append(path)
    model = fit_states(create_df(spark, histories[:500], HISTORY_SCHEMA), states=3)
    assert np.allclose(model.rates, rates, rtol=0.05, atol=0.02)
    assert np.allclose(model.transitions, transitions, atol=0.03)
    predictions = collect_sorted_rows(
        label_weeks(create_df(spark, histories[500:], HISTORY_SCHEMA), model)
    )
    assert (
        np.mean(
            np.array([row[4] for row in predictions])
            == np.concatenate(true_states[500:])
        )
        > 0.97
    )


def test_week_labels_match_brute_force_posteriors(spark):
    model = HiddenMarkovModel(
        np.array([0.3, 0.7]),
        np.array([[0.8, 0.2], [0.4, 0.6]]),
        np.array([[0.5, 0.2], [2.0, 1.5]]),
    )
    observations = np.array([[1, 0], [0, 0], [3, 1], [1, 1], [0, 0]])
    posteriors = np.zeros((5, 2))
    for path in map(list, itertools.product(range(2), repeat=5)):
        likelihood = (
            model.rates[path] ** observations * np.exp(-model.rates[path])
        ).prod()
        posteriors[range(5), path] += (
            model.initial[path[0]]
            * model.transitions[path[:-1], path[1:]].prod()
            * likelihood
        )
    posteriors /= posteriors.sum(axis=1, keepdims=True)
    rows = collect_sorted_rows(
        label_weeks(
            create_df(
                spark,
                [(None, dt.date(2020, 3, 2), *observations.T.tolist())],
                HISTORY_SCHEMA,
            ),
            model,
        )
    )
    assert [row[4] for row in rows] == posteriors.argmax(axis=1).tolist()
    assert [row[5] for row in rows] == pytest.approx(posteriors.max(axis=1), abs=1e-6)


def test_learn_states_labels_every_week_since_first_activity_and_saves_model(
    spark, tmp_path
):
    events = odd_tables.generate_event_log(random.Random(6))
    sessions = Counter()
    hours = Counter()
    for user, start, _, duration in brute_force.sessions(events):
        week = start.date() - dt.timedelta(start.weekday())
        sessions[user, week] += 1
        hours[user, week] += duration
    last_date = max(received_at for *_, received_at in events).date()
    user_weeks = {
        (user, week + dt.timedelta(n))
        for user, week in sessions
        for n in range(0, (last_date - week).days + 1, 7)
    }
    rows = collect_sorted_rows(
        learn_states(create_events_df(spark, events), str(tmp_path))
    )
    assert [row[:4] for row in rows] == sort_rows(
        (*key, sessions[key], hours[key]) for key in user_weeks
    )
    _, weekly_sessions, _, _, transitions = zip(
        *collect_sorted_rows(spark.read.parquet(str(tmp_path)))
    )
    assert list(weekly_sessions) == sorted(weekly_sessions) and np.allclose(
        np.sum(transitions, axis=1), 1
    )


@pytest.mark.parametrize(
    "command", ["learn timeout", "predict tiers --as-of 2020-06-01"]
)
def test_cli_runs_models_on_sampled_panel(spark, tmp_path, command):
    panel_dir = f"{tmp_path}/panel"
    output_dir = f"{tmp_path}/output"
    main(
        [
            "panel",
            "--log",
            f"{get_data_dir('sf0.01')}/user_events.parquet",
            "--output",
            panel_dir,
        ]
    )
    main([*command.split(), "--log", panel_dir, "--output", output_dir])
    assert not spark.read.parquet(f"{output_dir}/result").dropna().isEmpty()
