"""Learn engagement states from weekly usage with a hidden Markov model, instead of setting thresholds.

Each user is in one hidden state per week, from their first week through the current one. Each state has
Poisson emission rates for sessions and hours. The model is fitted with Baum-Welch (Rabiner, "A tutorial
on hidden Markov models", 1989): in every iteration, each task computes expected counts for its users
and Spark sums them. Only these few dozen sums are collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_repeat,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    zip_with,
)

from tierwise.columns import DATE, HOURS, USER
from tierwise.functions.clock import period_start
from tierwise.learning.convergence import require_convergence
from tierwise.operators.dates import events_between, last_arrival_date
from tierwise.operators.sessions import sessionize
from tierwise.runtime import checkpoint
from tierwise.sources.tables import save_table

_MEASURES = ("sessions", "hours")

# Added to every expected count, so that no probability or rate becomes exactly zero.
_SMOOTHING = 1e-3

logger = logging.getLogger(__name__)


class HiddenMarkovModel(NamedTuple):
    """Initial probabilities, transition matrix and weekly (sessions, hours) emission rates per state."""

    initial: np.ndarray
    transitions: np.ndarray
    rates: np.ndarray


def learn_states(
    events: DataFrame,
    model_path: str,
    states: int = 4,
    max_passes: int = 1_000,
    tolerance: float = 1e-4,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Return one row per user-week with `sessions`, `hours`, the most likely `state` and its `probability`.

    States are numbered from least to most active. Each row also includes its state's parameters:
    the weekly rates `typical_sessions` and `typical_hours`, and the self-transition probability
    `stay_probability`. The full model is written to `model_path`, one row per state.

    Weeks run through `as_of`, which defaults to the last arrival date; events dated later are ignored.
    """
    histories = checkpoint(
        build_weekly_histories(events, as_of or last_arrival_date(events))
    )
    model = fit_states(histories, states, max_passes, tolerance)
    model_table = pa.table(
        {
            "state": pa.array(range(states), pa.int32()),
            "typical_sessions": model.rates[:, 0].tolist(),
            "typical_hours": model.rates[:, 1].tolist(),
            "first_week_probability": model.initial.tolist(),
            "next_state_probabilities": model.transitions.tolist(),
        }
    )
    save_table(events.sparkSession.createDataFrame(model_table).coalesce(1), model_path)
    state_params = {
        "typical_sessions": model.rates[:, 0],
        "typical_hours": model.rates[:, 1],
        "stay_probability": model.transitions.diagonal(),
    }
    return label_weeks(histories, model).withColumns(
        {
            name: lit(values.round(6).tolist())[col("state")]
            for name, values in state_params.items()
        }
    )


def build_weekly_histories(events: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Return each user's `first_week` and zero-filled weekly `sessions` and `hours` arrays from that week on."""
    first_week = col("weeks")[0]["week"]
    next_weeks = array_append(
        F.slice("weeks.week", 2, size("weeks")), date_add("last_week", 7)
    )

    def fill_missing_weeks(measure: str) -> Column:
        def pad_with_zeros(active_week: Column, next_week: Column) -> Column:
            idle_weeks = (datediff(next_week, active_week["week"]) / 7).cast("int") - 1
            return array_prepend(array_repeat(lit(0), idle_weeks), active_week[measure])

        return flatten(zip_with("weeks", next_weeks, pad_with_zeros)).alias(measure)

    return (
        sessionize(events_between(events, last=as_of))
        .groupBy(USER, period_start(DATE, "week").alias("week"))
        .agg(
            count("*").cast("int").alias("sessions"),
            F.sum(HOURS).cast("int").alias("hours"),
        )
        .groupBy(USER)
        .agg(sort_array(collect_list(struct("week", *_MEASURES))).alias("weeks"))
        .withColumn("last_week", period_start(lit(as_of), "week"))
        .select(
            USER, first_week.alias("first_week"), *map(fill_missing_weeks, _MEASURES)
        )
    )


def fit_states(
    histories: DataFrame,
    states: int = 4,
    max_passes: int = 1_000,
    tolerance: float = 1e-4,
) -> HiddenMarkovModel:
    """Fit the model, iterating until the log-likelihood per user-week improves by less than `tolerance`.

    Raises `ConvergenceError` if the fit does not converge within `max_passes` iterations.
    """
    if states < 2:
        raise ValueError(f"need at least 2 states, not {states}")
    # Initialise with rates ranging from inactive to two sessions a day, and high self-transition probabilities.
    model = HiddenMarkovModel(
        np.full(states, 1 / states),
        0.9 * np.eye(states) + 0.1 / states,
        np.outer(np.r_[0.02, np.geomspace(1, 14, states - 1)], np.ones(len(_MEASURES))),
    )
    prev_log_likelihood = -np.inf
    iteration = 0
    converged = False
    while not converged and iteration < max_passes:
        iteration, counts = iteration + 1, _sum_expected_counts(histories, model)
        if not counts:
            return model
        log_likelihood = counts.pop("log_likelihood").item() / counts["weeks"].sum()
        logger.info(
            "pass %d: log-likelihood per user-week %.5f, up to a constant",
            iteration,
            log_likelihood,
        )
        counts = {
            name: values.reshape(states, -1) + _SMOOTHING
            for name, values in counts.items()
        }
        model = HiddenMarkovModel(
            initial=counts["first_weeks"].ravel() / counts["first_weeks"].sum(),
            transitions=counts["moves"] / counts["moves"].sum(axis=1, keepdims=True),
            rates=counts["usage"] / counts["weeks"],
        )
        prev_log_likelihood, converged = (
            log_likelihood,
            log_likelihood - prev_log_likelihood < tolerance,
        )
    require_convergence("the state model", iteration, converged)
    order = np.argsort(model.rates[:, 0])
    return HiddenMarkovModel(
        model.initial[order],
        model.transitions[np.ix_(order, order)],
        model.rates[order],
    )


def label_weeks(histories: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Label each week from `build_weekly_histories` with its most likely state given the user's full history."""
    user_type = histories.schema[USER].dataType.simpleString()
    schema = f"{USER} {user_type}, first_week date, week_no int, sessions int, hours int, state int, probability double"
    return histories.mapInArrow(partial(_label_batches, model=model), schema).select(
        USER,
        date_add("first_week", col("week_no") * 7).alias("week_start"),
        *_MEASURES,
        "state",
        F.round("probability", 6).alias("probability"),
    )


def _sum_expected_counts(
    histories: DataFrame, model: HiddenMarkovModel
) -> dict[str, np.ndarray]:
    batch_counts = histories.select(*_MEASURES).mapInArrow(
        partial(_compute_expected_counts, model=model),
        "name string, values array<double>",
    )
    sums = (
        batch_counts.select("name", posexplode("values"))
        .groupBy("name", "pos")
        .sum("col")
        .collect()
    )
    return {
        name: np.array([total for *_, total in rows])
        for name, rows in groupby(sorted(sums), itemgetter(0))
    }


class _InferenceResult(NamedTuple):
    """A batch of histories flattened to one row per user-week, with its forward-backward results."""

    starts: np.ndarray
    usage: np.ndarray
    beliefs: np.ndarray
    moves: np.ndarray
    log_likelihood: float


def _run_forward_backward(
    batch: pa.RecordBatch, model: HiddenMarkovModel
) -> _InferenceResult:
    """Run the forward-backward algorithm week by week, vectorised across all users in the batch."""
    lengths = batch["sessions"].value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    usage = np.column_stack(
        [batch[name].flatten().to_numpy() for name in _MEASURES]
    ).astype(float)
    log_emissions = usage @ np.log(model.rates).T - model.rates.sum(axis=1)
    max_log_emission = log_emissions.max(axis=1, keepdims=True)
    emissions = np.exp(log_emissions - max_log_emission)

    rows_by_week = [starts[lengths > week] + week for week in range(lengths.max())]
    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    scale = np.empty_like(max_log_emission)
    for week, rows in enumerate(rows_by_week):
        joint = (
            forward[rows - 1] @ model.transitions if week else model.initial
        ) * emissions[rows]
        scale[rows] = joint.sum(axis=1, keepdims=True)
        forward[rows] = joint / scale[rows]
    transition_counts = np.zeros_like(model.transitions)
    for rows in reversed(rows_by_week[1:]):
        weighted_backward = emissions[rows] * backward[rows] / scale[rows]
        backward[rows - 1] = weighted_backward @ model.transitions.T
        transition_counts += forward[rows - 1].T @ weighted_backward * model.transitions
    return _InferenceResult(
        starts,
        usage,
        forward * backward,
        transition_counts,
        (np.log(scale) + max_log_emission).sum(),
    )


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inference = _run_forward_backward(batch, model)
        counts = {
            "log_likelihood": inference.log_likelihood,
            "first_weeks": inference.beliefs[inference.starts].sum(axis=0),
            "weeks": inference.beliefs.sum(axis=0),
            "moves": inference.moves,
            "usage": inference.beliefs.T @ inference.usage,
        }
        yield pa.record_batch(
            {
                "name": list(counts),
                "values": [np.ravel(values) for values in counts.values()],
            }
        )


def _label_batches(
    batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        inference = _run_forward_backward(batch, model)
        user_indices = batch["sessions"].value_parent_indices().to_numpy()
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(user_indices)
                    for name in (USER, "first_week")
                },
                "week_no": (
                    np.arange(len(user_indices)) - inference.starts[user_indices]
                ).astype(np.int32),
                **{name: batch[name].flatten() for name in _MEASURES},
                "state": inference.beliefs.argmax(axis=1).astype(np.int32),
                "probability": inference.beliefs.max(axis=1),
            }
        )
