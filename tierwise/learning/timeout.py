"""Estimate the session inactivity timeout from the gaps between events.

Based on Halfaker et al., "User session identification based on strong regularities in inter-activity
time" (WWW 2015): the log-transformed gaps are modelled as a two-component Gaussian mixture.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lit, log

from tierwise.columns import DATE, USER
from tierwise.functions.clock import SECOND_MS, time_bucket
from tierwise.functions.runs import adjacent_gaps
from tierwise.learning.convergence import require_convergence
from tierwise.operators.running import TIME_BLOCK_MS
from tierwise.operators.sessions import collect_sorted_per_user, to_event_times

# Bin width in log-seconds. Gaps range from a millisecond to a day, so there are fewer than 19,000 bins.
_BIN_WIDTH = 0.001
_MIN_DISTINCT_GAPS = 10


class _Histogram(NamedTuple):
    """Per-bin initial component assignment, distinct and total gap counts, and moments in log-seconds."""

    short: np.ndarray
    distinct: np.ndarray
    gaps: np.ndarray
    mean: np.ndarray
    mean_square: np.ndarray


class _GaussianMixture(NamedTuple):
    """A two-component Gaussian mixture; each field is a column vector with one row per component."""

    weight: np.ndarray
    mean: np.ndarray
    sd: np.ndarray

    def log_densities(self, x: np.ndarray | float) -> np.ndarray:
        return np.log(self.weight / self.sd) - ((x - self.mean) / self.sd) ** 2 / 2


def compute_event_gaps(events: DataFrame) -> DataFrame:
    """Return one `gap_ms` row for each pair of consecutive distinct event timestamps per user and date."""
    bucketed_times = to_event_times(events).withColumn(
        "block", time_bucket(col("ms"), TIME_BLOCK_MS)
    )
    blocks = collect_sorted_per_user(
        bucketed_times, [DATE, "block"], "collect_set(ms)", "times"
    )
    block_bounds = blocks.selectExpr(
        USER, DATE, "times[0] AS first", "element_at(times, -1) AS last"
    )
    inter_block_gap = col("first") - lag("last").over(
        Window.partitionBy(USER, DATE).orderBy("first")
    )
    intra_block_gaps = blocks.selectExpr(f"explode({adjacent_gaps('times')}) AS gap_ms")
    return intra_block_gaps.unionByName(
        block_bounds.select(inter_block_gap.alias("gap_ms")).dropna()
    )


def learn_timeout(
    events: DataFrame, initial_split_seconds: int = 1800, max_steps: int = 500_000
) -> DataFrame:
    """Return one row with the number of `gaps`, the fitted mixture and its decision boundary as the timeout.

    Spark aggregates the gaps into a fine-grained histogram of exact moments in one pass.
    Expectation-maximisation (EM) then runs on that histogram, initialised by splitting at
    `initial_split_seconds`. If either side has too few distinct gaps, all columns except `gaps` are null.
    Raises `ConvergenceError` if the fit does not converge within `max_steps` iterations.
    """
    bins = _build_histogram(compute_event_gaps(events), initial_split_seconds)
    estimates = dict.fromkeys(
        (
            "short_weight",
            "short_mean",
            "short_sd",
            "long_mean",
            "long_sd",
            "timeout_seconds",
        )
    )
    if (
        min(bins.distinct[bins.short].sum(), bins.distinct[~bins.short].sum())
        >= _MIN_DISTINCT_GAPS
    ):
        mixture = _fit_mixture(bins, max_steps)
        estimates["short_weight"], _ = mixture.weight.ravel().tolist()
        estimates["short_mean"], estimates["long_mean"] = mixture.mean.ravel().tolist()
        estimates["short_sd"], estimates["long_sd"] = mixture.sd.ravel().tolist()
        estimates["timeout_seconds"] = _find_decision_boundary_seconds(mixture)
    return events.sparkSession.range(1, numPartitions=1).select(
        lit(int(bins.gaps.sum())).cast("bigint").alias("gaps"),
        *(lit(value).cast("double").alias(name) for name, value in estimates.items()),
    )


def _build_histogram(gaps: DataFrame, split_seconds: int) -> _Histogram:
    log_gap = log(col("gap_ms") / SECOND_MS)
    count = col("count")
    bins = (
        gaps.groupBy("gap_ms")
        .count()
        .groupBy(
            floor(log_gap / _BIN_WIDTH).alias("bin"),
            (col("gap_ms") < split_seconds * SECOND_MS).alias("short"),
        )
        .agg(
            F.count("*").alias("distinct"),
            F.sum(count).alias("gaps"),
            (F.sum(count * log_gap) / F.sum(count)).alias("mean"),
            (F.sum(count * log_gap * log_gap) / F.sum(count)).alias("mean_square"),
        )
        .toArrow()
        .sort_by("mean")
    )
    return _Histogram(*(bins[name].to_numpy() for name in _Histogram._fields))


def _fit_mixture(bins: _Histogram, max_steps: int) -> _GaussianMixture:
    """Fit the mixture with EM, starting from the initial split. Components are sorted by ascending mean."""
    responsibilities = np.array([bins.short, ~bins.short])
    prev_params = np.inf
    iteration, converged = 0, False
    while not converged and iteration < max_steps:
        weighted_counts = responsibilities * bins.gaps
        component_counts = weighted_counts.sum(axis=1, keepdims=True)
        mean = (weighted_counts * bins.mean).sum(
            axis=1, keepdims=True
        ) / component_counts
        variance = (weighted_counts * bins.mean_square).sum(
            axis=1, keepdims=True
        ) / component_counts - mean**2
        mixture = _GaussianMixture(
            component_counts / component_counts.sum(),
            mean,
            np.sqrt(np.maximum(variance, _BIN_WIDTH**2)),
        )
        iteration = iteration + 1
        converged = np.abs(np.array(mixture) - prev_params).max() < 1e-8
        prev_params = np.array(mixture)
        log_densities = mixture.log_densities(bins.mean)
        responsibilities = np.exp(log_densities - np.logaddexp(*log_densities))
    require_convergence("the mixture of gaps", iteration, converged)
    order = np.argsort(mixture.mean.ravel())
    return _GaussianMixture(*(param[order] for param in mixture))


def _find_decision_boundary_seconds(mixture: _GaussianMixture) -> float | None:
    """Bisect between the component means to find the gap where their weighted densities are equal, if any."""

    def is_short_more_likely(log_gap: float) -> bool:
        short_log_density, long_log_density = mixture.log_densities(log_gap).ravel()
        return short_log_density >= long_log_density

    low, high = mixture.mean.ravel()
    if not is_short_more_likely(low) or is_short_more_likely(high):
        return None
    while high - low > 1e-10:
        mid = (low + high) / 2
        low, high = (mid, high) if is_short_more_likely(mid) else (low, mid)
    return float(np.exp(low))
