"""Queries that train a model on the event log. Each stores the model or its metrics alongside the result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tierwise.learning.churn import score_churn
from tierwise.learning.forecast import forecast_tiers
from tierwise.learning.propensity import score_propensity
from tierwise.learning.rhythms import cluster_activity_profiles
from tierwise.learning.states import learn_states
from tierwise.learning.timeout import learn_timeout
from tierwise.runtime import new_scratch_path
from tierwise.sources.tables import load_table


def churn_risk_scores(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2021, 1, 4)
) -> DataFrame:
    """Score the risk that users active in the four weeks before `as_of` are inactive for the next four."""
    return score_churn(
        load_table(spark, data_dir, "user_events"),
        as_of,
        new_scratch_path(spark, "churn"),
    )


def power_user_propensity(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2020, 7, 1)
) -> DataFrame:
    """Score power-user propensity for users first seen on or after `as_of`, based on their first two weeks."""
    return score_propensity(
        load_table(spark, data_dir, "user_events"),
        as_of,
        new_scratch_path(spark, "propensity"),
    )


def daily_tier_forecast(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2021, 1, 18)
) -> DataFrame:
    """Forecast the daily tier report for the two weeks from `as_of` and return it with the actuals."""
    return forecast_tiers(
        load_table(spark, data_dir, "user_events"),
        as_of,
        new_scratch_path(spark, "forecast-error"),
    )


def usage_rhythm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by the times of day at which they start sessions."""
    return cluster_activity_profiles(
        load_table(spark, data_dir, "user_events"),
        new_scratch_path(spark, "rhythm-segments"),
    )


def learned_session_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the inactivity timeout from inter-event gaps, to inform the choice of session rule."""
    return learn_timeout(load_table(spark, data_dir, "user_events"))


def learned_engagement_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user-week with one of four engagement states learned from sessions and hours."""
    return learn_states(
        load_table(spark, data_dir, "user_events"),
        new_scratch_path(spark, "engagement-states"),
    )
