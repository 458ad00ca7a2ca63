"""Predict the propensity of new users to become power users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit, log1p, when

from tierwise.columns import DATE, USER
from tierwise.learning.classifier import (
    report_evaluation_metrics,
    train_classifier,
    predict_probability,
)
from tierwise.operators.sessions import sessionize
from tierwise.operators.totals import daily_user_totals
from tierwise.rules import DEFAULT_TIER_RULE, TierRule
from tierwise.runtime import checkpoint


def score_propensity(
    events: DataFrame,
    split_date: dt.date,
    output_root: str,
    early_days: int = 14,
    outcome_days: int = 120,
    rule: TierRule = DEFAULT_TIER_RULE,
) -> DataFrame:
    """Score users' `propensity` to reach the power tier within `outcome_days`, using their first `early_days`.

    Users first seen before `split_date` form the training set and all others are scored. `became_power`
    is null if the event log ends before the user's outcome window does. The model and its evaluation
    metrics on the scored users are written to `model` and `quality` under `output_root`.
    """
    rule.require_lifetime()
    day = col("day")

    def sum_over_days(first_day: int, last_day: int, value: Column) -> Column:
        return F.sum(when(day.between(first_day, last_day), value).otherwise(0))

    sessions = col("sessions")
    features = {
        "log_sessions": log1p(sum_over_days(1, early_days, sessions)),
        "log_later_sessions": log1p(
            sum_over_days(early_days // 2 + 1, early_days, sessions)
        ),
        "log_active_days": log1p(sum_over_days(1, early_days, lit(1))),
        "log_hours": log1p(sum_over_days(1, early_days, col("hours"))),
        "last_seen": F.max(when(day <= early_days, day)) / early_days,
    }
    users = checkpoint(
        daily_user_totals(sessionize(events, rule.span_hours))
        .withColumn(
            "day", datediff(DATE, F.min(DATE).over(Window.partitionBy(USER))) + 1
        )
        .groupBy(USER)
        .agg(
            F.min(DATE).alias("first_date"),
            F.max(DATE).alias("last_date"),
            sum_over_days(1, early_days, sessions).cast("int").alias("early_sessions"),
            (sum_over_days(1, outcome_days, sessions) >= rule.power_sessions).alias(
                "reached"
            ),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )

    def is_outcome_known(cohort: DataFrame) -> Column:
        return date_add("first_date", outcome_days - 1) <= lit(
            cohort.agg(F.max("last_date")).first()[0]
        )

    # Derive the log's end date from training users only, so scored users cannot leak into the model.
    train_users = users.where(col("first_date") < split_date)
    train_classifier(
        train_users.where(is_outcome_known(train_users)),
        list(features),
        "reached",
        f"{output_root}/model",
    )
    holdout_users = users.where(col("first_date") >= split_date).withColumn(
        "became_power", when(is_outcome_known(users), col("reached"))
    )
    scores = predict_probability(holdout_users, f"{output_root}/model", "propensity")
    report_evaluation_metrics(
        scores,
        "became_power",
        "propensity",
        baseline="early_sessions",
        path=f"{output_root}/quality",
    )
    return scores.select(
        USER, "first_date", "early_sessions", "became_power", "propensity"
    )
