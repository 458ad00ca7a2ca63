"""Predict churn risk for recently active users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from tierwise.columns import DATE, USER
from tierwise.learning.classifier import (
    report_evaluation_metrics,
    train_classifier,
    predict_probability,
)
from tierwise.operators.dates import events_between
from tierwise.operators.sessions import sessionize
from tierwise.operators.totals import daily_user_totals
from tierwise.runtime import checkpoint

_LOOKBACKS_DAYS = (7, 14, 28, 56, 112)


def score_churn(
    events: DataFrame,
    as_of: dt.date,
    output_root: str,
    horizon_days: int = 28,
    training_periods: int = 6,
) -> DataFrame:
    """Score the churn `risk` of users who were active in the `horizon_days` before `as_of`.

    A user churns if they have no activity in the `horizon_days` starting at `as_of`. The model is
    trained on snapshots from one to `training_periods` horizons earlier, whose labels are all known
    by `as_of`. Later events only affect `lapsed`, the evaluation label. The model and its evaluation
    metrics are written to `model` and `quality` under `output_root`.
    """
    features = _build_features()
    snapshots = checkpoint(
        _build_snapshots(events, as_of, horizon_days, training_periods).withColumns(
            features
        )
    )
    train_classifier(
        snapshots.where("periods_ago > 0"),
        list(features),
        "lapsed",
        f"{output_root}/model",
    )
    scores = predict_probability(
        snapshots.where("periods_ago = 0"), f"{output_root}/model", "risk"
    )
    report_evaluation_metrics(
        scores, "lapsed", "risk", baseline="idle_days", path=f"{output_root}/quality"
    )
    return scores.select(USER, "idle_days", "lapsed", "risk")


def _build_snapshots(
    events: DataFrame, as_of: dt.date, horizon_days: int, periods: int
) -> DataFrame:
    """Build point-in-time aggregates and a churn label per recently active user and cutoff date."""
    age = col("age")

    def lookback_sum(days: int, value: Column) -> Column:
        return F.sum(when(age.between(1, days), value).otherwise(0))

    return (
        daily_user_totals(
            sessionize(
                events_between(events, last=as_of + dt.timedelta(horizon_days - 1))
            )
        )
        .withColumn("periods_ago", explode(lit(list(range(periods + 1)))))
        .withColumn(
            "age", datediff(lit(as_of), DATE) - col("periods_ago") * horizon_days
        )
        .where(age > -horizon_days)
        .groupBy(USER, "periods_ago")
        .agg(
            (F.min(age) > 0).alias("lapsed"),
            F.min(when(age > 0, age)).alias("idle_days"),
            least(F.max(age), lit(_LOOKBACKS_DAYS[-1])).alias("known_days"),
            lookback_sum(horizon_days, col("sessions")).alias("sessions"),
            lookback_sum(horizon_days, col("hours")).alias("hours"),
            *(
                lookback_sum(days, lit(1)).alias(f"active_{days}")
                for days in _LOOKBACKS_DAYS
            ),
        )
        .where(col("idle_days") <= horizon_days)
    )


def _build_features() -> dict[str, Column]:
    idle_days = col("idle_days")
    # Scale by visit frequency: an inactive week is a stronger churn signal for a daily user than a monthly one.
    visits_per_day = col(f"active_{_LOOKBACKS_DAYS[-1]}") / (
        greatest(col("known_days") - idle_days, lit(0)) + 8
    )
    numeric_cols = (
        "idle_days",
        "known_days",
        "sessions",
        "hours",
        *(f"active_{days}" for days in _LOOKBACKS_DAYS),
    )
    return {
        "missed_visits": log1p((idle_days - 1) * visits_per_day),
        **{f"log_{name}": log1p(name) for name in numeric_cols},
    }
