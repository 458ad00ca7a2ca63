"""Train, save and evaluate a binary classifier."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, var_pop

from tierwise.learning.convergence import require_convergence
from tierwise.operators.running import running_sums
from tierwise.sources.tables import save_table

# Round probabilities to this many decimal places; further digits depend on task completion order.
SCORE_DIGITS = 6

# L2 penalty on the summed log-likelihood. It stabilises small samples and has little effect on large ones.
_L2_PENALTY = 10

logger = logging.getLogger(__name__)


def train_classifier(
    train_df: DataFrame,
    feature_cols: list[str],
    label_col: str,
    model_path: str,
    max_steps: int = 200,
) -> None:
    """Fit an L2-regularised logistic regression to the boolean `label_col` and save it to `model_path`.

    Features should be on a similar scale. Newton's method needs only a few passes over the data.
    One low-weight synthetic row is added per class, so single-class or empty training data still
    produces a model, although an uninformative one. Raises `ConvergenceError` if the fit reaches
    `max_steps` iterations.
    """
    labeled_df = train_df.select(
        *feature_cols,
        col(label_col).cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in feature_cols),
        col("id").cast("double").alias("label"),
        lit(0.1).alias("weight"),
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=_L2_PENALTY / (train_df.count() + 1),
        tol=1e-5,
        maxIter=max_steps,
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            regression,
        ]
    )
    model = pipeline.fit(labeled_df.unionByName(prior_df))
    iterations = model.stages[-1].summary.numIterations
    require_convergence(f"the model of {label_col}", iterations, iterations < max_steps)
    model.write().overwrite().save(model_path)


def predict_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Score `df` with the model saved at `model_path`, adding the predicted probability as `output_col`."""
    predictions = PipelineModel.load(model_path).transform(df)
    return predictions.select(
        *df.columns, F.round("prediction", SCORE_DIGITS).alias(output_col)
    )


def report_evaluation_metrics(
    predictions: DataFrame,
    label_col: str,
    probability_col: str,
    baseline: str,
    path: str,
) -> None:
    """Log and save one row of metrics comparing `probability_col` with naive baselines on labeled rows.

    `auc` and `baseline_auc` are the exact ROC AUCs of the model and the `baseline` column.
    `squared_error` (the Brier score) should be below `constant_error`, the error of the best
    constant prediction.
    """
    labeled_df = predictions.dropna(subset=label_col).withColumn(
        "truth", col(label_col).cast("double")
    )
    error_metrics = labeled_df.agg(
        count("*").alias("users"),
        count_if(label_col).alias("positives"),
        avg((col(probability_col) - col("truth")) ** 2).alias("squared_error"),
        var_pop("truth").alias("constant_error"),
    )
    auc_metrics = {
        "auc": _area_under_roc(labeled_df, probability_col),
        "baseline_auc": _area_under_roc(labeled_df, baseline),
    }
    metrics = save_table(error_metrics.withColumns(auc_metrics), path).first()
    logger.info(
        "quality of %s on held-out users: %s", probability_col, metrics.asDict()
    )


def _area_under_roc(labeled_df: DataFrame, score_col: str) -> Column:
    """Return the ROC AUC as a scalar subquery, giving half credit to tied positive-negative pairs."""
    score_bin = (
        F.round(col(score_col) * 10.0**SCORE_DIGITS).cast("bigint").alias("level")
    )
    histogram = labeled_df.groupBy(score_bin).agg(
        F.sum("truth").alias("yes"), F.sum(1 - col("truth")).alias("no")
    )
    auc_contribution = expr(
        "try_divide(yes * (no_before + no / 2), yes_overall * no_overall)"
    )
    return (
        running_sums(histogram, [], "level", ["yes", "no"], block_width=10_000)
        .agg(F.sum(auc_contribution))
        .scalar()
    )
