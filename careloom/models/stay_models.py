"""Readmission and length-of-stay models, trained on past stays and evaluated on later ones.

Both are L2-regularised linear models with one coefficient per category. Categories unseen in
training are ignored, and each iteration is a single aggregation over the data. Training stops when
the loss improves by less than ``tolerance``, and the metrics report whether it converged within
``max_iterations``.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, greatest, lit, log1p, median

from careloom.analytics.stays import with_next_admission
from careloom.extracts.stays import STAY_KEY
from careloom.models.features import (
    ADMISSION_FEATURES,
    DISCHARGE_FEATURES,
    fit_category_encoder,
    with_features,
)
from careloom.schemas import DOUBLE, literal_table, schema_of
from careloom.scratch import checkpoint

log = logging.getLogger(__name__)

READMISSION_DAYS = 30
TOLERANCE = 1e-4
MAX_ITERATIONS = 1000

# L2 penalty on the summed loss. It does not scale with the row count, so it shrinks the
# coefficients of rare categories and barely affects frequent ones.
_REGULARIZATION = 10.0


@dataclass(frozen=True)
class FitResult:
    """A model's predictions on held-out stays and its evaluation metrics."""

    scores: DataFrame
    quality: dict[str, float | None]


def fit_readmission_risk(
    stays: DataFrame,
    rum: DataFrame,
    diag: DataFrame,
    *,
    score_from: date,
    model_path: str,
    **stopping: float,
) -> FitResult:
    """Fit the readmission model and score stays that end on or after ``score_from``.

    Training data ends one follow-up period before that date to prevent label leakage. Scoring
    ends one follow-up period before the last admission, because later outcomes are right-censored.
    """
    follow_up = timedelta(READMISSION_DAYS)
    (last_admission,) = stays.agg(F.max("start_date")).first()
    outcomes = with_next_admission(stays, within_days=READMISSION_DAYS)
    rows = checkpoint(with_features(outcomes, stays, rum, diag))
    end_date = col("end_date")
    label = col("readmitted").cast("double")
    train_df = rows.filter(end_date < score_from - follow_up)
    model, convergence = _fit(
        LogisticRegression, train_df, DISCHARGE_FEATURES, label, model_path, **stopping
    )

    test_df = rows.filter(
        end_date.between(score_from, (last_admission or score_from) - follow_up)
    )
    risk = vector_to_array(col("probability"))[1].alias("risk")
    scores = checkpoint(model.transform(test_df).select(*STAY_KEY, "readmitted", risk))
    metrics = _compute_metrics(
        scores, readmitted_share=avg(label), mean_risk=avg("risk")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    has_both_classes = metrics["readmitted_share"] not in (None, 0, 1)
    metrics["area_under_roc"] = (
        evaluator.evaluate(scores.withColumn("label", label))
        if has_both_classes
        else None
    )
    return FitResult(scores, metrics | convergence)


def fit_length_of_stay(
    stays: DataFrame,
    rum: DataFrame,
    diag: DataFrame,
    *,
    score_from: date,
    model_path: str,
    **stopping: float,
) -> FitResult:
    """Fit the length-of-stay model and score stays that start on or after ``score_from``.

    The target is log-transformed so that outliers, such as stays whose dates are off by a year,
    do not inflate every prediction.
    """
    rows = checkpoint(with_features(stays, stays, rum, diag))
    train_df = rows.filter(col("end_date") < score_from)
    label = log1p("nights")
    model, convergence = _fit(
        LinearRegression, train_df, ADMISSION_FEATURES, label, model_path, **stopping
    )

    predicted_nights = greatest(expm1("prediction"), lit(0.0)).alias("predicted_nights")
    test_df = rows.filter(col("start_date") >= score_from)
    scores = checkpoint(
        model.transform(test_df).select(*STAY_KEY, "nights", predicted_nights)
    )
    (median_nights,) = train_df.agg(median("nights")).first()
    metrics = _compute_metrics(
        scores,
        mean_absolute_error=avg(F.abs(col("nights") - col("predicted_nights"))),
        error_of_median=avg(F.abs(col("nights") - lit(median_nights))),
    )
    return FitResult(scores, metrics | convergence)


def _fit(
    estimator_cls: type[LogisticRegression | LinearRegression],
    rows: DataFrame,
    features: Sequence[str],
    label: Column,
    model_path: str,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[PipelineModel, dict[str, float]]:
    """Fit a model, save it to a new directory and reload it so scoring uses the saved model."""
    # A constant token on every row keeps the vocabulary non-empty even without training data.
    tokens_sql = ", ".join(["'stay'", *(f"'{name}=' || {name}" for name in features)])
    tokenizer = SQLTransformer(
        statement=f"SELECT *, array_compact(array({tokens_sql})) AS categories FROM __THIS__"
    )
    # Two examples with null features act as a prior. They keep the fit well-defined when a site's
    # training data is empty or has a single label value.
    prior = literal_table(rows.sparkSession, [(0.0,), (1.0,)], schema_of(label=DOUBLE))
    train_df = rows.select(*features, label.alias("label")).unionByName(
        prior.coalesce(1), allowMissingColumns=True
    )
    train_df = tokenizer.transform(train_df)
    encoder = fit_category_encoder(train_df, "categories", "features")
    estimator = estimator_cls(
        regParam=_REGULARIZATION / train_df.count(),
        standardization=False,
        tol=tolerance,
        maxIter=max_iterations,
    )
    if estimator_cls is LinearRegression:
        # The default solver collects a Gram matrix, quadratic in the categories, from every task.
        estimator.setSolver("l-bfgs")
    model = estimator.fit(encoder.transform(train_df))
    n_iterations = model.summary.totalIterations
    if not (converged := n_iterations < max_iterations):
        log.warning("The model had not converged after %d iterations", n_iterations)
    PipelineModel([tokenizer, encoder, model]).save(model_path)
    convergence = {"n_iterations": float(n_iterations), "converged": float(converged)}
    return PipelineModel.load(model_path), convergence


def _compute_metrics(scores: DataFrame, **metrics: Column) -> dict[str, float | None]:
    agg_exprs = (metric.alias(name) for name, metric in metrics.items())
    return (
        scores.agg(count("*").cast("double").alias("n_stays"), *agg_exprs)
        .first()
        .asDict()
    )
