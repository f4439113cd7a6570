"""Positive-unlabelled (PU) learning of a binary classifier.

Given ``prior``, the fraction of positives in the unlabelled set, the negative-class risk is the
risk of classifying all unlabelled examples as negative, minus ``prior`` times the risk of
classifying the positives as negative. This estimate is unbiased but can go below zero, which
encourages overfitting, so it is clipped at zero (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017).

Each pass aggregates all examples on the executors. Only fixed-size sums reach the driver.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, stddev_pop, zeroifnull

from careloom.llm.arrays import flatten_list_column
from careloom.llm.tasks import map_partitions

log = logging.getLogger(__name__)

# Ramp start points, in standard deviations from the positive-class mean. Each saturates at 2x.
_KNOTS = np.array([3.0, 6.0, 12.0])
_MIN_SPREAD = 0.003
_ODDNESS_BINS, _BINS_PER_RAMP = 64, 2
_STANDARD_ERRORS = 2.0

_SUM_SCHEMA = pa.schema(
    {"is_positive": pa.bool_(), "slot": pa.int32(), "total": pa.float64()}
)


@dataclass(frozen=True)
class RampFeatures:
    """Bounded model inputs that increase as a feature moves above or below the positives' range."""

    mean: np.ndarray
    spread: np.ndarray

    @property
    def size(self) -> int:
        """The number of model inputs, including the leading intercept term."""
        return 1 + 2 * len(self.mean) * len(_KNOTS)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        z_scores = (features - self.mean) / self.spread
        ramps = np.clip(np.hstack([z_scores, -z_scores])[:, :, None] / _KNOTS - 1, 0, 1)
        return np.hstack(
            [np.ones((len(features), 1)), ramps.reshape(-1, self.size - 1)]
        )


@dataclass(frozen=True)
class PuModel:
    """A fitted logistic model with its class prior and convergence status."""

    ramps: RampFeatures
    weights: np.ndarray
    prior: float
    n_passes: int
    converged: bool

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each feature row."""
        return _sigmoid((self.ramps(features) * self.weights).sum(axis=1))


class Risk(NamedTuple):
    """The value, gradient and Hessian of a risk function at a given weight vector."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_pu_model(
    examples: DataFrame,
    n_features: int,
    *,
    prior: float | None = None,
    penalty: float = 0.05,
    tolerance: float = 1e-5,
    max_passes: int = 100,
) -> PuModel:
    """Fit a model by minimising the non-negative risk over ``examples``.

    ``examples`` should be materialised and have ``features`` and ``is_positive`` columns. All
    rows, including the positives, form the unlabelled set. ``prior`` is estimated if omitted. If
    there are no positives, every predicted probability is 0.5. Fitting stops when a step's
    predicted improvement is below ``tolerance``; reaching ``max_passes`` first is logged and
    recorded in the model.
    """
    ramps, n_positives = _fit_ramps(examples, n_features)
    if not n_positives:
        return PuModel(ramps, np.zeros(ramps.size), 0.5, 0, True)
    if prior is None:
        histograms = _class_means(
            examples, lambda rows: _anomaly_histogram(ramps(rows))
        )
        prior = estimate_prior(*histograms, n_positives)

    def evaluate_risks(weights: np.ndarray) -> tuple[Risk, Risk]:
        means = _class_means(
            examples, lambda rows: compute_loss_sums(ramps(rows), weights)
        )
        return compute_pu_risks(*means, weights, prior, penalty / np.sqrt(n_positives))

    weights, n_passes, converged = minimise_max_risk(
        evaluate_risks, ramps.size, tolerance, max_passes
    )
    if not converged:
        log.warning("The quality model had not converged after %d passes", n_passes)
    # Round off floating-point noise from the summation order so that scores are reproducible.
    return PuModel(ramps, weights.round(6), prior, n_passes, converged)


def estimate_prior(
    positive_hist: np.ndarray, unlabelled_hist: np.ndarray, n_positives: int
) -> float:
    """Estimate the class prior from the positive and unlabelled anomaly score histograms.

    In a region containing only positives, the unlabelled mass is ``prior`` times the positive
    mass. This uses the purest region that is large enough for a reliable estimate (best-bin
    estimation, Garg et al., 2021). Overestimating the prior lets low-quality text through, while
    underestimating it only lowers all scores slightly, so the lower confidence bound is returned.
    """
    positive_cdf = np.cumsum(positive_hist)
    unlabelled_cdf = np.cumsum(unlabelled_hist)
    has_positives = positive_cdf > 0
    ratios = unlabelled_cdf[has_positives] / positive_cdf[has_positives]
    n_in_region = positive_cdf[has_positives] * n_positives
    margins = _STANDARD_ERRORS * np.sqrt(
        (n_positives - n_in_region + 1) / (n_in_region * n_positives)
    )
    best_bin = np.argmin(ratios + margins)
    return round(float(min(ratios[best_bin], 1) / (1 + margins[best_bin])), 9)


def compute_loss_sums(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the negative-label loss, inputs, gradient and Hessian over rows into one flat array."""
    logits = inputs @ weights
    probs = _sigmoid(logits)
    hessian = (inputs.T * (probs * (1 - probs))) @ inputs
    loss = np.logaddexp(0, logits).sum()
    return np.concatenate([[loss], inputs.sum(axis=0), probs @ inputs, hessian.ravel()])


def compute_pu_risks(
    positive_means: np.ndarray,
    unlabelled_means: np.ndarray,
    weights: np.ndarray,
    prior: float,
    ridge: float,
) -> tuple[Risk, Risk]:
    """The risk on the positives alone and the unbiased risk, from means of :func:`loss_sums`.

    They differ by the estimated risk on the negatives, so the larger of the two is the
    non-negative risk. With the logistic loss both are convex.
    """
    n_weights = len(weights)
    mean_positive_input = positive_means[1 : n_weights + 1]
    l2_penalties = np.full(n_weights, ridge)
    l2_penalties[0] /= 100

    def compute_risk(means: np.ndarray) -> Risk:
        (loss,), _, gradient, hessian = np.split(
            means, [1, n_weights + 1, 2 * n_weights + 1]
        )
        return Risk(
            loss
            - prior * mean_positive_input @ weights
            + l2_penalties @ weights**2 / 2,
            gradient - prior * mean_positive_input + l2_penalties * weights,
            hessian.reshape(n_weights, n_weights) + np.diag(l2_penalties),
        )

    return compute_risk(prior * positive_means), compute_risk(unlabelled_means)


def minimise_max_risk(
    evaluate_risks: Callable[[np.ndarray], tuple[Risk, Risk]],
    n_weights: int,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, int, bool]:
    """Minimise the maximum of two convex risks using damped Newton steps.

    Returns the weights, the number of passes and whether the optimisation converged.
    """
    weights = step = np.zeros(n_weights)
    current_risk = np.inf
    for n_passes in range(1, max_passes + 1):
        risks = evaluate_risks(weights + step)
        if (
            candidate_risk := max(risk.value for risk in risks)
        ) > current_risk + tolerance:
            step = step / 2
            continue
        weights = weights + step
        current_risk = candidate_risk
        step, predicted_risk = _newton_step(*risks)
        if current_risk - predicted_risk < tolerance:
            return weights + step, n_passes, True
    return weights, max_passes, False


def _newton_step(first: Risk, second: Risk) -> tuple[np.ndarray, float]:
    """Return the step that minimises the maximum of two quadratic models, and its predicted risk.

    Uses bisection on the weight of the models' convex combination.
    """
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        alpha = (low + high) / 2
        step = -np.linalg.solve(
            (1 - alpha) * first.hessian + alpha * second.hessian,
            (1 - alpha) * first.gradient + alpha * second.gradient,
        )
        predicted = [
            r.value + r.gradient @ step + step @ r.hessian @ step / 2
            for r in (first, second)
        ]
        low, high = (alpha, high) if predicted[1] > predicted[0] else (low, alpha)
    return step, max(predicted)


def _fit_ramps(examples: DataFrame, n_features: int) -> tuple[RampFeatures, int]:
    feature_cols = [col("features")[index] for index in range(n_features)]
    n_positives, means, stddevs = (
        examples.filter("is_positive")
        .agg(
            count("*"),
            array(*(zeroifnull(avg(column)) for column in feature_cols)),
            array(*(zeroifnull(stddev_pop(column)) for column in feature_cols)),
        )
        .first()
    )
    return (
        RampFeatures(np.round(means, 6), np.maximum(np.round(stddevs, 6), _MIN_SPREAD)),
        n_positives,
    )


def _anomaly_histogram(inputs: np.ndarray) -> np.ndarray:
    bins = np.minimum(inputs[:, 1:].sum(axis=1) * _BINS_PER_RAMP, _ODDNESS_BINS - 1)
    return np.bincount(bins.astype(int), minlength=_ODDNESS_BINS)


def _class_means(
    examples: DataFrame, sum_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Average the statistics summed by ``sum_fn`` over the positives and over all examples."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            features = flatten_list_column(batch["features"])[0].reshape(len(batch), -1)
            labels = batch["is_positive"].to_numpy(zero_copy_only=False)
            for label in (True, False):
                rows = features[labels == label]
                totals[label] = totals.get(label, 0.0) + np.append(
                    sum_fn(rows), len(rows)
                )
        for label, total in totals.items():
            slots = np.arange(len(total), dtype=np.int32)
            yield pa.record_batch(
                [np.full(len(total), label), slots, total], schema=_SUM_SCHEMA
            )

    partial_sums = map_partitions(
        examples.select("features", "is_positive"), sum_partition, _SUM_SCHEMA
    )
    class_sums = (
        partial_sums.groupBy("is_positive", "slot").agg(F.sum("total")).toArrow()
    )
    labels, slots, values = (column.to_numpy() for column in class_sums.columns)
    positive_sums = np.bincount(slots, values * labels)
    overall_sums = np.bincount(slots, values)
    return positive_sums[:-1] / positive_sums[-1], overall_sums[:-1] / overall_sums[-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
