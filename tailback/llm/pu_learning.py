"""Train a classifier from positive and unlabelled (PU) examples only.

Unlabelled data is a mixture of positives and negatives, and the positive fraction is the class
prior. The negative risk is therefore the loss on unlabelled data minus the prior times the loss on
positives. This estimate is unbiased but can go negative when a model overfits, so it is clamped at
zero (Kiryo et al., 2017). The prior comes from best-bin estimation (Garg et al., 2021).
"""

from dataclasses import dataclass

import numpy as np

_STEPS = 400
_LEARNING_RATE = 0.05
_NEWTON_STEPS = 10
_FOLDS = 5
_SIGNIFICANCE_LEVEL = 0.01


@dataclass(frozen=True)
class Scaling:
    """Transforms features into scaled deviations above and below the median of the positives."""

    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, positives: np.ndarray) -> "Scaling":
        return cls(np.median(positives, axis=0), 3 * positives.std(axis=0) + 0.01)

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the linear model's design matrix, with the intercept as the last column."""
        deviation = (features - self.centre) / self.spread
        magnitude = np.log1p(deviation**2)
        return np.column_stack(
            [
                magnitude * (deviation > 0),
                magnitude * (deviation < 0),
                np.ones(len(magnitude)),
            ]
        )


@dataclass(frozen=True)
class PuModel:
    scaling: Scaling
    weights: np.ndarray
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return scores in [0, 1], where higher means more likely positive."""
        return _sigmoid(self.scaling.design(features) @ self.weights)


def fit(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> PuModel:
    """Minimise the non-negative risk under the sigmoid loss, estimating ``prior`` if not given.

    If either input is empty, there is no evidence of negatives and every score is close to 1.
    """
    if not len(positives) or not len(unlabelled):
        n_features = positives.shape[1]
        return PuModel(
            Scaling(np.zeros(n_features), np.ones(n_features)),
            np.r_[np.zeros(2 * n_features), 10],
            1.0,
        )
    prior = estimate_prior(positives, unlabelled) if prior is None else prior
    scaling = Scaling.of(positives)
    positives = scaling.design(positives)
    unlabelled = scaling.design(unlabelled)
    logistic_weights = _fit_logistic_regression(positives, unlabelled)

    # The sigmoid loss is non-convex, so warm-start from the logistic fit, thresholded to match the prior.
    weights = logistic_weights.copy()
    weights[-1] -= np.quantile(unlabelled @ logistic_weights, 1 - prior)
    weight_decay = np.r_[np.full(len(weights) - 1, 0.1 / len(positives) + 1e-4), 0]
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        gradient = (
            risk_gradient(weights, positives, unlabelled, prior)
            + weight_decay * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        adam_update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * adam_update
    return PuModel(scaling, weights, prior)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive fraction of the unlabelled data, or return 1 given too few examples.

    Every example is scored out of fold. For a threshold that few negatives reach, the prior is the
    fraction of unlabelled examples reaching it divided by the fraction of positives reaching it.
    The threshold with the lowest upper confidence bound on this ratio is used.
    """
    if min(len(positives), len(unlabelled)) < _FOLDS:
        return 1.0
    samples = [
        Scaling.of(positives).design(sample) for sample in (positives, unlabelled)
    ]
    positive_scores, unlabelled_scores = scores = [
        np.empty(len(sample)) for sample in samples
    ]
    for fold in (slice(start, None, _FOLDS) for start in range(_FOLDS)):
        logistic_weights = _fit_logistic_regression(
            *(np.delete(sample, fold, axis=0) for sample in samples)
        )
        for sample, sample_scores in zip(samples, scores):
            sample_scores[fold] = sample[fold] @ logistic_weights
    thresholds = np.sort(positive_scores)
    positive_fraction = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unlabelled_fraction = 1 - np.searchsorted(
        np.sort(unlabelled_scores), thresholds
    ) / len(unlabelled_scores)
    error_margin = np.sqrt(np.log(4 / _SIGNIFICANCE_LEVEL) / 2) * (
        len(thresholds) ** -0.5 + len(unlabelled) ** -0.5
    )
    best_index = np.argmin((unlabelled_fraction + error_margin) / positive_fraction)
    return float(
        min(unlabelled_fraction[best_index] / positive_fraction[best_index], 1)
    )


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the unbiased risk, with the non-negative correction.

    If the negative risk is below 0, return its negated gradient instead, so descent increases it.
    """
    positive_scores = _sigmoid(positives @ weights)
    unlabelled_scores = _sigmoid(unlabelled @ weights)
    positive_grad = (
        prior * (positive_scores * (1 - positive_scores)) @ positives / len(positives)
    )
    unlabelled_grad = (
        (unlabelled_scores * (1 - unlabelled_scores)) @ unlabelled / len(unlabelled)
    )
    negative_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
    negative_grad = unlabelled_grad - positive_grad
    return negative_grad - positive_grad if negative_risk >= 0 else -negative_grad


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Fit a positive-vs-unlabelled logistic regression, which preserves the true class ranking."""
    inputs = np.vstack([positives, unlabelled])
    is_positive = np.arange(len(inputs)) < len(positives)
    weights = np.zeros(inputs.shape[1])
    ridge = 5 + 0.002 * len(inputs)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(inputs @ weights)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + ridge * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, (probs - is_positive) @ inputs + ridge * weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
