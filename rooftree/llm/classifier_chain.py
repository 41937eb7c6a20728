"""A chain of sparse logistic models (Read et al., "Classifier Chains for Multi-label Classification", 2011).

Each model uses the probabilities predicted by earlier models as extra features. Training uses out-of-fold predictions,
so later models weight earlier ones by their performance on unseen texts rather than on memorized training data.
"""

from collections.abc import Callable, Sequence
from math import copysign
from typing import NamedTuple

import numpy as np

# L1 and L2 regularization strengths. The L1 penalty keeps most weights at zero.
LASSO, RIDGE = 0.5, 0.1

MAX_SWEEPS = 60
TOLERANCE = 1e-2

# Interval, in sweeps, at which zero weights are revisited.
FULL_SWEEP_INTERVAL = 10


class Input(NamedTuple):
    """A sparse feature column: the unique row indices of its nonzero entries and their values.

    `owes` holds the folds whose labels led to the feature's selection. Using it to predict them would leak labels.
    """

    rows: np.ndarray
    values: np.ndarray
    owes: frozenset[int] = frozenset()

    @classmethod
    def dense(cls, values: np.ndarray) -> "Input":
        return cls(np.arange(len(values)), values)


# Maps per-row residuals to additional candidate features. Returns none once no other could get a nonzero weight.
InputProvider = Callable[[np.ndarray], Sequence[Input]]


class ChainLink(NamedTuple):
    """A linear model whose trailing weights apply to the probabilities from the preceding links."""

    bias: float
    weights: np.ndarray

    def predict(self, features: Sequence[Input], num_rows: int) -> np.ndarray:
        margins = np.full(num_rows, self.bias)
        for column in np.flatnonzero(self.weights):
            margins[features[column].rows] += (
                self.weights[column] * features[column].values
            )
        return _sigmoid(margins)


def fit_chain(
    features: Sequence[Input],
    labels: np.ndarray,
    folds: np.ndarray,
    provider: InputProvider | None = None,
) -> list[ChainLink]:
    """Fit one link per column of `labels`, whose values are 0, 1, or NaN for a missing label.

    In each link, the weights for `features` are followed by those for all features added by `provider`, in order.
    """
    features, links, chained_indices = list(features), [], []

    def fetch_features(residuals: np.ndarray) -> Sequence[Input]:
        new_features = provider(residuals) if provider else []
        features.extend(new_features)
        return new_features

    for targets in labels.T:
        links.append(fit_link(features, targets, fetch_features))
        if len(links) < labels.shape[1]:
            features.append(
                Input.dense(
                    predict_out_of_fold(features, targets, folds, fetch_features)
                )
            )
            chained_indices.append(len(features) - 1)
    for i, (bias, weights) in enumerate(links):
        weights = np.pad(weights, (0, len(features) - len(weights)))
        links[i] = ChainLink(
            bias,
            np.append(
                np.delete(weights, chained_indices), weights[chained_indices[:i]]
            ),
        )
    return links


def predict_chain(
    links: Sequence[ChainLink], features: Sequence[Input], num_rows: int
) -> list[np.ndarray]:
    """Predict the probability of each category for `num_rows` rows."""
    probabilities = []
    for link in links:
        probabilities.append(
            link.predict([*features, *map(Input.dense, probabilities)], num_rows)
        )
    return probabilities


def predict_out_of_fold(
    features: Sequence[Input],
    targets: np.ndarray,
    folds: np.ndarray,
    provider: InputProvider | None = None,
) -> np.ndarray:
    """Predict each row's probability with a model trained on the other folds."""
    probabilities = np.empty(len(targets))
    for fold in np.unique(folds):
        held_out = folds == fold
        eligible_features = [
            feature for feature in features if fold not in feature.owes
        ]
        link = _fit_with_active_set(
            eligible_features, np.where(held_out, np.nan, targets), provider
        )
        probabilities[held_out] = link.predict(eligible_features, len(targets))[
            held_out
        ]
    return probabilities


def fit_link(
    features: Sequence[Input],
    targets: np.ndarray,
    provider: InputProvider | None = None,
) -> ChainLink:
    """Fit an elastic-net logistic regression using coordinate descent with clipped Newton steps."""
    return _fit_with_active_set(list(features), targets, provider)


def _fit_with_active_set(
    features: list[Input], targets: np.ndarray, provider: InputProvider | None
) -> ChainLink:
    """Fit a link as in `fit_link`, extending `features` in place until `provider` is exhausted."""
    is_labeled, targets = ~np.isnan(targets), np.nan_to_num(targets)
    positives, negatives, weights = (
        targets.sum(),
        is_labeled.sum() - targets.sum(),
        np.zeros(len(features)),
    )
    if not positives or not negatives:
        return ChainLink(np.inf if positives else -np.inf, weights)

    bias = np.log(positives / negatives)
    margins, residuals, curvatures = np.zeros((3, len(targets)))

    def update_margins(rows: np.ndarray | slice, delta: np.ndarray | float) -> None:
        margins[rows] += delta
        probabilities = _sigmoid(margins[rows])
        residuals[rows] = (probabilities - targets[rows]) * is_labeled[rows]
        curvatures[rows] = probabilities * (1 - probabilities) * is_labeled[rows]

    def sweep(columns: Sequence[int]) -> float:
        nonlocal bias
        prev_weights = weights.copy()
        for column in columns:
            (rows, values, _), weight = features[column], weights[column]
            gradient = _dot(residuals[rows], values) + RIDGE * weight
            if weight or abs(gradient) > LASSO:
                hessian = _dot(curvatures[rows], values**2) + RIDGE
                proposal = weight - gradient / hessian
                weights[column] = min(
                    max(
                        copysign(max(abs(proposal) - LASSO / hessian, 0), proposal),
                        weight - 2,
                    ),
                    weight + 2,
                )
                update_margins(rows, (weights[column] - weight) * values)
        step = np.clip(-residuals.sum() / (curvatures.sum() + RIDGE), -1, 1)
        bias += step
        update_margins(slice(None), step)
        return np.abs(weights - prev_weights).max(initial=abs(step))

    update_margins(slice(None), bias)
    num_sweeps, adding_features, done = 0, True, False
    while adding_features or not done:
        done = sweep(range(len(features))) < TOLERANCE
        for _ in range(0 if done else FULL_SWEEP_INTERVAL - 1):
            sweep(np.flatnonzero(weights))
        num_sweeps += FULL_SWEEP_INTERVAL
        done = done or num_sweeps >= MAX_SWEEPS
        if adding_features or done:
            new_features = provider(residuals) if provider else []
            features.extend(new_features)
            weights, adding_features = np.pad(weights, (0, len(new_features))), bool(
                new_features
            )
    return ChainLink(float(bias), weights)


def _dot(x: np.ndarray, y: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading overhead outweighs the gain on a single column."""
    return float(np.einsum("i,i", x, y))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
