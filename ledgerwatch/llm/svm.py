"""Linear support vector machines and one-vs-one multiclass prediction."""

from itertools import combinations

import numpy as np

_NEWTON_STEPS = 20
_GRADIENT_STEPS = 30


def fit_svm(features: np.ndarray, labels: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Return the weights that minimise ``|w|^2 / 2`` plus ``cost`` times the squared hinge loss.

    Uses the finite Newton method (Keerthi and DeCoste, 2005): ridge regression on the rows inside the
    margin, repeated until this active set stops changing. Class weights for labels +1 and -1 are balanced.
    """
    labels = labels.astype(features.dtype)
    costs = cost / (1 + labels * labels.mean())
    weights = np.zeros(features.shape[1], features.dtype)
    active = np.ones(len(labels), bool)
    for _ in range(_NEWTON_STEPS):
        weights = _solve_ridge(
            features[active], labels[active], 2 * costs[active], weights
        )
        active, prev_active = labels * (features @ weights) < 1, active
        if np.array_equal(active, prev_active):
            break
    return weights


def predict_one_vs_one(
    features: np.ndarray, weights: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the most votes for each row, and that class's smallest pairwise margin.

    ``weights`` has one row per class pair, in `combinations` order; a positive margin is a vote for the
    first class. Ties go to the class with the largest minimum margin, then to the lowest class index.
    """
    margins = np.full((len(features), num_classes, num_classes), np.inf)
    for (first, second), margin in zip(
        combinations(range(num_classes), 2), weights @ features.T
    ):
        margins[:, first, second], margins[:, second, first] = margin, -margin
    votes = (margins > 0).sum(axis=2)
    min_margins = margins.min(axis=2)
    predictions = np.where(
        votes == votes.max(axis=1, keepdims=True), min_margins, -np.inf
    ).argmax(axis=1)
    return predictions, min_margins[np.arange(len(features)), predictions]


def _solve_ridge(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve a weighted ridge regression with the conjugate gradient method, starting from ``weights``."""
    direction = residual = (costs * (targets - features @ weights)) @ features - weights
    for _ in range(_GRADIENT_STEPS):
        if (residual_norm_sq := residual @ residual) < 1e-6:
            break
        hessian_product = direction + (costs * (features @ direction)) @ features
        step_size = residual_norm_sq / (direction @ hessian_product)
        weights = weights + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return weights
