"""Brute-force reference implementations of the statistics, based directly on their definitions."""

from collections.abc import Callable

import numpy as np


def auc(targets, scores) -> float | None:
    """Compute AUC by comparing every positive with every negative."""
    targets = np.asarray(targets)
    scores = np.asarray(scores, dtype=float)
    score_diffs = np.subtract.outer(scores[targets == 1], scores[targets == 0])
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def profit(targets, scores) -> float:
    """Return the total profit at an approval threshold of 0.5."""
    payoffs = np.where(
        np.asarray(scores) >= 0.5, np.where(targets, 3000, -5000), -1000 * targets
    )
    return float(payoffs.sum())


def bootstrap_interval(
    statistic: Callable[[np.ndarray], float | None], n_rows: int
) -> np.ndarray:
    """Return the 2.5th, 50th and 97.5th percentiles of a statistic over resampled row indices."""
    resamples = np.random.default_rng(0).integers(n_rows, size=(3000, n_rows))
    values = [value for value in map(statistic, resamples) if value is not None]
    return np.percentile(values, [2.5, 50, 97.5])


def isotonic(targets, scores) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their isotonic regression fit, using the max-min formula."""
    points, inverse = np.unique(scores, return_inverse=True)
    sums, counts = (
        np.append(0, np.bincount(inverse, w).cumsum()) for w in (targets, None)
    )

    def min_mean(start: int, i: int) -> float:
        return np.min((sums[i + 1 :] - sums[start]) / (counts[i + 1 :] - counts[start]))

    fitted = [
        max(min_mean(start, i) for start in range(i + 1)) for i in range(len(points))
    ]
    return points, np.array(fitted)


def ridge_gradient(features, targets, weights, penalty: float) -> np.ndarray:
    """Return the gradient of mean log loss plus ``penalty / 2`` times the squared weights.

    The gradient is 0 at the optimum. The first weight is the intercept, which is not penalised.
    """
    design = np.column_stack([np.ones(len(features)), features])
    weights = np.asarray(weights)
    errors = np.exp(-np.logaddexp(0, -design @ weights)) - np.asarray(targets)
    return design.T @ errors / len(design) + penalty * np.append(0, weights[1:])
