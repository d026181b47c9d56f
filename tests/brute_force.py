"""Brute-force NumPy reference models and metrics for validating the Spark jobs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Scorer = Callable[[np.ndarray], np.ndarray]
Learner = Callable[[np.ndarray, np.ndarray], Scorer]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute ROC AUC by pairwise comparison. Return NaN if either class is missing."""
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    if not positives.size or not negatives.size:
        return np.nan
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def assign_stratified_folds(labels: np.ndarray) -> np.ndarray:
    folds = np.empty(len(labels), int)
    for label in (0, 1):
        count = (labels == label).sum()
        folds[labels == label] = 5 * np.arange(count) // count
    return folds


def fit_standardiser(x: np.ndarray) -> Scorer:
    std = np.where(np.ptp(x, axis=0) > 0, (x - x[0]).std(axis=0, ddof=1), np.inf)
    return lambda rows: (rows - x[0] - (x - x[0]).mean(axis=0)) / std


def discriminant_weights(z: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    means = np.array([z[y == label].mean(axis=0) for label in (0, 1)])
    covariance = (z - means[y]).T @ (z - means[y]) / (len(y) - 2)
    cutoff = 1e-8 / max(np.linalg.norm(covariance, 2), 1e-300)
    weights = np.linalg.pinv(covariance, cutoff, hermitian=True) @ (means[1] - means[0])
    return weights, np.log(y.sum() / (1 - y).sum()) - weights @ means.mean(axis=0)


def discriminant(x: np.ndarray, y: np.ndarray) -> Scorer:
    scale = fit_standardiser(x)
    weights, intercept = discriminant_weights(scale(x), y)
    return lambda rows: (scale(rows) * weights).sum(axis=1) + intercept


def fit_unscaled_logistic(z: np.ndarray, y: np.ndarray, c: float) -> Scorer:
    design = np.column_stack([z, np.ones(len(y))])
    ridge, weights = np.diag([1 / c] * z.shape[1] + [0]), np.zeros(design.shape[1])
    for _ in range(5000):
        probs = sigmoid(design @ weights)
        hessian = design.T * (probs * (1 - probs)) @ design + ridge
        step = np.linalg.solve(hessian, design.T @ (probs - y) + ridge @ weights)
        weights -= step / max(1, np.abs(design @ step).max() / 4)
        if np.abs(design @ step).max() < 1e-9:
            return lambda rows: (rows * weights[:-1]).sum(axis=1) + weights[-1]
    raise AssertionError("no convergence")


def logistic(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> Scorer:
    scale = fit_standardiser(x)
    model = fit_unscaled_logistic(scale(x), y, c)
    return lambda rows: model(scale(rows))


def grid_accuracies(x: np.ndarray, y: np.ndarray) -> dict[float, float]:
    z = fit_standardiser(x)(x)
    folds = assign_stratified_folds(y)

    def accuracy(c: float, is_test: np.ndarray) -> float:
        return np.mean(
            (fit_unscaled_logistic(z[~is_test], y[~is_test], c)(z[is_test]) > 0)
            == y[is_test]
        )

    return {
        c: np.mean([accuracy(c, folds == f) for f in range(5)])
        for c in np.logspace(-4, 4, 10)
    }


def tuned_logistic(x: np.ndarray, y: np.ndarray) -> Scorer:
    accuracies = grid_accuracies(x, y)
    return logistic(x, y, max(accuracies, key=accuracies.get))


def holdout_auc(
    fit: Learner, x: np.ndarray, y: np.ndarray, is_test: np.ndarray
) -> float:
    if len(set(y[~is_test])) < 2:
        return np.nan
    return auc(fit(x[~is_test], y[~is_test])(x[is_test]), y[is_test])


def fold_aucs(fit: Learner, x: np.ndarray, y: np.ndarray) -> list[float]:
    return [
        holdout_auc(fit, x, y, assign_stratified_folds(y) == fold) for fold in range(5)
    ]


def greedy_search(
    fit: Learner, x: np.ndarray, y: np.ndarray
) -> tuple[list[int], list[list]]:
    """Run forward selection; return the features in selection order and each step's fold AUCs."""
    selected, scores = [], []
    while remaining := [index for index in range(x.shape[1]) if index not in selected]:
        trials = {
            index: fold_aucs(fit, x[:, sorted([*selected, index])], y)
            for index in remaining
        }
        best_auc = max(map(np.mean, trials.values()))
        selected.append(
            min(
                index
                for index in remaining
                if np.mean(trials[index]) >= best_auc - 1e-9
            )
        )
        scores.append(trials[selected[-1]])
    return selected, scores


def nearest(
    x: np.ndarray, ids: np.ndarray, query: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of the five nearest neighbours, breaking ties by smallest id."""
    distances = np.sqrt(((x - query) ** 2).sum(axis=1))
    order = np.lexsort((ids, distances))[:5]
    return order, distances[order]


def gini(weights: np.ndarray, y: np.ndarray) -> float:
    positive_rate = np.average(y, weights=weights)
    return weights.sum() * positive_rate * (1 - positive_rate)


def best_split(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[float, int, float]:
    """Return ``(impurity, feature, threshold)`` for the split with the lowest Gini impurity."""
    return min(
        (
            gini(weights[left], y[left]) + gini(weights[~left], y[~left]),
            feature,
            threshold,
        )
        for feature in range(x.shape[1])
        for threshold in np.unique(x[:, feature])[:-1]
        for left in [x[:, feature] <= threshold]
    )


def tree_probabilities(x: np.ndarray, y: np.ndarray, depth: int) -> np.ndarray:
    """Fit a Gini decision tree of the given depth and return each training row's probability."""
    probs = np.full(len(y), y.mean())
    if depth and 0 < y.mean() < 1 and np.ptp(x, axis=0).any():
        _, feature, threshold = best_split(x, y, np.ones(len(y)))
        for mask in (x[:, feature] <= threshold, x[:, feature] > threshold):
            probs[mask] = tree_probabilities(x[mask], y[mask], depth - 1)
    return probs


def adaboost(
    x: np.ndarray, y: np.ndarray, num_stumps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return training probabilities and feature importances, using explicit sample weights."""
    weights = np.ones(len(y))
    margins = np.zeros(len(y))
    split_counts = np.zeros(x.shape[1])
    for _ in range(num_stumps):
        _, feature, threshold = best_split(x, y, weights)
        split_counts[feature] += 1
        for mask in (x[:, feature] <= threshold, x[:, feature] > threshold):
            positive_rate = np.average(y[mask], weights=weights[mask])
            leaf_value = np.log(positive_rate / (1 - positive_rate)) / 2
            margins[mask] += leaf_value
            weights[mask] *= np.exp(np.where(y[mask] == 1, -leaf_value, leaf_value))
    return sigmoid(2 * margins / num_stumps), split_counts / num_stumps


def newton_tree(
    x: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a regression tree with an L2 penalty of 1 and return each training row's leaf value."""

    def gain(rows: np.ndarray | slice) -> float:
        return gradient[rows].sum() ** 2 / (hessian[rows].sum() + 1)

    leaf_values = np.full(len(x), -gradient.sum() / (hessian.sum() + 1))
    splits = [
        column <= threshold for column in x.T for threshold in np.unique(column)[:-1]
    ]
    if depth and splits:
        left = max(splits, key=lambda split: gain(split) + gain(~split))
        if gain(left) + gain(~left) > gain(slice(None)):
            for mask in (left, ~left):
                leaf_values[mask] = newton_tree(
                    x[mask], gradient[mask], hessian[mask], depth - 1
                )
    return leaf_values


def boosted_trees(
    x: np.ndarray, y: np.ndarray, num_trees: int, depth: int
) -> np.ndarray:
    """Fit gradient-boosted trees (learning rate 0.3) and return each training row's probability."""
    margins = np.zeros(len(y))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        margins += 0.3 * newton_tree(x, probs - y, probs * (1 - probs), depth)
    return sigmoid(margins)


def nu_svc_margins(x: np.ndarray, y: np.ndarray, nu: float) -> np.ndarray:
    """Fit an exact nu-SVC with pairwise (SMO) updates and return each training row's margin."""
    sign = 2 * y - 1
    kernel = np.exp(-((x[:, None] - x) ** 2).sum(axis=2) / (x.shape[1] * x.var()))
    signed_kernel = kernel * np.outer(sign, sign)
    alphas = nu * len(y) / 2 / np.bincount(y)[y]
    for label in [0, 1] * 5000:
        gradient = np.where(y == label, signed_kernel @ alphas, np.nan)
        up = np.nanargmin(np.where(alphas < 1, gradient, np.nan))
        down = np.nanargmax(np.where(alphas > 0, gradient, np.nan))
        step = max(gradient[down] - gradient[up], 0) / max(
            2 - 2 * kernel[up, down], 1e-12
        )
        alphas[[up, down]] += np.array([1, -1]) * min(
            step, 1 - alphas[up], alphas[down]
        )
    outputs = kernel @ (alphas * sign)
    is_free = (alphas > 1e-9) & (alphas < 1 - 1e-9)
    negative_mean, positive_mean = (
        outputs[is_free & (y == label)].mean() for label in (0, 1)
    )
    return (2 * outputs - negative_mean - positive_mean) / (
        positive_mean - negative_mean
    )
