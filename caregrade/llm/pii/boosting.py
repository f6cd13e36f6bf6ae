"""Gradient-boosted trees for binary classification, small enough to serialize with each task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_REGULARISATION = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, stored one per array row; node n has children 2n + 1 and 2n + 2."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each feature row."""
        n_internal = self.features.shape[1]
        tree_ids = np.arange(len(self.features))
        row_ids = np.arange(len(rows))[:, None]
        nodes = np.zeros((len(rows), len(tree_ids)), np.int64)
        for _ in range(n_internal.bit_length()):
            goes_right = (
                rows[row_ids, self.features[tree_ids, nodes]]
                > self.cuts[tree_ids, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return self.leaves[tree_ids, nodes - n_internal].sum(axis=1)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    feature_share: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, splitting at feature quantiles.

    Each tree samples a ``feature_share`` fraction of the features, using a fixed seed.
    """
    edges = np.array([_compute_bin_edges(column) for column in rows.T])
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(edges, rows.T, strict=True)]
    )
    margins = np.zeros(len(rows))
    fitted_trees = []
    rng = np.random.default_rng(0)
    for _ in range(trees):
        sampled_bins = bins * (rng.random(len(edges)) < feature_share)
        probability = sigmoid(margins)
        gradient, hessian = labels - probability, probability * (1 - probability)
        nodes, features, cuts = np.zeros(len(rows), np.int64), [], []
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                sampled_bins, nodes, 2**level, gradient, hessian
            )
            features.extend(feature)
            cuts.extend(edges[feature, split_bin])
            nodes = 2 * nodes + (
                bins[np.arange(len(rows)), feature[nodes]] > split_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 2**depth) for values in (gradient, hessian)
        )
        leaves = learning_rate * grad_sum / (hess_sum + _REGULARISATION)
        margins += leaves[nodes]
        fitted_trees.append((features, cuts, leaves))
    return BoostedTrees(*map(np.array, zip(*fitted_trees, strict=True)))


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression on held-out rows; return ascending margins and their probabilities.

    Interpolate between these points to calibrate any other margin.
    """
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    positives = np.bincount(inverse, labels)
    counts = np.bincount(inverse)
    pools: list[tuple[float, float, float, float]] = []
    for margin, n_positive, count in zip(
        unique_margins, positives, counts, strict=True
    ):
        lower = margin
        while pools and pools[-1][2] * count >= n_positive * pools[-1][3]:
            lower, _, prev_positive, prev_count = pools.pop()
            n_positive = n_positive + prev_positive
            count = count + prev_count
        pools.append((lower, margin, n_positive, count))
    lower, upper, n_positive, count = np.array(pools).T
    return np.column_stack((lower, upper)).ravel(), (n_positive / count).repeat(2)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper bin edges for a feature; the last edge is infinite."""
    values = np.unique(column)
    if len(values) >= _NUM_BINS:
        values = np.unique(
            np.quantile(column, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower")
        )
    return np.pad(values, (0, _NUM_BINS - len(values)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as its feature and last left bin."""
    n_features = bins.shape[1]
    hist_ids = (
        (nodes[:, None] * n_features + np.arange(n_features)) * _NUM_BINS + bins
    ).ravel()
    cum_grad, cum_hess = (
        np.bincount(
            hist_ids, values.repeat(n_features), n_nodes * n_features * _NUM_BINS
        )
        .reshape(n_nodes, n_features, _NUM_BINS)
        .cumsum(axis=2)
        for values in (gradient, hessian)
    )
    left_gain = cum_grad**2 / (cum_hess + _REGULARISATION)
    right_gain = (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + _REGULARISATION
    )
    return np.divmod(
        (left_gain + right_gain).reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS
    )
