"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from crashlake.llm.text_arrays import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters that control ensemble size and regularization."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_hessian: float = 0.25
    feature_share: float = 0.6


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its feature value exceeds the node's threshold, which is infinite for nodes with no split.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1. Traversal is vectorized over samples and trees, one level at a time."""
        tree_indices = np.arange(len(self.leaves))
        n_splits = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_indices)), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return sigmoid(
            self.prior + self.leaves[tree_indices, nodes - n_splits].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit boosted trees using Newton steps on the logistic loss. With no samples, the model predicts 0.5."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    n_trees = params.trees if len(samples) else 0
    n_splits = 2**params.depth - 1
    forest = Forest(
        prior,
        np.zeros((n_trees, n_splits), np.int64),
        np.full((n_trees, n_splits), np.inf),
        np.zeros((n_trees, n_splits + 1)),
    )
    edges = np.array([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(bounds, column)
            for bounds, column in zip(edges, samples.T, strict=True)
        ]
    )
    margins = np.full(len(samples), prior)
    rng = np.random.default_rng(0)

    for tree in range(n_trees):
        probabilities = sigmoid(margins)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        feature_subset = rng.permutation(len(binned))[
            : max(1, round(params.feature_share * len(binned)))
        ]
        nodes = np.zeros(len(samples), np.int64)
        for n_nodes in 2 ** np.arange(params.depth):
            best_idx, split_bins = _find_best_splits(
                binned[feature_subset], nodes, n_nodes, gradients, hessians, params
            )
            features = feature_subset[best_idx]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.features[tree, level], forest.thresholds[tree, level] = (
                features,
                edges[features, split_bins],
            )
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(samples))] > split_bins[nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes, values, n_splits + 1) for values in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -params.learning_rate * grad_sums / (hess_sums + params.l2)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges: midpoints between adjacent values near each quantile, padded with infinity."""
    values, counts = np.unique(column, return_counts=True)
    lower_idx = np.arange(len(values))
    if len(values) > n_bins:
        lower_idx = np.unique(
            np.searchsorted(
                np.cumsum(counts), np.arange(1, n_bins) * len(column) / n_bins
            )
        )
    lower_idx = lower_idx[lower_idx < len(values) - 1]
    return np.append(
        (values[lower_idx] + values[lower_idx + 1]) / 2,
        np.full(n_bins - len(lower_idx), np.inf),
    )


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best feature and last left-side bin per node in a level. If there is no gain, all bins go left."""
    histogram_indices = nodes * params.bins + binned

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = np.array(
            [
                np.bincount(indices, values, n_nodes * params.bins)
                for indices in histogram_indices
            ]
        )
        left = histograms.reshape(len(binned), n_nodes, params.bins).cumsum(axis=2)
        return left, left[:, :, -1:] - left

    (left_grad, right_grad), (left_hess, right_hess) = compute_split_sums(
        gradients
    ), compute_split_sums(hessians)
    scores = left_grad**2 / (left_hess + params.l2) + right_grad**2 / (
        right_hess + params.l2
    )
    gains = np.where(
        np.minimum(left_hess, right_hess) >= params.min_leaf_hessian,
        scores - scores[:, :, -1:],
        0,
    )
    node_gains = gains.transpose(1, 0, 2).reshape(n_nodes, -1)
    features, split_bins = np.divmod(node_gains.argmax(axis=1), params.bins)
    return features, np.where(
        node_gains.max(axis=1) > 1e-9, split_bins, params.bins - 1
    )
