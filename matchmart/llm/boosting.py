"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from matchmart.llm.training import sigmoid


class BoostingParams(NamedTuple):
    """Boosting hyperparameters.

    ``l2`` regularizes the leaf values, and ``min_weight`` is the minimum Hessian sum per leaf.
    """

    trees: int = 50
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_weight: float = 0.2


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row, where node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Values above a node's threshold go to the right child. Unsplit nodes have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, X: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, using a vectorized level-by-level traversal."""
        n_trees, n_internal = self.features.shape
        tree_idx = np.arange(n_trees)
        row_idx = np.arange(len(X))[:, None]
        nodes = np.zeros((len(X), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            feature_values = X[row_idx, self.features[tree_idx, nodes]]
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[tree_idx, nodes])
        return sigmoid(
            self.base + self.leaves[tree_idx, nodes - n_internal].sum(axis=1)
        )


def fit_boosted_trees(
    X: np.ndarray, y: np.ndarray, params: BoostingParams
) -> BoostedTrees:
    """Minimize logistic loss with one Newton step per tree. An empty training set predicts 0.5."""
    n_internal = 2**params.depth - 1
    model = BoostedTrees(
        base=float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))),
        features=np.zeros((params.trees, n_internal), np.int64),
        thresholds=np.full((params.trees, n_internal), np.inf),
        leaves=np.zeros((params.trees, n_internal + 1)),
    )
    if not len(y):
        return model
    edges = np.stack([_compute_bin_edges(column, params.bins) for column in X.T])
    binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, X.T, strict=True)])
    row_idx = np.arange(len(y))
    margins = np.full(len(y), model.base)
    for tree_idx in range(params.trees):
        probs = sigmoid(margins)
        gradients, hessians = probs - y, probs * (1 - probs)
        nodes = np.zeros(len(y), np.int64)
        for n_nodes in 2 ** np.arange(params.depth):
            features, bins = _find_best_splits(
                binned, nodes, n_nodes, gradients, hessians, params
            )
            model.features[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = features
            model.thresholds[tree_idx, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                features, bins
            ]
            nodes = 2 * nodes + (binned[features[nodes], row_idx] > bins[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, w, n_internal + 1) for w in (gradients, hessians)
        )
        model.leaves[tree_idx] = (
            -params.learning_rate * grad_sum / (hess_sum + params.l2)
        )
        margins += model.leaves[tree_idx, nodes]
    return model


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edge of each bin; the last edge is infinite.

    Most edges are quantiles. A quarter are uniformly spaced so that splits can isolate rare
    outliers.
    """
    uniform_edges = np.linspace(column.min(), column.max(), n_bins // 4 + 2)[1:-1]
    quantiles = np.quantile(
        column, np.linspace(0, 1, n_bins - len(uniform_edges) - 1, endpoint=False)
    )
    return np.sort(np.concatenate([uniform_edges, quantiles, [np.inf]]))


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as its feature and last left bin."""
    histogram_idx = nodes * params.bins + binned

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = np.stack(
            [np.bincount(idx, weights, n_nodes * params.bins) for idx in histogram_idx]
        )
        return (
            histograms.reshape(len(binned), n_nodes, params.bins)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def leaf_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + params.l2)

    left_grad = cumulative_histograms(gradients)
    left_hess = cumulative_histograms(hessians)
    total_grad = left_grad[:, :, -1:]
    total_hess = left_hess[:, :, -1:]
    gains = leaf_score(left_grad, left_hess) + leaf_score(
        total_grad - left_grad, total_hess - left_hess
    )
    gains -= leaf_score(total_grad, total_hess)
    gains[np.minimum(left_hess, total_hess - left_hess) < params.min_weight] = 0
    features = gains.max(axis=2).argmax(axis=1)
    bin_gains = gains[np.arange(n_nodes), features]
    best_gain = bin_gains.max(axis=1)
    # Empty bins tie on gain; pick the middle one to maximize the margin on both sides.
    cumulative_ties = (bin_gains == best_gain[:, None]).cumsum(axis=1)
    middle_bin = (2 * cumulative_ties >= cumulative_ties[:, -1:]).argmax(axis=1)
    return features, np.where(best_gain > 1e-9, middle_bin, params.bins - 1)
