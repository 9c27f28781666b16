"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from typing import NamedTuple

import numpy as np

_L2_PENALTY = 1.0


class Forest(NamedTuple):
    """An ensemble of complete binary trees, one per row. Node n has children 2n + 1 and 2n + 2.

    A sample goes right if its value of ``features[tree, node]`` exceeds ``thresholds[tree, node]``.
    Unsplit nodes have an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    prior: float

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of class 1, vectorized over samples and trees."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        rows = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            go_right = (
                samples[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_splits].sum(axis=1))


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    n_bins: int = 64,
    learning_rate: float = 0.15,
    min_samples_leaf: int = 3,
) -> Forest:
    """Fit boosted trees with logistic loss. With no training samples, the model predicts 0.5."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    forest = Forest(
        features=np.zeros((n_trees, 2**depth - 1), np.intp),
        thresholds=np.full((n_trees, 2**depth - 1), np.inf),
        leaves=np.zeros((n_trees, 2**depth)),
        prior=prior,
    )
    if not len(labels):
        return forest

    edges = np.quantile(
        samples, np.arange(1, n_bins + 1) / n_bins, axis=0, method="midpoint"
    ).T
    edges[:, -1] = np.inf
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    rows = np.arange(len(labels))
    margins = np.full(len(labels), prior)
    for tree in range(n_trees):
        predicted = _sigmoid(margins)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.intp)
        for width in (2**level for level in range(depth)):
            node_bins = nodes * n_bins + bins
            hists = [
                _histograms(node_bins, w, width, n_bins)
                for w in (gradients, hessians, None)
            ]
            feature, last_left_bin = _best_splits(*hists, min_samples_leaf)
            forest.features[tree, width - 1 : 2 * width - 1] = feature
            forest.thresholds[tree, width - 1 : 2 * width - 1] = edges[
                feature, last_left_bin
            ]
            nodes = 2 * nodes + (bins[feature[nodes], rows] > last_left_bin[nodes])
        gradient, hessian = (
            np.bincount(nodes, w, 2**depth) for w in (gradients, hessians)
        )
        forest.leaves[tree] = -learning_rate * gradient / (hessian + _L2_PENALTY)
        margins += forest.leaves[tree, nodes]
    return forest


def _histograms(
    node_bins: np.ndarray, weights: np.ndarray | None, n_nodes: int, n_bins: int
) -> np.ndarray:
    """Build cumulative histograms of ``weights``, indexed by node, feature and bin."""
    sums = np.array(
        [np.bincount(bin_ids, weights, n_nodes * n_bins) for bin_ids in node_bins]
    )
    return sums.reshape(len(node_bins), n_nodes, n_bins).swapaxes(0, 1).cumsum(axis=2)


def _best_splits(
    gradient: np.ndarray, hessian: np.ndarray, count: np.ndarray, min_samples_leaf: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and last left bin (the top bin if no gain is positive)."""

    def leaf_score(gradient_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return gradient_sum**2 / (hessian_sum + _L2_PENALTY)

    n_nodes, _, n_bins = count.shape
    total_gradient = gradient[..., -1:]
    total_hessian = hessian[..., -1:]
    gain = (
        leaf_score(gradient, hessian)
        + leaf_score(total_gradient - gradient, total_hessian - hessian)
        - leaf_score(total_gradient, total_hessian)
    )
    gain[np.minimum(count, count[..., -1:] - count) < min_samples_leaf] = 0
    gain = gain.reshape(n_nodes, -1)
    feature, last_left_bin = np.divmod(gain.argmax(axis=1), n_bins)
    return feature, np.where(gain.max(axis=1) > 0, last_left_bin, n_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
