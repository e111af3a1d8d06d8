"""Gradient-boosted oblivious trees for binary classification.

All nodes on a level of an oblivious tree share the same split, so prediction takes only a few
vectorized comparisons. That keeps it cheap enough to run on every node of every page inside a task.
"""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0


class Tree(NamedTuple):
    """An oblivious tree with one feature and threshold per level, and one value per leaf."""

    features: list[int]
    thresholds: list[float]
    values: np.ndarray

    def leaves(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index of each example. `feature_matrix` has one row per feature."""
        leaf_idx = np.zeros(feature_matrix.shape[1], np.uint16)
        for feature, threshold in zip(self.features, self.thresholds):
            leaf_idx = leaf_idx * 2 + (feature_matrix[feature] > threshold)
        return leaf_idx


def predict_log_odds(trees: list[Tree], feature_matrix: np.ndarray) -> np.ndarray:
    """Predict the log odds of the positive class for each example."""
    return sum(tree.values.take(tree.leaves(feature_matrix)) for tree in trees)


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    num_rounds: int = 80,
    depth: int = 5,
    learning_rate: float = 0.3,
    sample_size: int = 4_000,
) -> list[Tree]:
    """Fit trees by Newton boosting on the logistic loss. Training is deterministic.

    Each tree's splits are chosen on about `sample_size` examples, sampled by gradient magnitude
    and reweighted. Leaf values are computed from all examples.
    """
    bin_edges = np.quantile(
        feature_matrix, np.arange(1, _NUM_BINS) / _NUM_BINS, axis=1, method="lower"
    ).T
    bins = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, feature_matrix)
        ]
    )
    rng = np.random.default_rng(0)
    margin = np.zeros(len(labels))
    trees = []
    for _ in range(num_rounds):
        probs = 1 / (1 + np.exp(-margin))
        grad_hess = np.array([labels - probs, probs * (1 - probs)])
        sample_probs = np.minimum(
            1, sample_size * np.abs(grad_hess[0]) / np.abs(grad_hess[0]).sum()
        )
        sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        features, split_bins = _find_best_splits(
            bins[:, sample_idx],
            grad_hess[:, sample_idx] / sample_probs[sample_idx],
            depth,
        )
        tree = Tree(
            features, bin_edges[features, split_bins].tolist(), np.zeros(1 << depth)
        )
        leaf_idx = tree.leaves(feature_matrix)
        gradient, hessian = (
            np.bincount(leaf_idx, weights, 1 << depth) for weights in grad_hess
        )
        tree.values[:] = learning_rate * gradient / (hessian + _L2_REGULARIZATION)
        margin += tree.values[leaf_idx]
        trees.append(tree)
    return trees


def _find_best_splits(
    bins: np.ndarray, grad_hess: np.ndarray, depth: int
) -> tuple[list, list]:
    features = []
    split_bins = []
    leaf_idx = np.zeros(bins.shape[1], np.int64)
    tiled_grad_hess = np.tile(grad_hess, len(bins))
    for level in range(depth):
        shape = len(bins), 1 << level, _NUM_BINS
        histogram_idx = (
            (np.arange(len(bins))[:, None] << level) + leaf_idx
        ) * _NUM_BINS + bins
        histograms = [
            np.bincount(histogram_idx.ravel(), weights, np.prod(shape))
            for weights in tiled_grad_hess
        ]
        left_sums = np.reshape(histograms, (2, *shape)).cumsum(axis=3)
        child_sums = left_sums, left_sums[..., -1:] - left_sums
        gain = sum(
            gradient**2 / (hessian + _L2_REGULARIZATION)
            for gradient, hessian in child_sums
        ).sum(axis=1)
        feature, split_bin = divmod(int(gain[:, :-1].argmax()), _NUM_BINS - 1)
        features.append(feature)
        split_bins.append(split_bin)
        leaf_idx = leaf_idx * 2 + (bins[feature] > split_bin)
    return features, split_bins
