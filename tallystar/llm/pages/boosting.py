"""Histogram-based gradient-boosted decision trees for binary classification, with batch prediction."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32
_LEARNING_RATE = 0.25
_LEAF_PENALTY = 5.0
_FEATURE_SHARE = 0.5
_ROWS_PER_TREE = 8000


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the log odds of each sample in a matrix of shape ``(num_features, num_samples)``."""
        trees = zip(self.features, self.thresholds, self.leaves, strict=True)
        return sum(_predict_tree(matrix, *tree) for tree in trees)


def _predict_tree(
    matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    num_samples = matrix.shape[1]
    sample_idx = np.arange(num_samples)
    nodes = np.zeros(num_samples, np.int64)
    offsets = features * num_samples
    for _ in range(len(leaves).bit_length() - 1):
        nodes = (
            2 * nodes
            + 1
            + (matrix.take(offsets[nodes] + sample_idx) > thresholds[nodes])
        )
    return leaves[nodes - len(features)]


def _grow_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Fit one tree by Newton boosting. Return each split's ``binned`` row and last left bin, and the leaf values."""
    nodes, splits = np.zeros(binned.shape[1], np.int64), []
    for level in range(depth):
        bin_idx = binned + nodes * _BINS
        histograms = [
            [np.bincount(row, values, _BINS << level) for row in bin_idx]
            for values in (gradients, hessians)
        ]
        grad_sum, hess_sum = np.reshape(
            histograms, (2, len(bin_idx), -1, _BINS)
        ).cumsum(axis=3)
        gains = grad_sum**2 / (hess_sum + _LEAF_PENALTY)
        gains += (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + _LEAF_PENALTY
        )
        rows, bins = np.divmod(
            gains.transpose(1, 0, 2).reshape(1 << level, -1).argmax(axis=1), _BINS
        )
        nodes = 2 * nodes + (binned[rows[nodes], np.arange(len(nodes))] > bins[nodes])
        splits.append((rows, bins))
    grad_sum, hess_sum = (
        np.bincount(nodes, values, 1 << depth) for values in (gradients, hessians)
    )
    return *np.concatenate(splits, axis=1), -_LEARNING_RATE * grad_sum / (
        hess_sum + _LEAF_PENALTY
    )


def fit_boosted_trees(
    matrix: np.ndarray, labels: np.ndarray, num_trees: int, depth: int
) -> BoostedTrees:
    """Minimise the logistic loss, fitting each tree on half the features and an error-weighted sample of examples."""
    rng = np.random.default_rng(0)
    binning_sample = matrix[:, rng.integers(len(labels), size=_ROWS_PER_TREE)]
    bin_edges = np.quantile(
        binning_sample, np.linspace(0, 1, _BINS)[:-1], axis=1, method="lower"
    ).T
    bin_edges = np.pad(bin_edges, [(0, 0), (0, 1)], constant_values=np.inf)
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(num_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        errors = np.abs(probs - labels) + 1e-9
        sample_probs = np.minimum(
            _ROWS_PER_TREE * (0.8 * errors / errors.sum() + 0.2 / len(labels)), 1
        )
        sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        features = rng.permutation(len(matrix))[
            : max(int(_FEATURE_SHARE * len(matrix)), 1)
        ]
        binned = np.array(
            [
                np.searchsorted(bin_edges[feature], matrix[feature, sample_idx])
                for feature in features
            ]
        )
        gradients, hessians = (
            (values / sample_probs)[sample_idx]
            for values in (probs - labels, probs * (1 - probs))
        )
        rows, bins, leaves = _grow_tree(binned, gradients, hessians, depth)
        trees.append((features[rows], bin_edges[features[rows], bins], leaves))
        log_odds += _predict_tree(matrix, *trees[-1])
    return BoostedTrees(*map(np.array, zip(*trees, strict=True)))
