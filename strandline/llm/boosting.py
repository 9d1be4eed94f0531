"""Gradient-boosted trees for binary classification, with probability calibration of their margins.

Trees are grown level-wise from histograms of the logistic loss's gradients and Hessians (Chen and Guestrin,
"XGBoost", KDD 2016). Features are small non-negative integers, so each value gets its own bin.
"""

from typing import NamedTuple

import numpy as np

# Features are clipped to this value.
MAX_FEATURE_VALUE = 63

LEARNING_RATE = 0.3

# Added to each leaf's Hessian sum, which shrinks leaves with few rows toward zero.
L2_PENALTY = 1.0

_BINS = MAX_FEATURE_VALUE + 1


class TreeEnsemble(NamedTuple):
    """Perfect binary trees, one per array row.

    Node i routes a sample to 2i + 2 if its feature value exceeds the threshold in `limits`, otherwise to 2i + 1.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row of features."""
        log_odds = np.zeros(len(samples))
        row_index = np.arange(len(samples))
        for features, thresholds, leaves in zip(*self, strict=True):
            node = np.zeros(len(samples), np.intp)
            for _ in range(len(features).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (samples[row_index, features[node]] > thresholds[node])
                )
            log_odds += leaves[node - len(features)]
        return log_odds


class Calibration(NamedTuple):
    """A monotonically increasing step function from margins to probabilities. Step i begins at `starts[i]`."""

    starts: np.ndarray
    probabilities: np.ndarray

    def probability(self, margins: np.ndarray) -> np.ndarray:
        """Return each margin's calibrated probability: the positive rate of the held-out rows in its step."""
        return self.probabilities[
            np.maximum(np.searchsorted(self.starts, margins, side="right") - 1, 0)
        ]


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    n_trees: int,
    depth: int,
) -> TreeEnsemble:
    """Fit trees to `samples` with features from 0 to `MAX_FEATURE_VALUE`. `weights` holds each row's frequency."""
    margins, trees = np.zeros(len(samples)), []
    columns = np.ascontiguousarray(samples.T)
    for _ in range(n_trees):
        probability = 1 / (1 + np.exp(-margins))
        neg_grad = weights * (labels - probability)
        hess = weights * probability * (1 - probability)
        *tree, leaf_index = _grow_tree(columns, neg_grad, hess, depth)
        margins += tree[-1][leaf_index]
        trees.append(tree)
    return TreeEnsemble(*map(np.array, zip(*trees, strict=True)))


def calibrate(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Calibration:
    """Fit an isotonic regression by pooling adjacent violators. Empty input gives a constant probability of 0."""
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    steps = zip(
        unique_margins,
        np.bincount(inverse, labels * weights),
        np.bincount(inverse, weights),
        strict=True,
    )
    pools = []
    for start, positives, total in steps:
        while pools and pools[-1][1] * total >= positives * pools[-1][2]:
            start, prev_positives, prev_total = pools.pop()
            positives = positives + prev_positives
            total = total + prev_total
        pools.append((start, positives, total))
    starts, positives, total = np.array(pools or [(0.0, 0.0, 1.0)]).T
    return Calibration(starts, positives / total)


def _grow_tree(
    columns: np.ndarray, neg_grad: np.ndarray, hess: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree and return its split features, thresholds and leaf values, and each row's leaf index.

    A threshold of `MAX_FEATURE_VALUE` means the node does not split.
    """
    row_index = np.arange(len(neg_grad))
    node = np.zeros(len(neg_grad), np.intp)
    features, thresholds = [], []
    for n_nodes in (1 << level for level in range(depth)):
        bin_indices = node * _BINS + columns
        left_grad, left_hess = (
            np.stack(
                [
                    np.bincount(bins, values, n_nodes * _BINS).reshape(-1, _BINS)
                    for bins in bin_indices
                ],
                1,
            ).cumsum(2)
            for values in (neg_grad, hess)
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gain = left_grad**2 / (left_hess + L2_PENALTY) + right_grad**2 / (
            right_hess + L2_PENALTY
        )
        feature, threshold = np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _BINS)
        node = 2 * node + (columns[feature[node], row_index] > threshold[node])
        features.append(feature)
        thresholds.append(threshold)
    leaves = (
        LEARNING_RATE
        * np.bincount(node, neg_grad, 1 << depth)
        / (np.bincount(node, hess, 1 << depth) + L2_PENALTY)
    )
    return np.concatenate(features), np.concatenate(thresholds), leaves, node
