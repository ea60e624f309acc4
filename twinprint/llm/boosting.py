"""Histogram-based gradient-boosted trees for binary classification."""

from dataclasses import dataclass

import numpy as np

from twinprint.llm.gradients import log_odds, sigmoid
from twinprint.settings import SEED

BINS = 128


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, with one row per tree in each array.

    The children of node i are 2i + 1 (left) and 2i + 2 (right); values above the threshold go
    right. A node that does not split has an infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, traversing all trees for all rows level by level."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            flat_idx = tree * n_splits + node
            values = np.take_along_axis(rows, self.features.take(flat_idx), axis=1)
            node = 2 * node + 1 + (values > self.thresholds.take(flat_idx))
        return sigmoid(self.bias + self.leaves[tree, node - n_splits].sum(axis=1))


@dataclass(frozen=True)
class BoostingTrainer:
    """Newton boosting with logistic loss. Each tree samples a ``feature_share`` of the features."""

    trees: int = 120
    depth: int = 4
    learning_rate: float = 0.15
    feature_share: float = 0.35
    l2: float = 1.0
    seed: int = SEED

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit the ensemble. With no training rows, the model always predicts 0.5."""
        edges = np.stack([_bin_edges(column) for column in rows.T])
        binned = np.stack(
            [np.searchsorted(*pair) for pair in zip(edges, rows.T, strict=True)]
        )
        bias = log_odds(labels)
        rng = np.random.default_rng(self.seed)
        margins = np.full(len(rows), bias)
        fitted_trees = []
        for _ in range(self.trees):
            probs = sigmoid(margins)
            sampled = rng.permutation(len(edges))[
                : max(1, round(self.feature_share * len(edges)))
            ]
            residuals, hessians = labels - probs, probs * (1 - probs)
            features, split_bins, leaf = self._grow(
                binned[sampled], residuals, hessians
            )
            resid_sum, hess_sum = (
                np.bincount(leaf, w, 1 << self.depth) for w in (residuals, hessians)
            )
            leaf_values = self.learning_rate * resid_sum / (hess_sum + self.l2)
            margins += leaf_values[leaf]
            fitted_trees.append(
                (sampled[features], edges[sampled[features], split_bins], leaf_values)
            )
        return Forest(*map(np.stack, zip(*fitted_trees, strict=True)), bias)

    def _grow(
        self, binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Grow a tree level-wise; return the split features, last left bins and each row's leaf."""
        node = np.zeros(len(residuals), np.intp)
        features = []
        split_bins = []
        for n_nodes in 1 << np.arange(self.depth):
            hist_idx = binned + node * BINS
            left_resid, left_hess = (
                _cumulative_histograms(hist_idx, w, n_nodes)
                for w in (residuals, hessians)
            )
            right_resid, right_hess = (
                left[..., -1:] - left for left in (left_resid, left_hess)
            )
            score = left_resid**2 / (left_hess + self.l2)
            score += right_resid**2 / (right_hess + self.l2)
            gain = (score - score[..., -1:]).reshape(n_nodes, -1)
            feature, split_bin = np.divmod(gain.argmax(axis=1), BINS)
            split_bin[gain.max(axis=1) < 1e-9] = BINS - 1
            node = 2 * node + (
                binned[feature[node], np.arange(len(node))] > split_bin[node]
            )
            features.append(feature)
            split_bins.append(split_bin)
        return np.concatenate(features), np.concatenate(split_bins), node


def _cumulative_histograms(
    hist_idx: np.ndarray, weights: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return cumulative histograms of ``weights``, indexed by node, feature and bin."""
    sums = [
        np.bincount(row, weights, n_nodes * BINS).reshape(n_nodes, BINS)
        for row in hist_idx
    ]
    return np.stack(sums, axis=1).cumsum(axis=2)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper bin edges, each at the midpoint between two observed values.

    Half are placed at quantiles and half in the widest gaps, where classes tend to separate.
    """
    values, counts = np.unique(column, return_counts=True)
    quantile_idx = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(column), BINS // 2)
    )
    gap_idx = np.argsort(-np.diff(values), kind="stable")[: BINS // 2 - 1]
    lower_idx = np.union1d(quantile_idx[quantile_idx < len(values) - 1], gap_idx)
    edges = np.full(BINS, np.inf)
    edges[: len(lower_idx)] = (
        values[lower_idx].astype(np.float64) + values[lower_idx + 1]
    ) / 2
    return edges
