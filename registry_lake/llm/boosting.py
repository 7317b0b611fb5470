"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingOptions:
    """Training hyperparameters. ``feature_share`` is the fraction of features sampled per tree."""

    trees: int = 120
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 1.0
    min_leaf_rows: int = 2
    feature_share: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node n has children 2n+1 and 2n+2.

    A node that does not split has an infinite threshold, so all samples go to its left child.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of class 1, evaluating all samples and trees level by level."""
        n_trees, n_internal_nodes = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.bias + self.leaves[trees, nodes - n_internal_nodes].sum(axis=1)
        )


def train_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    options: BoostingOptions = BoostingOptions(),
) -> Forest:
    """Train a forest by minimising log loss with Newton steps. With no samples, it predicts 0.5."""
    edges = np.stack([_compute_bin_edges(column, options.bins) for column in samples.T])
    binned = np.stack(
        [np.searchsorted(*pair).astype(np.uint16) for pair in zip(edges, samples.T)]
    )
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    n_leaves = 2**options.depth
    forest = Forest(
        bias,
        features=np.zeros((options.trees, n_leaves - 1), np.intp),
        thresholds=np.zeros((options.trees, n_leaves - 1)),
        leaves=np.zeros((options.trees, n_leaves)),
    )
    rng = np.random.default_rng(options.seed)
    features_per_tree = max(1, round(options.feature_share * len(binned)))
    margins = np.full(len(samples), bias)
    sample_indices = np.arange(len(samples))
    for tree in range(options.trees):
        probabilities = _sigmoid(margins)
        gradient = labels - probabilities
        hessian = probabilities * (1 - probabilities)
        candidates = rng.choice(len(binned), features_per_tree, replace=False)
        nodes = np.zeros(len(samples), np.intp)
        for level in range(options.depth):
            n_nodes = 2**level
            histograms = _build_histograms(
                binned[candidates], nodes, n_nodes, gradient, hessian, options.bins
            )
            best_candidates, split_bins = _find_best_splits(histograms, options)
            features = candidates[best_candidates]
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], sample_indices] > split_bins[nodes]
            )
        gradient_sums = np.bincount(nodes, gradient, n_leaves)
        hessian_sums = np.bincount(nodes, hessian, n_leaves)
        forest.leaves[tree] = (
            options.learning_rate * gradient_sums / (hessian_sums + options.l2)
        )
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper bin edges at quantiles and in the widest value gaps, padded with infinity."""
    edges = np.full(n_bins, np.inf)
    distinct, counts = np.unique(values, return_counts=True)
    if len(distinct) > 1:
        widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 4]
        ranks = np.linspace(0, len(values), n_bins - n_bins // 4, endpoint=False)[1:]
        quantiles = np.minimum(
            np.searchsorted(np.cumsum(counts), ranks), len(distinct) - 2
        )
        gaps = np.union1d(widest_gaps, quantiles)
        edges[: len(gaps)] = (distinct[gaps].astype(float) + distinct[gaps + 1]) / 2
    return edges


def _build_histograms(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Return gradient sums, Hessian sums and sample counts, indexed by node, feature and bin."""
    histograms = np.empty((3, n_nodes, len(binned), n_bins))
    for feature, values in enumerate(binned):
        flat_indices = nodes * n_bins + values
        for statistic, weights in enumerate((gradient, hessian, None)):
            histograms[statistic, :, feature] = np.bincount(
                flat_indices, weights, n_nodes * n_bins
            ).reshape(n_nodes, n_bins)
    return histograms


def _find_best_splits(
    histograms: np.ndarray, options: BoostingOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and last left bin. With no positive gain, all bins go left."""

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + options.l2)

    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left
    is_valid_split = np.minimum(left[2], right[2]) >= options.min_leaf_rows
    gains = np.where(is_valid_split, score(left) + score(right) - score(total), 0)
    gains = gains.reshape(len(gains), -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), options.bins)
    return features, np.where(gains.max(axis=1) > 0, split_bins, options.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
