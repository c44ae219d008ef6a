"""Histogram gradient-boosted trees for binary classification, fitted on a bounded sample and stored as flat arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 128
LEAF_PENALTY = 1.0
MIN_CHILD_HESSIAN = 0.5
MIN_GAIN = 0.05


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with one array row per tree.

    The children of node n are 2n + 1 and 2n + 2, and ``leaves`` holds the last level. Values above a node's
    threshold go to the right child. Nodes that do not split have an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row. Traversal is vectorized over rows and trees, one level at a time."""
        rows = np.arange(len(values))[:, None]
        trees = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(values), len(trees)), np.int64)
        for _ in range(n_internal.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    values[rows, self.features[trees, nodes]]
                    > self.thresholds[trees, nodes]
                )
            )
        return self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1)

    def as_sql(self, columns: Sequence[str]) -> str:
        """Return a SQL expression that computes ``margins`` from the given feature expressions."""
        n_internal = self.features.shape[1]

        def node_to_sql(tree: int, node: int) -> str:
            if node >= n_internal:
                return f"{self.leaves[tree, node - n_internal]:.17e}"
            left_sql = node_to_sql(tree, 2 * node + 1)
            threshold = self.thresholds[tree, node]
            if np.isinf(threshold):
                return left_sql
            return f"IF({columns[self.features[tree, node]]} > {threshold:.17e}, {node_to_sql(tree, 2 * node + 2)}, {left_sql})"

        return " + ".join(
            [
                f"{self.bias:.17e}",
                *(node_to_sql(tree, 0) for tree in range(len(self.leaves))),
            ]
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_forest(
    values: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss, choosing each split from histograms of binned values.

    Empty input gives a margin of 0. Single-class input gives a constant margin that favors that class.
    """
    edges = np.array([_bin_edges(column) for column in values.T])
    bins = np.column_stack(
        [
            column_edges.searchsorted(column)
            for column_edges, column in zip(edges, values.T)
        ]
    )
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    internal_shape = (trees, 2**depth - 1)
    forest = Forest(
        bias,
        np.zeros(internal_shape, np.int64),
        np.zeros(internal_shape),
        np.zeros((trees, 2**depth)),
    )
    margins = np.full(len(labels), bias)
    rows = np.arange(len(labels))
    for tree in range(trees):
        probs = sigmoid(margins)
        residuals, hessians, nodes = (
            labels - probs,
            probs * (1 - probs),
            np.zeros(len(labels), np.int64),
        )
        for n_nodes in 2 ** np.arange(depth):
            feature, split_bin = _best_splits(bins, nodes, residuals, hessians, n_nodes)
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (bins[rows, feature[nodes]] > split_bin[nodes])
        residual_sum, hessian_sum = (
            np.bincount(nodes, weights, 2**depth) for weights in (residuals, hessians)
        )
        forest.leaves[tree] = rate * residual_sum / (hessian_sum + LEAF_PENALTY)
        margins += forest.leaves[tree, nodes]
    return forest


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges: midpoints between adjacent values, at evenly spaced quantiles and in the widest gaps."""
    distinct, counts = np.unique(column, return_counts=True)
    quantile_cuts = np.cumsum(counts).searchsorted(
        np.arange(1, BINS // 2) * len(column) / (BINS // 2)
    )
    gap_cuts = np.diff(distinct).argsort(kind="stable")[-(BINS // 2) :]
    cuts = np.union1d(quantile_cuts[quantile_cuts < len(distinct) - 1], gap_cuts)
    return np.append(
        (distinct[cuts] + distinct[cuts + 1]) / 2, np.full(BINS - len(cuts), np.inf)
    )


def _best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    n_nodes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature and last left bin. Nodes with too little gain send all bins left."""
    histogram_idx = (nodes[:, None] * BINS + bins).T

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, n_nodes * BINS).reshape(n_nodes, BINS)
            for idx in histogram_idx
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_residual = compute_left_sums(residuals)
    left_hessian = compute_left_sums(hessians)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    scores = left_residual**2 / (
        left_hessian + LEAF_PENALTY
    ) + right_residual**2 / (right_hessian + LEAF_PENALTY)
    is_valid = np.minimum(left_hessian, right_hessian) >= MIN_CHILD_HESSIAN
    gains = (is_valid * (scores - scores[..., -1:])).reshape(n_nodes, -1)
    return np.divmod(
        np.where(gains.max(axis=1) > MIN_GAIN, gains.argmax(axis=1), BINS - 1), BINS
    )
