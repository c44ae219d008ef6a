"""Brute-force reference implementations of the model computations, following their mathematical definitions."""

from collections.abc import Callable
from itertools import combinations
from math import factorial

import numpy as np
import pandas as pd

from stayline.schemas import FEATURES

NUM_FEATURES = len(FEATURES)


def to_feature_array(df: pd.DataFrame) -> np.ndarray:
    return df[list(FEATURES)].to_numpy(float)


def complete(df: pd.DataFrame) -> pd.DataFrame:
    return df[np.isfinite(to_feature_array(df)).all(axis=1)]


def shapley_values(value_fn: Callable[[frozenset], np.ndarray]) -> np.ndarray:
    """Compute exact Shapley values by enumerating all feature subsets, vectorised over rows."""
    subsets = [
        frozenset(indices)
        for size in range(NUM_FEATURES + 1)
        for indices in combinations(range(NUM_FEATURES), size)
    ]
    payoffs = {subset: value_fn(subset) for subset in subsets}

    def compute_contribution(feature: int) -> np.ndarray:
        return sum(
            factorial(len(subset))
            * factorial(NUM_FEATURES - len(subset) - 1)
            * (payoffs[subset | {feature}] - payoffs[subset])
            for subset in subsets
            if feature not in subset
        )

    return np.column_stack(
        [compute_contribution(feature) for feature in range(NUM_FEATURES)]
    ) / factorial(NUM_FEATURES)


def expected_tree_value(
    nodes: list[dict], features: np.ndarray, subset: frozenset, node_index: int = 0
) -> np.ndarray:
    """Return the expected tree output, following splits on features in ``subset`` and averaging others by cover."""
    node = nodes[node_index]
    if node.get("feature") is None:
        return np.full(len(features), node["leaf_value"])
    low, high = (
        expected_tree_value(nodes, features, subset, node[child])
        for child in ("low_child", "high_child")
    )
    feature = FEATURES.index(node["feature"])
    if feature in subset:
        column = features[:, feature]
        return np.where(
            np.where(np.isnan(column), node["missing_low"], column < node["threshold"]),
            low,
            high,
        )
    low_cover, high_cover = (
        nodes[node[child]]["cover"] for child in ("low_child", "high_child")
    )
    return (low * low_cover + high * high_cover) / (low_cover + high_cover)


def logistic_margins(
    train_df: pd.DataFrame, c: float, balanced: bool
) -> tuple[np.ndarray, Callable]:
    """Fit L2-regularised logistic regression and return its coefficients and a function that predicts margins."""
    features = to_feature_array(train_df)
    churned = train_df.churned.to_numpy(int)
    scales = np.where(np.ptp(features, axis=0) == 0, 1, features.std(axis=0))

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(df)), (to_feature_array(df) - features.mean(axis=0)) / scales]
        )

    weights = c * (
        len(churned) / (2 * np.bincount(churned)[churned]) if balanced else 1
    )
    inputs, penalty, coefs = (
        build_design_matrix(train_df),
        np.diag([0.0] + [1.0] * NUM_FEATURES),
        np.zeros(NUM_FEATURES + 1),
    )
    for _ in range(80):
        probs = 1 / (1 + np.exp(-inputs @ coefs))
        gradient = inputs.T @ (weights * (probs - churned)) + penalty @ coefs
        coefs -= 0.5 * np.linalg.solve(
            inputs.T * (weights * probs * (1 - probs)) @ inputs + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-8
    return coefs, lambda df: build_design_matrix(df) @ coefs


def boosted_margins(
    train_df: pd.DataFrame,
    max_depth: int,
    n_trees: int,
    pos_weight: float,
    learning_rate: float,
) -> np.ndarray:
    """Fit gradient-boosted trees with exact greedy split finding and return the training margins."""
    features = to_feature_array(train_df)
    churned = train_df.churned.to_numpy()
    weights = np.where(churned, pos_weight, 1.0)
    margins = np.full(
        len(train_df),
        np.log((weights @ churned + 0.5) / (weights @ (1 - churned) + 0.5)),
    )

    def grow_tree(
        mask: np.ndarray,
        remaining_depth: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> None:
        def score_node(node_mask: np.ndarray) -> float:
            return gradient[node_mask].sum() ** 2 / (hessian[node_mask].sum() + 1)

        splits = [
            (mask & (column < threshold), mask & (column >= threshold))
            for column in features.T
            for threshold in np.unique(column)
        ]
        valid_splits = [
            pair
            for pair in splits
            if remaining_depth and min(hessian[child].sum() for child in pair) >= 1
        ]
        best_split = max(
            valid_splits, key=lambda pair: sum(map(score_node, pair)), default=None
        )
        if (
            best_split is None
            or sum(map(score_node, best_split)) <= score_node(mask) + 1e-6
        ):
            margins[mask] -= (
                learning_rate * gradient[mask].sum() / (hessian[mask].sum() + 1)
            )
            return
        for child in best_split:
            grow_tree(child, remaining_depth - 1, gradient, hessian)

    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-margins))
        grow_tree(
            np.ones(len(train_df), bool),
            max_depth,
            weights * (probs - churned),
            weights * probs * (1 - probs),
        )
    return margins


def roc_auc(scores: pd.Series, churned: pd.Series) -> float:
    n_pos = churned.sum()
    return (scores.rank()[churned == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(churned) - n_pos)
    )
