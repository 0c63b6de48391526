"""Gradient-boosted trees that compile to a SQL expression.

Spark ML models score one row at a time, which would require exploding each document into its
candidates and shuffling the text to reassemble it. A SQL expression scores the candidates in place.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from watchlake.llm.labelled import sigmoid

_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.1


class Split(NamedTuple):
    """An internal tree node. Rows whose `feature` is at most `bound` go to `low`. Leaves are plain floats."""

    feature: int
    bound: int
    low: Tree
    high: Tree


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int,
    depth: int,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit trees on integer `features` with Newton boosting. Their predictions sum to the log odds of `labels`."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probabilities = sigmoid(margins)
        trees.append(
            _grow_tree(
                features,
                labels - probabilities,
                probabilities * (1 - probabilities),
                depth,
                learning_rate,
            )
        )
        margins += predict(trees[-1], features)
    return trees


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row of `features`."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.bound,
        predict(tree.low, features),
        predict(tree.high, features),
    )


def to_sql(tree: Tree, features: str) -> str:
    """Compile `tree` to a SQL expression equivalent to `predict` over the array `features`."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low = to_sql(tree.low, features)
    high = to_sql(tree.high, features)
    return f"if({features}[{tree.feature}] <= {tree.bound}, {low}, {high})"


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)

    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain, best_split = _MIN_GAIN, None
    for feature, column in enumerate(features.T if depth else []):
        thresholds, bins = np.unique(column, return_inverse=True)
        if len(thresholds) > 1:
            low_residual, low_hessian = (
                np.bincount(bins, values).cumsum()[:-1]
                for values in (residuals, hessians)
            )
            split_scores = score_leaf(low_residual, low_hessian) + score_leaf(
                residual_sum - low_residual, hessian_sum - low_hessian
            )
            if (
                gain := split_scores.max() - score_leaf(residual_sum, hessian_sum)
            ) > best_gain:
                best_gain = gain
                best_split = (feature, int(thresholds[split_scores.argmax()]))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION))
    low_mask = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (low_mask, ~low_mask)
    )
    return Split(*best_split, *children)
