"""Gradient-boosted trees (Friedman, 2001) on small integer features, with inference in plain SQL.

Spark aggregates examples with identical features into counts, and the trees are trained on those
counts. The model compiles to a single expression, which can also be applied to array elements.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillflow.llm.optimizer import sigmoid

_SHRINKAGE = 0.5
_RIDGE = 1.0
_MIN_GAIN = 0.2


class FeatureCounts(NamedTuple):
    """Distinct rows of `features` with their `positive` and `total` example counts."""

    features: np.ndarray
    positive: np.ndarray
    total: np.ndarray

    def where(self, mask: np.ndarray) -> FeatureCounts:
        return FeatureCounts(*(column[mask] for column in self))

    def slopes(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and Hessian of the logistic loss for each row."""
        probs = sigmoid(margins)
        return self.total * probs - self.positive, self.total * probs * (1 - probs)


class Split(NamedTuple):
    feature: int
    at_most: int
    low: Split | float
    high: Split | float


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    left_mask = features[:, tree.feature] <= tree.at_most
    return np.where(
        left_mask, _predict(tree.low, features), _predict(tree.high, features)
    )


def _tree_to_sql(tree: Split | float, features: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree:.17e}"
    branches = (
        f"{_tree_to_sql(tree.low, features)}, {_tree_to_sql(tree.high, features)}"
    )
    return f"if({features}[{tree.feature}] <= {tree.at_most}, {branches})"


def _grow_tree(
    features: np.ndarray, grad: np.ndarray, hess: np.ndarray, depth: int
) -> Split | float:
    """Grow a tree by greedily choosing the highest-gain split, with Newton steps as leaf values."""

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _RIDGE)

    best_split = None
    best_score = score_leaf(grad.sum(), hess.sum()) + _MIN_GAIN
    for feature, values in enumerate(features.T if depth else ()):
        cum_grad = np.bincount(values, grad).cumsum()
        cum_hess = np.bincount(values, hess).cumsum()
        scores = score_leaf(cum_grad, cum_hess) + score_leaf(
            cum_grad[-1] - cum_grad, cum_hess[-1] - cum_hess
        )
        if scores.max() > best_score:
            best_split = (feature, int(scores.argmax()))
            best_score = scores.max()
    if best_split is None:
        return float(-_SHRINKAGE * grad.sum() / (hess.sum() + _RIDGE))
    left_mask = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(features[m], grad[m], hess[m], depth - 1)
            for m in (left_mask, ~left_mask)
        ),
    )


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier that predicts sigmoid(`scale` * sum of tree outputs + `shift`)."""

    trees: tuple[Split | float, ...]
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls, counts: FeatureCounts, n_trees: int = 40, max_depth: int = 4
    ) -> BoostedTrees:
        trees, margins = [], np.zeros(len(counts.total))
        for _ in range(n_trees if len(margins) else 0):
            trees.append(
                _grow_tree(counts.features, *counts.slopes(margins), max_depth)
            )
            margins += _predict(trees[-1], counts.features)
        return cls(tuple(trees))

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict(tree, features) for tree in (0.0, *self.trees))

    def calibrated(self, held_out: FeatureCounts) -> BoostedTrees:
        """Return a copy calibrated on held-out examples using Platt scaling (Platt, 1999)."""
        margins = self._margins(held_out.features)
        design = np.column_stack([margins, np.ones_like(margins)])
        coeffs = np.zeros(2)
        for _ in range(50):
            grad, hess = held_out.slopes(design @ coeffs)
            hessian_matrix = (design.T * hess) @ design + _RIDGE * np.eye(2)
            coeffs -= np.linalg.solve(hessian_matrix, design.T @ grad + _RIDGE * coeffs)
        return BoostedTrees(self.trees, *coeffs.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self._margins(features) + self.shift)

    def threshold(self, held_out: FeatureCounts, min_precision: float) -> float:
        """Return the lowest threshold in 0.50, 0.51, ... meeting `min_precision`, otherwise 1.0."""
        probs = self.probabilities(held_out.features)
        for percent in range(50, 100):
            accepted = held_out.where(probs >= percent / 100)
            if accepted.positive.sum() >= min_precision * accepted.total.sum():
                return percent / 100
        return 1.0

    def sql(self, features: str) -> str:
        """Build a SQL expression that predicts the probability from the array named `features`."""
        margin = " + ".join(_tree_to_sql(tree, features) for tree in (0.0, *self.trees))
        return f"1 / (1 + exp(-({self.scale:.17e} * ({margin}) + {self.shift:.17e})))"
