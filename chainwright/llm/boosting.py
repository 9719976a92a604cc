"""Gradient-boosted trees with monotonic constraints, stored as flat NumPy node arrays.

Training takes Newton steps on the logistic loss, as in Chen and Guestrin (2016). A split on a
constrained feature must order its child values in the required direction, and their midpoint then
bounds all descendant values. Each tree, and therefore the ensemble, is monotonic in that feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEARNING_RATE = 0.3
L2_PENALTY = 1.0
MIN_LEAF_ROWS = 2


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel node arrays. A leaf is its own left and right child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log-odds. Traversal is vectorized over rows and trees at each level."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.value[nodes].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return _sigmoid(self.margin(features))


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    right: int
    value: float


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    num_trees: int = 40,
    depth: int = 3,
) -> Forest:
    """Fit a classifier on 0/1 labels. With no training rows, every predicted probability is 0.5.

    ``directions`` holds one monotonic constraint per feature: 1 for non-decreasing, -1 for
    non-increasing, and 0 for unconstrained.
    """
    nodes = []
    roots = []
    margin = np.zeros(len(labels))
    sorted_indices = np.argsort(features, axis=0, kind="stable").T
    for _ in range(num_trees):
        probs = _sigmoid(margin)
        grad_hess = np.array([probs - labels, probs * (1 - probs)])
        builder = _TreeBuilder(nodes, features, np.array(directions), grad_hess)
        roots.append(builder.grow(sorted_indices, depth, -np.inf, np.inf))
        margin += _flatten_trees(nodes, roots[-1:], depth).margin(features)
    return _flatten_trees(nodes, roots, depth)


@dataclass(frozen=True)
class _TreeBuilder:
    """Appends one tree to ``nodes``. ``slopes`` holds each row's gradient and Hessian."""

    nodes: list[_Node]
    features: np.ndarray
    directions: np.ndarray
    slopes: np.ndarray

    def grow(
        self, sorted_indices: np.ndarray, depth: int, low: float, high: float
    ) -> int:
        """Build a subtree from row indices presorted by each feature and return its root index."""
        node_id = len(self.nodes)
        value, _ = _compute_leaf_value_and_gain(
            self.slopes[:, sorted_indices[0]].sum(axis=1), low, high
        )
        self.nodes.append(_Node(0, 0.0, node_id, node_id, LEARNING_RATE * value))
        split = self._best_split(sorted_indices, low, high) if depth else None
        if split:
            feature, threshold, midpoint = split
            below = (low, midpoint)
            above = (midpoint, high)
            inherited = (low, high)
            bounds = {1: (below, above), -1: (above, below), 0: (inherited, inherited)}
            left_mask = self.features[sorted_indices, feature] <= threshold
            left, right = (
                self.grow(
                    sorted_indices[mask].reshape(len(sorted_indices), -1),
                    depth - 1,
                    *limits
                )
                for mask, limits in zip(
                    (left_mask, ~left_mask), bounds[self.directions[feature]]
                )
            )
            self.nodes[node_id] = _Node(feature, threshold, left, right, 0.0)
        return node_id

    def _best_split(
        self, sorted_indices: np.ndarray, low: float, high: float
    ) -> tuple[int, float, float] | None:
        num_rows = sorted_indices.shape[1]
        if num_rows < 2 * MIN_LEAF_ROWS:
            return None
        values = np.take_along_axis(self.features.T, sorted_indices, axis=1)
        prefix_sums = self.slopes[:, sorted_indices].cumsum(axis=2)
        left_sums = prefix_sums[..., :-1]
        total = prefix_sums[..., -1:]
        left_value, left_gain = _compute_leaf_value_and_gain(left_sums, low, high)
        right_value, right_gain = _compute_leaf_value_and_gain(
            total - left_sums, low, high
        )
        left_sizes = np.arange(1, num_rows)
        is_valid = (
            (values[:, :-1] < values[:, 1:])
            & (np.minimum(left_sizes, num_rows - left_sizes) >= MIN_LEAF_ROWS)
            & (self.directions[:, None] * (right_value - left_value) >= 0)
        )
        gain = np.where(
            is_valid,
            left_gain + right_gain - _compute_leaf_value_and_gain(total, low, high)[1],
            0,
        )
        feature, split_idx = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, split_idx] <= 1e-9:
            return None
        midpoint = (
            left_value[feature, split_idx] + right_value[feature, split_idx]
        ) / 2
        return feature, values[feature, split_idx : split_idx + 2].mean(), midpoint


def _compute_leaf_value_and_gain(
    sums: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within the bounds and the resulting loss reduction."""
    gradient, hessian = sums[0], sums[1] + L2_PENALTY
    value = np.clip(-gradient / hessian, low, high)
    return value, -value * (gradient + hessian * value / 2)


def _flatten_trees(nodes: list[_Node], roots: list[int], depth: int) -> Forest:
    return Forest(*map(np.array, zip(*nodes)), np.array(roots), depth)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
