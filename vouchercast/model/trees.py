"""Regression tree structure, row routing and computation of leaf steps from leaf sums."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vouchercast.model.bundles import BundledBins
from vouchercast.model.settings import BoostingSettings

ROOT = 1
NO_SPLIT = -1

# A tree's ``inputs``, ``thresholds`` and ``lefts``, which is all that a task needs to route rows.
Splits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Tree:
    """A tree stored as node-indexed arrays. Rows below the threshold go to ``lefts``, the rest to ``lefts + 1``.

    Children have higher indices than their parent. ``rows``, ``residuals`` and ``weights`` are sums over the rows
    that the tree was fitted on. Only the ``steps`` of leaves contribute to predictions.
    """

    inputs: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    rows: np.ndarray
    residuals: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    @classmethod
    def stump(cls, last_node: int) -> Tree:
        """Create a root-only tree with arrays preallocated up to ``last_node``."""
        size = last_node + 1
        return cls(
            np.full(size, NO_SPLIT),
            np.zeros(size),
            *np.zeros((2, size), np.int64),
            *np.zeros((3, size)),
        )

    def split(
        self,
        nodes: np.ndarray,
        inputs: np.ndarray,
        thresholds: np.ndarray,
        lefts: np.ndarray,
    ) -> None:
        """Split one or more nodes in place."""
        self.inputs[nodes], self.thresholds[nodes], self.lefts[nodes] = (
            inputs,
            thresholds,
            lefts,
        )

    @property
    def splits(self) -> Splits:
        """The tree structure without node statistics."""
        return self.inputs, self.thresholds, self.lefts

    @property
    def inner_nodes(self) -> np.ndarray:
        """Indices of the internal nodes, in ascending order."""
        return np.flatnonzero(self.inputs != NO_SPLIT)

    @property
    def parents(self) -> np.ndarray:
        """The parent of each node; 0 for the root and for nodes that do not exist."""
        parents = np.zeros(len(self.inputs), np.int64)
        inner = self.inner_nodes
        parents[self.lefts[inner]] = parents[self.lefts[inner] + 1] = inner
        return parents

    @property
    def nodes(self) -> np.ndarray:
        """Indices of all existing nodes, in ascending order."""
        return np.append(ROOT, np.flatnonzero(self.parents))

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        exists = self.parents > 0
        exists[ROOT] = True
        return exists & (self.inputs == NO_SPLIT)

    def fitted_to(
        self, leaf_sums: np.ndarray, unit: float, settings: BoostingSettings
    ) -> Tree:
        """Return a tree with steps fitted to each leaf's row count, residual and weight (the last two in ``unit``).

        Splits with a child below ``min_leaf_weight`` are pruned. Pruned nodes inherit the step of the new
        leaf, so rows already assigned to them do not need rerouting.
        """
        totals = leaf_sums.copy()
        inputs = self.inputs.copy()
        inner = self.inner_nodes
        for _ in range(get_tree_depth(self.splits)):
            totals[inner] = totals[self.lefts[inner]] + totals[self.lefts[inner] + 1]
        row_counts, (residuals, weights) = totals[:, 0], totals[:, 1:].T * unit
        steps = compute_leaf_steps(residuals, weights, settings)
        is_pruned = weights < settings.min_leaf_weight
        for node, left in zip(inner.tolist(), self.lefts[inner].tolist()):
            if is_pruned[node] or is_pruned[left] or is_pruned[left + 1]:
                inputs[node], is_pruned[left : left + 2], steps[left : left + 2] = (
                    NO_SPLIT,
                    True,
                    steps[node],
                )
        return Tree(
            inputs, self.thresholds, self.lefts, row_counts, residuals, weights, steps
        )


def compute_leaf_steps(
    residuals: np.ndarray, weights: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Compute each leaf's L2-regularized Newton step, scaled by the learning rate."""
    regularized = weights + settings.leaf_penalty
    return np.divide(
        settings.learning_rate * residuals,
        regularized,
        out=np.zeros(len(weights)),
        where=regularized > 0,
    )


def get_tree_depth(splits: Splits) -> int:
    """Return the number of splits on the longest root-to-leaf path."""
    inputs, _, lefts = (array.tolist() for array in splits)
    depth, level = 0, [ROOT]
    while level := [
        lefts[node] + side
        for node in level
        if inputs[node] != NO_SPLIT
        for side in (0, 1)
    ]:
        depth += 1
    return depth


def to_transition_table(splits: Splits) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's feature index, threshold and next node for rows not below the threshold.

    Leaves point to themselves, so all rows can be traversed for the same number of iterations.
    """
    inputs, thresholds, lefts = splits
    is_inner = inputs != NO_SPLIT
    return (
        inputs * is_inner,
        np.where(is_inner, thresholds, -np.inf),
        np.where(is_inner, lefts + 1, range(len(lefts))),
    )


def predict_leaves(splits: Splits, features: np.ndarray | BundledBins) -> np.ndarray:
    """Return each example's leaf index in the smallest dtype. ``features`` has one contiguous row per feature.

    Comparing a whole row for every split is cheaper than looking up each example's own value level by level.
    """
    inputs, thresholds, lefts = splits
    cutoffs = (
        np.ceil(thresholds).astype(int) if features.dtype.kind in "iu" else thresholds
    ).tolist()
    nodes = np.arange(len(inputs), dtype=np.min_scalar_type(len(inputs)))
    leaves_by_node = dict(enumerate(nodes))
    for node in np.flatnonzero(inputs != NO_SPLIT)[::-1].tolist():
        left = leaves_by_node.pop(lefts[node])
        right = leaves_by_node.pop(lefts[node] + 1)
        leaves_by_node[node] = right ^ (features[inputs[node]] < cutoffs[node]).view(
            np.uint8
        ) * (left ^ right)
    return np.full(features.shape[1], leaves_by_node[ROOT], nodes.dtype)
