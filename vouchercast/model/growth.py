"""Histogram-based tree growth, either level-wise or leaf-wise (best-first).

Each tree is grown by a generator that yields the nodes to evaluate and receives their best splits. It never accesses
rows or histograms, and one pass over the data can serve requests from many trees. Histograms are only built for the
lower-weight child of a split; its sibling's follows exactly by subtraction from the parent. Thresholds are bin indices.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Generator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from vouchercast.model.settings import BoostingSettings
from vouchercast.model.trees import ROOT, Tree, compute_leaf_steps

# Gains below this are floating-point noise.
_MIN_GAIN = 1e-9

# The path from the root to a node: one (feature, threshold, side) tuple per split, where side 0 is left.
Path = tuple[tuple[int, int, int], ...]


class BestSplits(NamedTuple):
    """The best split per leaf: its gain, feature and threshold, and the residual and weight sums on each side."""

    gains: np.ndarray
    inputs: np.ndarray
    thresholds: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def path_to(self, side: int, parent: Path) -> Path:
        """Return the path to a child node. Only valid when this holds the split of a single leaf."""
        return (*parent, (int(self.inputs), int(self.thresholds), side))


class SplitRequest(NamedTuple):
    """A request for the best splits of the nodes at ``paths``, followed by those of their siblings.

    Histograms cover all of the tree's ``inputs``, in ascending order, but only ``considered`` ones are split candidates.
    The rest are needed to derive the children's histograms, so they are skipped when ``is_last`` is set.
    """

    paths: Sequence[Path]
    inputs: np.ndarray
    considered: np.ndarray
    settings: BoostingSettings
    is_last: bool = False

    @property
    def needed_inputs(self) -> np.ndarray:
        """The features whose histograms are required."""
        return self.inputs[self.considered] if self.is_last else self.inputs

    def answer(
        self,
        histograms: Mapping[Path, np.ndarray],
        bin_counts: np.ndarray,
        scale: float,
    ) -> BestSplits:
        """Find the best split for each node, breaking ties by lowest feature index, then lowest bin.

        ``histograms`` covers this request and all earlier ones for the tree. Each holds per-bin residual and weight
        sums as integers in units of ``scale``, concatenated across features.
        """

        def get_histogram(path: Path) -> np.ndarray:
            return (
                histograms[path]
                if path in histograms
                else get_histogram(path[:-1]) - histograms[_sibling_path(path)]
            )

        paths = [*self.paths, *(_sibling_path(path) for path in self.paths if path)]
        bin_ids = np.flatnonzero(np.repeat(self.considered, bin_counts[self.inputs]))
        inputs = self.inputs[self.considered]
        sums = np.stack(
            [get_histogram(path).take(bin_ids, axis=-1) for path in paths], axis=1
        )
        sizes = bin_counts[inputs]
        feature_by_bin = np.repeat(np.arange(len(sizes)), sizes)
        thresholds = (
            np.arange(len(feature_by_bin))
            - (sizes.cumsum() - sizes)[feature_by_bin]
            + 1
        )
        cumulative_sums = sums.cumsum(axis=-1)
        min_weight = self.settings.min_leaf_weight
        totals = cumulative_sums[..., sizes[0] - 1, None]
        # Each feature's bins sum to the leaf total, so subtract it once per preceding feature.
        left_sums = cumulative_sums - totals * feature_by_bin
        left = left_sums * scale
        right = (totals - left_sums) * scale

        def score_leaf(residual: np.ndarray, weight: np.ndarray) -> np.ndarray:
            return (
                residual
                * residual
                / (np.maximum(weight, min_weight) + self.settings.leaf_penalty)
            )

        scores = (score_leaf(*left) + score_leaf(*right)) * (
            np.minimum(left[1], right[1]) >= min_weight
        )
        leaves = np.arange(len(scores))
        best = scores.argmax(axis=1)
        gains = scores[leaves, best] - score_leaf(*totals[..., 0] * scale)
        child_sums = left[:, leaves, best].T, right[:, leaves, best].T
        return BestSplits(
            gains, inputs[feature_by_bin[best]], thresholds[best], *child_sums
        )


TreeGrower = Generator[SplitRequest, BestSplits, Tree]


def _sibling_path(path: Path) -> Path:
    feature_idx, threshold, side = path[-1]
    return (*path[:-1], (feature_idx, threshold, 1 - side))


class SplitSearch:
    """The split search for one tree. Candidates are the bin boundaries of its sampled features."""

    def __init__(
        self, feature_indices: np.ndarray, settings: BoostingSettings, seed: int
    ) -> None:
        self.settings = settings
        self.least_gain = max(settings.min_split_gain, _MIN_GAIN)
        self._random = np.random.default_rng(seed)
        self.inputs = np.sort(
            feature_indices[self._draw(len(feature_indices), settings.input_share)]
        )

    def grow(self) -> TreeGrower:
        """Grow the tree leaf-wise if ``max_leaves`` is set, otherwise level-wise."""
        return (
            _grow_leaf_wise(self)
            if self.settings.max_leaves
            else _grow_level_wise(self)
        )

    def ask(
        self, paths: Sequence[Path], fraction: float = 1.0, is_last: bool = False
    ) -> SplitRequest:
        """Build a split request over a newly sampled ``fraction`` of the tree's features."""
        return SplitRequest(
            paths,
            self.inputs,
            self._draw(len(self.inputs), fraction),
            self.settings,
            is_last,
        )

    def _draw(self, count: int, fraction: float) -> np.ndarray:
        return self._random.permutation(count) < math.ceil(fraction * count)


def _grow_level_wise(search: SplitSearch) -> TreeGrower:
    """Split all leaves of a level at once. Node ``n`` has children ``2n`` and ``2n + 1``."""
    settings = search.settings
    tree = Tree.stump(2 ** (settings.max_depth + 1) - 1)
    nodes = np.array([ROOT])
    paths, smaller_nodes = {ROOT: ()}, nodes
    for depth in range(1, settings.max_depth + 1):
        is_last = depth == settings.max_depth
        best_splits = yield search.ask(
            [paths[node] for node in smaller_nodes.tolist()],
            settings.level_share,
            is_last,
        )
        split_mask = best_splits.gains > search.least_gain
        nodes = nodes[split_mask]
        splits = BestSplits(*(field[split_mask] for field in best_splits))
        tree.split(nodes, splits.inputs, splits.thresholds, 2 * nodes)
        for children, child_sums in (
            (2 * nodes, splits.left),
            (2 * nodes + 1, splits.right),
        ):
            tree.steps[children] = compute_leaf_steps(*child_sums.T, settings)
        if is_last or not len(nodes):
            break
        smaller_nodes = 2 * nodes + (splits.right[:, 1] < splits.left[:, 1])
        for node, *split in zip(nodes.tolist(), *splits):
            paths |= {
                2 * node + side: BestSplits(*split).path_to(side, paths[node])
                for side in (0, 1)
            }
        nodes = np.append(smaller_nodes, smaller_nodes ^ 1)
    return tree


@dataclass
class _CandidateNode:
    """A node with a known best split. ``children`` is populated once their best splits are known too."""

    path: Path
    choice: BestSplits
    children: tuple[_CandidateNode, ...] = ()

    @property
    def lighter_path(self) -> Path:
        return self.choice.path_to(
            int(self.choice.right[1] < self.choice.left[1]), self.path
        )


def _build_candidate_nodes(
    paths: Sequence[Path], best_splits: BestSplits
) -> dict[Path, _CandidateNode]:
    return {
        path: _CandidateNode(path, BestSplits(*split))
        for path, *split in zip(paths, *best_splits)
    }


def _grow_leaf_wise(search: SplitSearch) -> TreeGrower:
    """Always split the highest-gain leaf, at any depth. The ``k``-th split creates nodes ``2k`` and ``2k + 1``.

    One pass per split would be slow, so growth is simulated from the known splits and all missing children are
    evaluated in a single pass. The tree is final once no children are missing. This takes about one pass per level.
    """
    max_splits = search.settings.max_leaves - 1
    (root,) = _build_candidate_nodes([()], (yield search.ask([()]))).values()
    while True:
        tree, unexpanded = Tree.stump(2 * max_splits + 1), []
        queue = [(-root.choice.gains, ROOT, root)]
        for split_no in range(1, max_splits + 1):
            if not queue or -queue[0][0] <= search.least_gain:
                break
            _, node, candidate = heapq.heappop(queue)
            tree.split(
                node, candidate.choice.inputs, candidate.choice.thresholds, 2 * split_no
            )
            for side, child in enumerate(candidate.children):
                heapq.heappush(queue, (-child.choice.gains, 2 * split_no + side, child))
            if not candidate.children and split_no < max_splits:
                unexpanded.append(candidate)
        if not unexpanded:
            return tree
        child_paths = [candidate.lighter_path for candidate in unexpanded]
        evaluated = _build_candidate_nodes(
            [*child_paths, *map(_sibling_path, child_paths)],
            (yield search.ask(child_paths)),
        )
        for candidate in unexpanded:
            candidate.children = tuple(
                evaluated[candidate.choice.path_to(side, candidate.path)]
                for side in (0, 1)
            )
