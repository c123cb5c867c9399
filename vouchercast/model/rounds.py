"""Run boosting rounds on the executors, one block of rounds at a time.

Each pass over the data is a Spark job, which is too expensive to run for a single level of a single tree. Each block
therefore runs in three phases, regardless of the number of rounds and models:

1. Grow all of its trees together, with one pass over the bin matrix per level.
2. Fit leaf values in passes over the margins only. A tree's sums depend on the leaf values of earlier trees, so each
   pass recomputes all sums from the previous pass's values until they converge. The result is identical to fitting
   the trees sequentially, and small leaf values converge in far fewer passes than there are trees.
3. Compute the AUC after every round in one final pass.

Sampling is seeded by round number, and blocks start at fixed rounds. A block can therefore be processed
incrementally, even by different processes, and still produce the same trees.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np

from vouchercast.concurrency import map_concurrently
from vouchercast.model.examples import BinnedDataset
from vouchercast.model.growth import SplitSearch
from vouchercast.model.settings import BoostingSettings
from vouchercast.model.shards import Shards
from vouchercast.model.trees import Tree

# A concurrent batch with fewer trees does not justify separate passes over the data.
MIN_TREES_PER_LANE = 14


@dataclass(frozen=True)
class BoostingRound:
    """A tree and the evaluation AUC of the ensemble up to and including it."""

    tree: Tree
    auc: float


@dataclass(frozen=True)
class InitialModelState:
    """The state that training starts or resumes from: feature names, base margin and existing trees."""

    inputs: Sequence[str]
    base_margin: float
    trees: Sequence[Tree]


class Booster:
    """Adds boosting rounds to models with the same settings and tree count. Must be closed after use."""

    def __init__(
        self,
        data: BinnedDataset,
        settings: BoostingSettings,
        starts: Sequence[InitialModelState],
        watched: BinnedDataset | None = None,
    ) -> None:
        (self.round_count,) = {len(state.trees) for state in starts}
        self._settings = settings
        self._bin_counts = data.bins.counts
        self._spark = data.rows.sparkSession
        self._lanes = max(1, self._spark.sparkContext.defaultParallelism // data.tasks)
        self._thresholds = data.bins.thresholds(halfway=not settings.max_leaves)
        self._positions = [
            np.array([data.inputs.index(name) for name in state.inputs])
            for state in starts
        ]
        trees = [
            [self._on_bins(model, tree) for tree in state.trees]
            for model, state in enumerate(starts)
        ]
        block_start = self.round_count - self.round_count % settings.block_rounds
        # The completed trees in each model's current block.
        self._blocks = {
            model: model_trees[block_start:] for model, model_trees in enumerate(trees)
        }
        prior_states = {
            model: (state.base_margin, trees[model][:block_start])
            for model, state in enumerate(starts)
        }
        self._shards = [
            Shards(ds, self._thresholds, prior_states, settings.row_share)
            for ds in (data, watched)
            if ds
        ]

    def advance(
        self, models: Collection[int], last_round: int
    ) -> dict[int, list[BoostingRound]]:
        """Train and return new rounds for ``models``, up to ``last_round`` or the block's end. Omitted models stop."""
        block_size = self._settings.block_rounds
        offset = self.round_count % block_size
        first_round = self.round_count - offset + 1
        seeds = [
            self._seed_of(round_no)
            for round_no in range(
                first_round, min(first_round + block_size, last_round + 1)
            )
        ]
        grown_trees = self._grow(models, seeds, offset)
        for shards in self._shards:
            shards.route(grown_trees, seeds)
        blocks = self._fit_steps(grown_trees, seeds, offset)
        aucs = batched(self._shards[-1].aucs(blocks, offset), len(seeds) - offset)
        self.round_count += len(seeds) - offset
        self._blocks = blocks
        if len(seeds) == block_size:
            self._blocks = {model: [] for model in blocks}
            for shards in self._shards:
                shards.finish(blocks)
        return {
            model: [
                BoostingRound(self._on_values(model, tree), auc)
                for tree, auc in zip(block[offset:], model_aucs)
            ]
            for (model, block), model_aucs in zip(blocks.items(), aucs)
        }

    def close(self) -> None:
        """Release the training and evaluation shards."""
        for shards in self._shards:
            shards.close()

    def _seed_of(self, round_no: int) -> int:
        return int(
            np.random.SeedSequence([self._settings.seed, round_no]).generate_state(
                1, np.uint64
            )[0]
        )

    def _search(self, model: int, tree_idx: int, seed: int) -> SplitSearch:
        settings = self._settings
        feature_indices = self._positions[model]
        # Exclude constant features so they do not displace useful ones during sampling.
        non_constant = feature_indices[self._bin_counts[feature_indices] > 1]
        # Add headroom: earlier trees in the block may push a leaf below the minimum weight, invalidating the split.
        tree_settings = replace(
            settings,
            min_leaf_weight=settings.min_leaf_weight
            * (1 + tree_idx * settings.learning_rate),
        )
        eligible_features = non_constant if len(non_constant) else feature_indices
        return SplitSearch(eligible_features, tree_settings, seed)

    def _grow(
        self, models: Collection[int], seeds: Sequence[int], offset: int
    ) -> dict[int, list[Tree]]:
        """Return each model's block, with new trees grown from index ``offset`` onwards.

        If the dataset's partitions leave cores idle, trees are grown in concurrent batches, each with its own passes.
        """
        tree_keys = [
            (model, tree_idx)
            for model in models
            for tree_idx in range(offset, len(seeds))
        ]
        batches = batched(
            tree_keys, max(MIN_TREES_PER_LANE, math.ceil(len(tree_keys) / self._lanes))
        )
        trees = ChainMap(
            *map_concurrently(self._spark, partial(self._grow_together, seeds), batches)
        )
        return {
            model: self._blocks[model]
            + [trees[model, i] for i in range(offset, len(seeds))]
            for model in models
        }

    def _grow_together(
        self, seeds: Sequence[int], tree_keys: Sequence[tuple[int, int]]
    ) -> dict[tuple[int, int], Tree]:
        """Grow one tree per (model, tree index) key, sharing passes over the data."""
        growers = [
            (model, seeds[i], self._search(model, i, seeds[i]).grow())
            for model, i in tree_keys
        ]
        return dict(zip(tree_keys, self._shards[0].grow(growers)))

    def _fit_steps(
        self,
        grown_trees: Mapping[int, list[Tree]],
        seeds: Sequence[int],
        num_converged: int,
    ) -> dict[int, list[Tree]]:
        """Fit leaf values. A tree converges once no earlier tree changes in a pass, so at least one does per pass."""
        train_shards = self._shards[0]
        blocks = {model: list(block) for model, block in grown_trees.items()}
        while num_converged < len(seeds):
            first_changed = len(seeds)
            for (model, block), sums in zip(
                blocks.items(), train_shards.leaf_sums(blocks, num_converged)
            ):
                for tree_idx, leaf_sums in enumerate(sums, num_converged):
                    fitted = grown_trees[model][tree_idx].fitted_to(
                        leaf_sums, train_shards.unit, self._settings
                    )
                    if not np.array_equal(fitted.steps, block[tree_idx].steps):
                        first_changed = min(first_changed, tree_idx)
                    block[tree_idx] = fitted
            num_converged = first_changed + 1
        return blocks

    def _on_values(self, model: int, tree: Tree) -> Tree:
        """Convert a tree's bin thresholds to raw feature values, and its dataset feature indices to the model's."""
        inputs = tree.inputs.copy()
        thresholds = tree.thresholds.copy()
        feature_indices = self._positions[model].tolist()
        for node in tree.inner_nodes:
            thresholds[node] = self._thresholds[inputs[node]][int(thresholds[node]) - 1]
            inputs[node] = feature_indices.index(inputs[node])
        return replace(tree, inputs=inputs, thresholds=thresholds)

    def _on_bins(self, model: int, tree: Tree) -> Tree:
        """Convert a tree to bin thresholds and dataset feature indices; the inverse of ``_on_values``."""
        inputs = tree.inputs.copy()
        thresholds = tree.thresholds.copy()
        for node in tree.inner_nodes:
            inputs[node] = self._positions[model][inputs[node]]
            thresholds[node] = self._thresholds[inputs[node]].searchsorted(
                thresholds[node], side="right"
            )
        return replace(tree, inputs=inputs, thresholds=thresholds)
