"""Training data cached on the executors, and the distributed passes over it.

The bin matrix is immutable, and is cached and checkpointed once. Margins and leaf indices change during training and
live in a smaller, co-partitioned state RDD. Only split-finding passes read the matrix. RDDs are used because
training runs thousands of small jobs, each of which would otherwise incur query planning.

Histograms are shuffled by tree and splits are chosen on the reduce side. The driver gets splits, leaf sums and AUCs.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from itertools import batched, groupby, islice

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer

from vouchercast.model import shard_sums
from vouchercast.model.examples import MAX_ROWS_PER_TASK, BinnedDataset
from vouchercast.model.growth import TreeGrower
from vouchercast.model.shard_sums import (
    ShardState,
    MarginUpdates,
    MarginCounts,
    contest,
    margins_by_round,
    count_margins_by_range,
)
from vouchercast.model.trees import Tree
from vouchercast.sources.storage import delete_checkpoint, get_shared_folder

# Checkpoint the state to the shared folder at this interval to bound recomputation after an executor is lost.
UPDATES_PER_CHECKPOINT = 4
# The treeReduce depth is chosen so that no process receives more than roughly this many bytes.
MAX_GATHERED_BYTES = 2**28
# Approximate number of rows per margin range when computing the AUC.
ROWS_PER_RANGE = 2**20
# Rounds are batched into one AUC pass up to this total number of ranges.
MAX_GATHERED_RANGES = 2**18
# Number of shards whose margins are sorted together. Denser margins have smaller deltas, which shrinks the shuffle.
SHARDS_PER_BATCH = 16

_SAMPLES_PER_RANGE = 16

# Yields a shard's margins after each round in a sequence.
MarginsFn = Callable[[ShardState], Iterator[np.ndarray]]


class Shards:
    """Distributed training examples binned by ``thresholds``, with a margin per row for each model id.

    ``starts`` holds each model's base margin and the trees of its finished blocks. Sums are quantized to ``unit``.
    """

    def __init__(
        self,
        dataset: BinnedDataset,
        thresholds: Sequence[np.ndarray],
        starts: Mapping[int, tuple[float, Sequence[Tree]]],
        row_share: float,
    ) -> None:
        # The smallest quantization unit for which per-shard sums are exact as doubles and global sums fit in int64.
        self.unit = 2.0 ** -min(32, 62 - dataset.row_count.bit_length())
        self._row_share = row_share
        self._bin_counts = dataset.bins.counts
        self._tasks = dataset.tasks
        self._row_count = dataset.row_count
        self._range_count = math.ceil(dataset.row_count / ROWS_PER_RANGE)
        self._finished = {}
        self._leaves = {}
        self._leaf_sums = {}
        self._updates = 0
        self._matrix = dataset.matrix or _persist_matrix(dataset, thresholds)
        self._is_shared = bool(dataset.matrix)
        initial_models = {
            model_id: (base, [(t.splits, t.steps) for t in trees])
            for model_id, (base, trees) in starts.items()
        }
        # State lineage, oldest first. The last entry is the current state.
        self._states = [
            _persist_rdd(
                self._matrix.map(partial(shard_sums.first_state, initial_models)),
                checkpoint=True,
            )
        ]
        self._states[0].count()

    def grow(self, growers: Sequence[tuple[int, int, TreeGrower]]) -> list[Tree]:
        """Run each (model id, round seed, grower) entry to completion and return the trees.

        Each pass serves the split requests of all unfinished trees. Histograms from earlier passes are reread from
        their co-partitioned shuffle outputs, which are cleaned up once the trees are complete.
        """
        num_partitions = min(self._tasks, len(growers))
        histogram_args = (self._bin_counts, self.unit)
        requests = {
            tree_id: (model_id, seed, next(grower))
            for tree_id, (model_id, seed, grower) in enumerate(growers)
        }
        pairs_rdd = self._matrix.zip(self._states[-1])
        histograms_rdd = None
        trees = {}
        while requests:
            build_histograms = partial(
                shard_sums.histograms,
                self._finished,
                requests,
                self._row_share,
                *histogram_args,
            )
            new_rdd = pairs_rdd.mapPartitions(build_histograms).partitionBy(
                num_partitions
            )
            histograms_rdd = (
                new_rdd if histograms_rdd is None else histograms_rdd.union(new_rdd)
            )
            results = histograms_rdd.mapPartitions(
                partial(shard_sums.answers, requests, *histogram_args)
            ).collect()
            requests = {}
            for tree_id, best_splits in results:
                model_id, seed, grower = growers[tree_id]
                try:
                    requests[tree_id] = model_id, seed, grower.send(best_splits)
                except StopIteration as stop:
                    trees[tree_id] = stop.value
        histograms_rdd.cleanShuffleDependencies()
        return [trees[tree_id] for tree_id in range(len(growers))]

    def route(self, blocks: Mapping[int, Sequence[Tree]], seeds: Sequence[int]) -> None:
        """Lazily subsample rows and assign leaves for each model's current block. Other models are dropped."""
        self._release_superseded()
        self._updates += 1
        splits = {
            model_id: [tree.splits for tree in block]
            for model_id, block in blocks.items()
        }
        update_state = partial(
            shard_sums.next_state, self._finished, splits, seeds, self._row_share
        )
        state_rdd = self._matrix.zip(self._states[-1]).map(update_state)
        self._states.append(
            _persist_rdd(
                state_rdd, checkpoint=self._updates % UPDATES_PER_CHECKPOINT == 0
            )
        )
        self._leaves = {
            model_id: [tree.is_leaf for tree in block]
            for model_id, block in blocks.items()
        }
        self._finished, self._leaf_sums = {}, {}

    def leaf_sums(
        self, blocks: Mapping[int, Sequence[Tree]], skipped: int
    ) -> list[np.ndarray]:
        """Compute the leaf sums of each routed block's trees, applying the current steps of the preceding trees.

        Steps do not affect leaf assignment, so only the first pass counts rows. ``skipped`` must not decrease later.
        """
        leaf_masks = {
            model_id: np.array(self._leaves[model_id][skipped:]) for model_id in blocks
        }
        compute_sums = partial(
            shard_sums.leaf_sums,
            _get_leaf_steps(blocks),
            leaf_masks,
            not self._leaf_sums,
            self.unit,
        )
        totals = self._total(
            self._states[-1],
            compute_sums,
            sum(3 * t.steps.nbytes for b in blocks.values() for t in b),
        )
        for (model_id, mask), total in zip(leaf_masks.items(), totals):
            sums = self._leaf_sums.get(model_id, np.zeros((*mask.shape, 3), np.int64))[
                -len(mask) :
            ].copy()
            sums[mask, -total.shape[1] :] = total
            self._leaf_sums[model_id] = sums
        return [self._leaf_sums[model_id] for model_id in blocks]

    def aucs(self, blocks: Mapping[int, Sequence[Tree]], skipped: int) -> list[float]:
        """Compute each model's exact AUC after every tree in its routed block, omitting the first ``skipped`` trees.

        Concordant pairs are counted within each margin range in a single task, and then across ranges.
        """
        rounds = range(sum(len(block) - skipped for block in blocks.values()))
        margins_fn = partial(margins_by_round, _get_leaf_steps(blocks), skipped)
        batch_size = max(1, MAX_GATHERED_RANGES // self._range_count)
        return [
            auc
            for batch in batched(rounds, batch_size)
            for auc in self._aucs_of(margins_fn, batch)
        ]

    def finish(self, blocks: Mapping[int, Sequence[Tree]]) -> None:
        """Finalize the routed blocks so that later passes start from the updated margins."""
        self._finished = _get_leaf_steps(blocks)

    def close(self) -> None:
        """Release the caches and the checkpoints, except for a matrix shared with other training runs."""
        for rdd in self._states if self._is_shared else (*self._states, self._matrix):
            _release_rdd(rdd)

    def _total(
        self, rdd: RDD, compute_sums: Callable[..., list[np.ndarray]], size: int
    ) -> list[np.ndarray]:
        depth = math.ceil(math.log(self._tasks, max(2, MAX_GATHERED_BYTES // size)))
        return rdd.map(compute_sums).treeReduce(
            lambda acc, sums: list(map(operator.add, acc, sums)), max(1, depth)
        )

    def _aucs_of(self, margins_fn: MarginsFn, rounds: Sequence[int]) -> list[float]:
        def iter_margins(state: ShardState) -> Iterator[np.ndarray]:
            return islice(margins_fn(state), rounds[0], rounds[-1] + 1)

        counts_rdd = self._states[-1].mapPartitions(
            partial(_count_by_range, iter_margins, self._range_bounds(iter_margins))
        )
        num_partitions = max(
            self._tasks, len(rounds) * self._row_count // MAX_ROWS_PER_TASK
        )
        stats_rdd = counts_rdd.groupByKey(num_partitions).mapValues(contest)
        results = sorted(stats_rdd.collect())
        stats_rdd.cleanShuffleDependencies()
        return [
            _compute_auc(stats for _, stats in ranges)
            for _, ranges in groupby(results, lambda kv: kv[0][0])
        ]

    def _range_bounds(self, by_round: MarginsFn) -> dict[int, np.ndarray]:
        """Estimate each round's margin quantiles as range bounds. They affect load balancing, not the result."""
        if self._range_count == 1:
            return {}
        sample_size = math.ceil(self._range_count * _SAMPLES_PER_RANGE / self._tasks)
        samples = np.hstack(
            self._states[-1]
            .mapPartitions(partial(_sample_margins, by_round, sample_size))
            .collect()
        )
        return dict(
            enumerate(np.sort(samples)[:, _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])
        )

    def _release_superseded(self) -> None:
        *ancestors, latest = self._states
        if latest.isCheckpointed():
            self._states = [latest]
            for state_rdd in ancestors:
                _release_rdd(state_rdd)
        elif ancestors:
            ancestors[-1].unpersist()


@contextmanager
def binned_once(data: BinnedDataset, halfway: bool = True) -> Iterator[BinnedDataset]:
    """Yield the dataset with a cached bin matrix shared by all training runs in the ``with`` block.

    ``halfway`` selects the threshold type. Rows used to fit the bins are binned identically with either type.
    """
    matrix = (
        _persist_matrix(data, data.bins.thresholds(halfway))
        if data.has_both_labels and data.inputs
        else None
    )
    try:
        yield replace(data, matrix=matrix)
    finally:
        if matrix:
            _release_rdd(matrix)


def _persist_matrix(data: BinnedDataset, thresholds: Sequence[np.ndarray]) -> RDD:
    get_shared_folder(data.rows.sparkSession)
    matrix = _persist_rdd(data.shards(thresholds), checkpoint=True)
    matrix.count()
    return matrix


def _persist_rdd(rdd: RDD, checkpoint: bool) -> RDD:
    # Unless both sides are pickled with batch size 1, ``zip`` first reserializes each in a separate Python worker.
    rdd = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    if checkpoint:
        rdd.checkpoint()
    return rdd


def _release_rdd(kept: RDD) -> None:
    if kept.is_cached:
        kept.unpersist()
    if kept.isCheckpointed():
        delete_checkpoint(kept)


def _get_leaf_steps(blocks: Mapping[int, Sequence[Tree]]) -> MarginUpdates:
    return {
        model_id: [tree.steps for tree in block] for model_id, block in blocks.items()
    }


def _sample_margins(
    by_round: MarginsFn, count: int, states: Iterable[ShardState]
) -> Iterator:
    """Yield the margins of up to ``count`` rows, sampled by hash from a partition's first shard."""
    for state in islice(states, 1):
        rows = np.argsort(state["places"])[:count]
        yield np.array([margins[rows] for margins in by_round(state)])


def _count_by_range(
    by_round: MarginsFn, bounds: Mapping[int, np.ndarray], states: Iterable[ShardState]
) -> Iterator[tuple[tuple[int, int], MarginCounts]]:
    for batch in batched(states, SHARDS_PER_BATCH):
        labels = np.concatenate([state["labels"] for state in batch])
        rows_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        for round_idx, margins in enumerate(
            map(np.concatenate, zip(*map(by_round, batch)))
        ):
            for label, rows in enumerate(rows_by_label):
                range_counts = count_margins_by_range(
                    label, margins.take(rows), bounds.get(round_idx, ())
                )
                yield from (
                    ((round_idx, range_idx), counts)
                    for range_idx, counts in range_counts
                )


def _compute_auc(range_stats: Iterable[tuple[int, int, int]]) -> float:
    """Compute the AUC from statistics of ascending ranges. Each positive outranks all negatives in lower ranges."""
    negatives = positives = twice_u = 0
    for range_negatives, range_positives, range_twice_u in range_stats:
        twice_u += range_twice_u + 2 * range_positives * negatives
        negatives = negatives + range_negatives
        positives = positives + range_positives
    return twice_u / (2 * negatives * positives)
