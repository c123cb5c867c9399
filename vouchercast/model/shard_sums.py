"""Task-side computations on shards of training examples.

Rows are subsampled by a hash of their values, and sums are quantized to integers, so addition order does not
matter. A model is therefore bit-for-bit reproducible regardless of sharding and shard placement.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import accumulate, islice, pairwise
from typing import Any

import numpy as np

from vouchercast.model.bundles import BundledBins
from vouchercast.model.examples import Shard
from vouchercast.model.growth import BestSplits, Path, SplitRequest
from vouchercast.model.logistic import probabilities
from vouchercast.model.trees import Splits, predict_leaves

# Small enough for a chunk's margins to stay in the CPU cache while a block's trees are applied.
ROWS_PER_CHUNK = 2**14

# Per-shard training state. Holds ``labels``, ``places`` (row hashes) and, per model id, the ``margins`` before the
# current block of rounds and each row's ``slots`` in the block's trees: 2 * leaf index, plus 1 if the row is sampled.
ShardState = dict[str, Any]
# Model id -> leaf steps of each tree in its block.
MarginUpdates = Mapping[int, Sequence[np.ndarray]]
# Id of a growing tree -> (model id, round seed, split request).
SplitRequests = Mapping[int, tuple[int, int, SplitRequest]]
# (tree id, histograms keyed by node path).
NodeHistograms = tuple[int, dict[Path, np.ndarray]]
# (label, delta-encoded distinct margins of rows with that label, row count per margin).
MarginCounts = tuple[int, np.ndarray, np.ndarray]


def first_state(
    starts: Mapping[int, tuple[float, Sequence[tuple[Splits, np.ndarray]]]],
    shard: Shard,
) -> ShardState:
    """Build the initial state from each model's base margin and the splits and steps of any existing trees."""
    margins = {
        model_id: np.full(len(shard["labels"]), base_margin)
        for model_id, (base_margin, _) in starts.items()
    }
    bins = BundledBins(shard)
    for model_id, (_, trees) in starts.items():
        for splits, steps in trees:
            margins[model_id] += steps.take(predict_leaves(splits, bins))
    empty_slots = dict.fromkeys(starts, ())
    return {
        "labels": shard["labels"],
        "places": shard["places"],
        "margins": margins,
        "slots": empty_slots,
    }


def next_state(
    finished: MarginUpdates,
    blocks: Mapping[int, Sequence[Splits]],
    seeds: Sequence[int],
    row_share: float,
    pair: tuple[Shard, ShardState],
) -> ShardState:
    """Apply the ``finished`` block's margin updates, then subsample rows and assign leaves for the next block."""
    shard, state = pair
    bins = BundledBins(shard)
    masks = [_subsample_mask(state, seed, row_share) for seed in seeds]
    slots = {
        model_id: [_leaf_slot_indices(*tree, bins) for tree in zip(block, masks)]
        for model_id, block in blocks.items()
    }
    return {
        **state,
        "margins": {
            model_id: _compute_margins(state, model_id, finished) for model_id in blocks
        },
        "slots": slots,
    }


def histograms(
    finished: MarginUpdates,
    asked: SplitRequests,
    row_share: float,
    bin_counts: np.ndarray,
    unit: float,
    pairs: Iterable[tuple[Shard, ShardState]],
) -> Iterator[NodeHistograms]:
    """Yield gradient histograms for the requested nodes, summed over all shards in a partition."""
    node_requests = defaultdict(dict)
    bin_indices = {}
    totals = defaultdict(dict)
    for tree_id, (model_id, seed, request) in asked.items():
        bin_indices[tree_id] = np.flatnonzero(
            np.repeat(np.isin(np.arange(len(bin_counts)), request.inputs), bin_counts)
        )
        for path in request.paths:
            node_requests[model_id].setdefault(frozenset(path), []).append(
                (tree_id, seed, path)
            )
    for shard, state in pairs:
        bins, is_sampled = BundledBins(shard), cache(
            partial(_subsample_mask, state, row_share=row_share)
        )
        codes = {
            tree_id: bins.codes_of(request.needed_inputs)
            for tree_id, (*_, request) in asked.items()
        }
        for model_id, by_node in node_requests.items():
            gradients = _quantize_gradients(
                state, _compute_margins(state, model_id, finished), unit
            )
            for conditions, requests in by_node.items():
                mask = _path_mask(conditions, bins)
                node_sums = None
                # Trees sharing a node differ only by their few unsampled rows, so sum once and subtract those.
                if len(requests) * (2 * row_share - 1) > 1:
                    node_sums = bins.sums_by_code(
                        [*{n for tree_id, *_ in requests for n in codes[tree_id]}],
                        gradients,
                        mask,
                    )
                for tree_id, seed, path in requests:
                    sum_rows = partial(bins.sums_by_code, codes[tree_id], gradients)
                    sums = (
                        sum_rows(mask & is_sampled(seed))
                        if node_sums is None
                        else node_sums - sum_rows(mask & ~is_sampled(seed))
                    )
                    histogram = (
                        bins.folded(sums, bin_counts.sum())
                        .take(bin_indices[tree_id])
                        .view(float)
                        .reshape(-1, 2)
                    )
                    totals[tree_id][path] = totals[tree_id].get(
                        path, 0
                    ) + histogram.T.astype(np.int64, "C")
    yield from totals.items()


def answers(
    asked: SplitRequests,
    bin_counts: np.ndarray,
    unit: float,
    measured: Iterable[NodeHistograms],
) -> Iterator[tuple[int, BestSplits]]:
    """Merge partial histograms by tree and yield the best splits for each tree that is still growing."""
    totals = defaultdict(dict)
    for tree_id, by_path in measured:
        if tree_id in asked:
            totals[tree_id] |= {
                path: totals[tree_id].get(path, 0) + sums
                for path, sums in by_path.items()
            }
    for tree_id, by_path in totals.items():
        *_, request = asked[tree_id]
        yield tree_id, request.answer(by_path, bin_counts, unit)


def leaf_sums(
    steps: MarginUpdates,
    leaves: Mapping[int, np.ndarray],
    counting: bool,
    unit: float,
    state: ShardState,
) -> list[np.ndarray]:
    """Sum the sampled rows' residuals and weights per model and leaf, after applying the preceding trees.

    If ``counting``, the row count is prepended as the first column. ``leaves`` masks the nodes to return from the
    block's last trees. Earlier trees only update the margins.
    """
    results, chunks = [], list(_iter_chunks(state))
    for model_id, block_steps in steps.items():
        skipped = len(block_steps) - len(leaves[model_id])
        shape = (len(block_steps) - skipped, 2 * len(block_steps[-1]))
        slot_steps = [s.repeat(2) for s in block_steps[skipped:]]
        counts = np.zeros(shape, np.int64)
        gradients = np.zeros(shape, complex)
        for chunk in chunks:
            margins = _compute_margins(
                chunk, model_id, {model_id: block_steps[:skipped]}
            ).copy()
            for tree_idx, compact_slots in enumerate(
                chunk["slots"][model_id][skipped:]
            ):
                slots = compact_slots.astype(np.intp)
                np.add.at(
                    gradients[tree_idx],
                    slots,
                    _quantize_gradients(chunk, margins, unit),
                )
                if counting:
                    counts[tree_idx] += np.bincount(slots, minlength=shape[1])
                margins += slot_steps[tree_idx].take(slots, mode="clip")
        sums = (
            [counts, gradients.real, gradients.imag]
            if counting
            else [gradients.real, gradients.imag]
        )
        results.append(
            np.stack(sums, axis=-1)[:, 1::2][leaves[model_id]].astype(np.int64)
        )
    return results


def margins_by_round(
    steps: MarginUpdates, skipped: int, state: ShardState
) -> Iterator[np.ndarray]:
    """Yield each model's margins after every tree in its block, omitting the first ``skipped`` trees."""
    for model_id, block_steps in steps.items():
        yield from islice(
            _iter_cumulative_margins(state, model_id, block_steps), skipped + 1, None
        )


def count_margins_by_range(
    label: int, margins: np.ndarray, bounds: Sequence[float]
) -> Iterator[tuple[int, MarginCounts]]:
    """Yield one label's row counts per distinct margin, keyed by the index of their range in ``bounds``."""
    distinct, counts = np.unique(margins, return_counts=True)
    for range_idx, (start, end) in enumerate(
        pairwise([0, *distinct.searchsorted(bounds), len(distinct)])
    ):
        if start < end:
            range_counts = counts[start:end]
            yield range_idx, (
                label,
                _delta_encode(distinct[start:end]),
                range_counts.astype(np.min_scalar_type(range_counts.max())),
            )


def contest(pieces: Iterable[MarginCounts]) -> tuple[int, int, int]:
    """Return the negative count, the positive count and twice the positives' Mann-Whitney U statistic."""
    by_label = [(np.empty(0), np.empty(0, np.int64))], [
        (np.empty(0), np.empty(0, np.int64))
    ]
    for label, encoded, counts in pieces:
        by_label[label].append((_delta_decode(encoded), counts.astype(np.int64)))
    (neg_margins, neg_counts), (pos_margins, pos_counts) = map(
        _sort_margin_counts, by_label
    )
    neg_cumsum = np.append(0, neg_counts.cumsum())
    twice_u = (
        neg_cumsum[neg_margins.searchsorted(pos_margins)]
        + neg_cumsum[neg_margins.searchsorted(pos_margins, side="right")]
    )
    # The pair count can overflow int64 only with billions of rows.
    dtype = np.int64 if neg_cumsum[-1] + pos_counts.sum() < 2**31 else object
    return (
        int(neg_cumsum[-1]),
        int(pos_counts.sum()),
        int(pos_counts.astype(dtype) @ twice_u.astype(dtype)),
    )


def _sort_margin_counts(
    counted: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    margins, counts = map(np.concatenate, zip(*counted))
    order = margins.argsort(stable=True)
    return margins[order], counts[order]


def _delta_encode(margins: np.ndarray) -> np.ndarray:
    """Delta-encode the bits of sorted margins, one row per byte, so the high bytes compress well in a shuffle."""
    return (
        np.diff(margins.view(np.int64), prepend=0)
        .view(np.uint8)
        .reshape(-1, 8)
        .T.copy()
    )


def _delta_decode(encoded: np.ndarray) -> np.ndarray:
    return encoded.T.copy().view(np.int64).cumsum().view(float)


def _iter_chunks(state: ShardState) -> Iterator[ShardState]:
    for start in range(0, len(state["labels"]), ROWS_PER_CHUNK):
        rows = slice(start, start + ROWS_PER_CHUNK)
        yield {
            "labels": state["labels"][rows].astype(float),
            "margins": {
                model_id: margins[rows]
                for model_id, margins in state["margins"].items()
            },
            "slots": {
                model_id: [slots[rows] for slots in block]
                for model_id, block in state["slots"].items()
            },
        }


def _iter_cumulative_margins(
    state: ShardState, model_id: int, steps: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    updates = (
        tree_steps.repeat(2).take(slots)
        for tree_steps, slots in zip(steps, state["slots"][model_id])
    )
    return accumulate(updates, initial=state["margins"][model_id])


def _compute_margins(
    state: ShardState, model_id: int, finished: MarginUpdates
) -> np.ndarray:
    *_, margins = _iter_cumulative_margins(state, model_id, finished.get(model_id, ()))
    return margins


def _quantize_gradients(
    state: ShardState, margins: np.ndarray, unit: float
) -> np.ndarray:
    """Quantize each row's residual and weight to ``unit``, packed as a complex number so both are summed at once."""
    probability = probabilities(margins)
    gradients = np.empty(len(margins), complex)
    np.subtract(state["labels"], probability, out=gradients.real)
    np.multiply(probability, 1 - probability, out=gradients.imag)
    components = gradients.view(float)
    components *= 1 / unit
    np.rint(components, out=components)
    return gradients


def _subsample_mask(state: ShardState, seed: int, row_share: float) -> np.ndarray:
    """Return a mask of sampled rows, using multiplication by a random odd number as a universal hash."""
    return state["places"] * np.uint64(seed | 1) < int(row_share * 2**32) * 2**32


def _leaf_slot_indices(
    splits: Splits, is_sampled: np.ndarray, bins: BundledBins
) -> np.ndarray:
    return (
        predict_leaves(splits, bins).astype(np.min_scalar_type(2 * len(splits[0]) - 1))
        * 2
        + is_sampled
    )


def _path_mask(
    conditions: Iterable[tuple[int, int, int]], bins: BundledBins
) -> np.ndarray:
    """Return a mask of the rows that satisfy every split condition on a path."""
    mask = np.ones(bins.shape[1], bool)
    for feature_idx, threshold, side in conditions:
        mask &= (
            bins[feature_idx] >= threshold if side else bins[feature_idx] < threshold
        )
    return mask
