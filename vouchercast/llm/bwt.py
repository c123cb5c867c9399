"""Find repeated substrings in a text shard using its suffix array and Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed from the BWT alone, in order of increasing length
(Beller, Gog, Ohlebusch and Schnattinger, 2013), so the search can stop at the target length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from vouchercast.llm.batches import lengths_to_offsets

# Two sentinels sort before the 256 byte values: the end-of-text marker and the segment separator.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only 0."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    prefix_length = (63 - size.bit_length()) // symbol_bits
    padded = np.pad(symbols.astype(np.int64), (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]
    ranks = np.empty(size, np.int32)
    suffixes = positions = np.arange(size)
    while len(positions):
        order, keys = _sort_with_indices(keys)
        suffixes = suffixes.take(order)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = tie_starts = np.maximum.accumulate(
            positions * is_boundary[:-1]
        )
        # Re-sort only the suffixes that are still tied, doubling the prefix length.
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        suffixes = suffixes.take(tied)
        positions = positions.take(tied)
        keys = tie_starts.take(tied) * size + ranks.take(suffixes + prefix_length)
        prefix_length *= 2
    return _invert_permutation(ranks)


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and the sorted keys.

    Indices are packed into the keys when they fit, because a plain sort is much faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return order, keys.take(order)
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, packed >> index_bits


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation), dtype=np.int32)
    return inverse


class _BackwardSearch:
    """BWT backward search, mapping a string's suffix array interval to those of its one-symbol left extensions."""

    def __init__(self, bwt: np.ndarray) -> None:
        self.runs = np.cumsum(np.append(True, bwt[1:] != bwt[:-1]), dtype=np.int32)
        self.last_to_first = _invert_permutation(np.argsort(bwt, kind="stable"))
        # Build a wavelet matrix from the lowest bit up, so its last level is sorted like the suffixes' first symbols.
        self.zeros_before = []
        for bit in range(int(bwt.max()).bit_length()):
            is_zero = bwt & (1 << bit) == 0
            self.zeros_before.append(
                np.cumsum(np.append(False, is_zero), dtype=np.int32)
            )
            bwt = np.append(bwt.compress(is_zero), bwt.compress(~is_zero))

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the left-extended interval for each input interval and each distinct symbol preceding its string."""
        is_single_run = self.runs.take(starts) == self.runs.take(ends - 1)
        single_run = np.flatnonzero(is_single_run)
        multi_run = np.flatnonzero(~is_single_run)
        single_run_starts = self.last_to_first.take(starts.take(single_run))
        single_run_ends = single_run_starts + (ends - starts).take(single_run)
        intervals = np.stack([starts.take(multi_run), ends.take(multi_run)])
        for zero_counts in self.zeros_before:
            zero_ranks = zero_counts.take(intervals)
            intervals = np.hstack(
                [zero_ranks, zero_counts[-1] + intervals - zero_ranks]
            )
            intervals = intervals.compress(intervals[0] < intervals[1], axis=1)
        return np.append(single_run_starts, intervals[0]), np.append(
            single_run_ends, intervals[1]
        )


def compute_bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in sorted order, capped at ``limit``.

    Level ``n`` of the breadth-first search holds the intervals of strings with ``n + 1`` symbols. If an interval
    ends at a boundary not visited at an earlier level, the LCP at that boundary is exactly ``n``. Only those
    intervals are extended further, so the work is linear in the text length.
    """
    search = _BackwardSearch(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.min_scalar_type(limit))
    lcp[[0, -1]] = 0
    starts, ends = np.array([[0], [len(bwt)]], np.int32)
    for length in range(limit):
        starts, ends = search.extend(starts, ends)
        unvisited = np.flatnonzero(lcp.take(ends) == limit)
        if not len(unvisited):
            break
        starts = starts.take(unvisited)
        ends = ends.take(unvisited)
        lcp[ends] = length
    return lcp[:-1]


def mark_repeated_substrings(segments: Sequence[bytes], length: int) -> np.ndarray:
    """Return one flag per substring of ``length`` bytes, in order, that is true if it duplicates an earlier one.

    Each segment must be at least ``length`` bytes long. Substrings never cross segment boundaries.
    """
    sizes = np.array([len(segment) for segment in segments])
    ends = lengths_to_offsets(sizes + 1)[1:] - 1
    symbols = (
        np.frombuffer(b" ".join([*segments, b" "]), np.uint8).astype(np.uint16)
        + _FIRST_BYTE
    )
    symbols[ends], symbols[-1] = _SEPARATOR, _END
    # Compact the alphabet so that sort keys fit more symbols and the wavelet matrix needs fewer levels.
    symbols = (np.cumsum(np.bincount(symbols) > 0, dtype=np.uint16) - 1).take(symbols)
    suffix_array = build_suffix_array(symbols)
    is_group_start = (
        compute_bounded_lcp(symbols.take(suffix_array - 1), length) < length
    )
    first_occurrences = np.minimum.reduceat(
        suffix_array, np.flatnonzero(is_group_start)
    )
    is_duplicate = np.ones(len(symbols), bool)
    is_duplicate[first_occurrences] = False
    return is_duplicate[:-1][
        np.arange(len(symbols) - 1) + length <= np.repeat(ends, sizes + 1)
    ]
