"""Bit-sliced Hamming distance search that compares one fingerprint with 64 others at a time.

Bit plane ``p`` holds bit ``p`` of every fingerprint, packed 64 to a word. The 64 distances are stored as
vertical counters, one word per counter bit, so a few bitwise operations update all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from vouchercast.llm.batches import chunk_by_weight, concat_ranges

BITS = 64
LANES = 64
# Number of planes between checks that prune blocks in which every distance exceeds the radius.
PLANES_PER_CHECK = 8
COMPARISONS_PER_STEP = 2**14

_ALL_LANES = np.uint64(2**LANES - 1)


def to_bit_matrix(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: lane ``j`` of ``planes[p, b]`` is bit ``p`` of fingerprint ``64 * b + j``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(to_bit_matrix(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple]:
    """Yield index arrays ``(i, j)`` of all pairs within Hamming ``radius`` where ``starts[i] <= j < stops[i]``."""
    planes = to_bit_planes(fingerprints)
    first_blocks = starts // LANES
    block_counts = np.where(starts < stops, (stops - 1) // LANES - first_blocks + 1, 0)
    for chunk in chunk_by_weight(block_counts, COMPARISONS_PER_STEP):
        queries = np.repeat(np.arange(chunk.start, chunk.stop), block_counts[chunk])
        blocks = concat_ranges(first_blocks[chunk], block_counts[chunk])
        lane_masks = _lane_mask_from(
            starts[queries] - blocks * LANES
        ) & ~_lane_mask_from(stops[queries] - blocks * LANES)
        matches, lane_masks = _compare_blocks(
            planes, fingerprints[queries], blocks, lane_masks, radius
        )
        rows, matched_lanes = np.nonzero(to_bit_matrix(lane_masks))
        yield queries[matches[rows]], blocks[matches[rows]] * LANES + matched_lanes


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < LANES,
        _ALL_LANES << first_lane.clip(0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _compare_blocks(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block. Return the indices of comparisons with a match and their lane masks."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_LANES * (bias >> bit & 1)) for bit in range(width)
    ]
    candidates = np.arange(len(queries))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[p, blocks] ^ (queries >> p & 1) * _ALL_LANES
            for p in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit; its carry then ripples through the rest.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counter_bits[0] & partial_sum
        counter_bits[0] ^= partial_sum
        for bit in range(1, width):
            counter_bits[bit], carry = (
                counter_bits[bit] ^ carry,
                counter_bits[bit] & carry,
            )
        lane_masks = lane_masks & ~carry
        if (plane + 2) % PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            candidates, queries, blocks, lane_masks = (
                candidates[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counter_bits = [bits[active] for bits in counter_bits]
            if not len(active):
                break
    return candidates, lane_masks
