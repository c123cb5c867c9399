"""A count-min sketch (Cormode and Muthukrishnan, 2005), sharded into slices so that it scales with its input.

An item's hash determines a slice and a 32-bit code, and the code selects one counter in each row of that slice.
Almost all counters in a single partition's sketch are zero, so it is shuffled in sparse form, as codes and counts.
No task ever holds more than one slice of the merged sketch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from vouchercast.llm.batches import mix64

_CODE_BITS = np.uint64(32)


@dataclass(frozen=True)
class SketchDimensions:
    """Dimensions of a sketch: ``slices`` slices, each with ``depth`` rows of ``width`` counters."""

    slices: int
    width: int
    depth: int

    @classmethod
    def for_items(
        cls,
        num_items: int,
        min_slices: int,
        max_width: int,
        counters_per_item: float,
        depth: int,
    ) -> SketchDimensions:
        """Size a sketch for ``num_items`` items, with ``counters_per_item`` counters per item in each row."""
        num_counters = max(1, math.ceil(num_items * counters_per_item))
        num_slices = min_slices * math.ceil(num_counters / (max_width * min_slices))
        return cls(num_slices, math.ceil(num_counters / num_slices), depth)

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slice index and code of each unsigned 64-bit hash. Sorted hashes give sorted slice indices."""
        return _scale_hashes(hashes, self.slices), hashes.astype(np.uint32)


class SketchSlice:
    """The counters for one slice of the sketch."""

    def __init__(self, dimensions: SketchDimensions) -> None:
        self._counters = np.zeros((dimensions.depth, dimensions.width), np.uint32)

    def merge(self, codes: np.ndarray, counts: np.ndarray) -> None:
        """Merge a sparse sketch into this slice. The result does not depend on merge order."""
        for row, counters in enumerate(self._counters):
            np.add.at(counters, self._cells(codes, row), counts.astype(np.uint32))

    def estimate(self, codes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the total count merged for each code."""
        return np.min(
            [
                counters.take(self._cells(codes, row))
                for row, counters in enumerate(self._counters)
            ],
            axis=0,
        )

    def _cells(self, codes: np.ndarray, row: int) -> np.ndarray:
        return _scale_hashes(
            mix64(mix64(codes | np.uint64(row) << _CODE_BITS)), self._counters.shape[1]
        )


def _scale_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly to ``[0, num_buckets)`` using their upper 32 bits."""
    return ((hashes >> _CODE_BITS) * np.uint64(num_buckets) >> _CODE_BITS).view(
        np.int64
    )
