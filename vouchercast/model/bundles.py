"""Lossless feature bundling: correlated features in a shard's bin matrix are encoded as a single column.

Features that describe the same merchant, or count the same few receipts, have far fewer distinct combinations than
their bins allow. Each row stores one code per bundle, so building a histogram takes one addition per row and bundle.
The per-code sums are then aggregated into per-bin sums. Uncorrelated features each get a separate bundle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# Aggregating a combination into bins costs as much as adding a row, so cardinality must stay far below the row count.
ROWS_PER_COMBINATION = 128
# Small enough for a chunk's codes to stay in the CPU cache while each bundle is summed in turn.
_ROWS_PER_CHUNK = 2**12
# Check a feature on 1/divisor of the rows first, which rejects most unsuitable bundles early.
_TRIAL_DIVISORS = (64, 8)


@dataclass
class _Bundle:
    """Dictionary-encoded bin combinations: one code per row, and the number of distinct codes."""

    codes: np.ndarray
    size: int = 1

    def meet(self, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's (code, bin) pair encoded as an integer, and a mask of the observed pairs."""
        num_bins = int(column.max()) + 1
        pairs = self.codes[: len(column)] * num_bins + column
        observed = np.zeros(self.size * num_bins, bool)
        observed[pairs] = True
        return pairs, observed

    def size_with(self, column: np.ndarray, limit: int) -> int | None:
        """Return the cardinality with ``column`` added, or None if it exceeds both the current size and ``limit``."""
        for divisor in (*_TRIAL_DIVISORS, 1):
            size = np.count_nonzero(self.meet(column[: 1 + len(column) // divisor])[1])
            if size > max(self.size, limit):
                return None
        return size

    def include(self, column: np.ndarray) -> None:
        pairs, observed = self.meet(column)
        self.codes, self.size = (observed.cumsum() - 1).take(pairs), np.count_nonzero(
            observed
        )


def bundle_features(bins: np.ndarray, bin_counts: np.ndarray) -> dict[str, np.ndarray]:
    """Encode ``bins`` (one row per feature) for ``BundledBins``. Each feature joins the bundle it expands least."""
    row_count = bins.shape[1]
    bundles = []
    bundle_ids = []
    for column in bins:
        sizes = [
            bundle.size_with(column, row_count // ROWS_PER_COMBINATION)
            for bundle in bundles
        ]
        candidates = [i for i, size in enumerate(sizes) if size is not None]
        bundle_ids.append(
            min(
                candidates,
                key=lambda i: sizes[i] / bundles[i].size,
                default=len(bundles),
            )
        )
        if not candidates:
            bundles.append(_Bundle(np.zeros(row_count, np.intp)))
        bundles[bundle_ids[-1]].include(column)
    offsets = np.cumsum([0, *(bundle.size for bundle in bundles)])
    codes = np.empty((row_count, len(bundles)), np.min_scalar_type(offsets[-1]))
    row_by_code = np.empty(offsets[-1], np.intp)
    for bundle_id, bundle in enumerate(bundles):
        codes[:, bundle_id] = bundle.codes + offsets[bundle_id]
        row_by_code[offsets[bundle_id] :][bundle.codes] = np.arange(row_count)
    feature_codes = [
        np.arange(offsets[i], offsets[i + 1], dtype=codes.dtype) for i in bundle_ids
    ]
    feature_bins = [
        column[row_by_code[bundle_codes]]
        for column, bundle_codes in zip(bins, feature_codes)
    ]
    cells = np.concatenate(
        [
            offset + bin_ids
            for offset, bin_ids in zip(bin_counts.cumsum() - bin_counts, feature_bins)
        ]
    )
    filled_cells, code_counts = np.unique(cells, return_counts=True)
    return {
        "codes": codes,
        "homes": np.array(bundle_ids),
        "starts": offsets,
        "bins_of_codes": np.concatenate(feature_bins),
        "filled_cells": filled_cells,
        "codes_by_cell": np.concatenate(feature_codes)[cells.argsort()],
        "cell_starts": code_counts.cumsum() - code_counts,
    }


class BundledBins:
    """A view over ``bundle_features`` output. Like the original matrix, it has a ``shape`` and one row per feature."""

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self._arrays = arrays
        self._codes = arrays["codes"]
        self._own_codes = {}
        self._decoded = {}
        self._ends = np.diff(arrays["starts"])[arrays["homes"]].cumsum()
        self._codes_by_cell = arrays["codes_by_cell"].astype(np.intp)
        self.shape = (len(self._ends), len(self._codes))
        self.dtype = arrays["bins_of_codes"].dtype

    def __getitem__(self, position: int) -> np.ndarray:
        if position not in self._decoded:
            bundle_id = self._arrays["homes"][position]
            offsets = self._arrays["starts"]
            end = self._ends[position]
            if bundle_id not in self._own_codes:
                self._own_codes[bundle_id] = (
                    self._codes[:, bundle_id] - offsets[bundle_id]
                )
            size = offsets[bundle_id + 1] - offsets[bundle_id]
            self._decoded[position] = self._arrays["bins_of_codes"][
                end - size : end
            ].take(self._own_codes[bundle_id])
        return self._decoded[position]

    def codes_of(self, feature_indices: np.ndarray) -> list[int]:
        """Return the IDs of the bundles that contain any of the given features."""
        return np.unique(self._arrays["homes"][feature_indices]).tolist()

    def sums_by_code(
        self, bundle_ids: Sequence[int], values: np.ndarray, row_mask: np.ndarray
    ) -> np.ndarray:
        """Sum ``values`` by code for the given bundles, over the rows selected by ``row_mask``."""
        row_indices = np.flatnonzero(row_mask)
        sums = np.zeros(self._arrays["starts"][-1], values.dtype)
        for start in range(0, len(row_indices), _ROWS_PER_CHUNK):
            chunk = row_indices[start : start + _ROWS_PER_CHUNK]
            codes = self._codes.take(chunk, axis=0).T
            chunk_values = values.take(chunk)
            for bundle_id in bundle_ids:
                np.add.at(sums, codes[bundle_id].astype(np.intp), chunk_values)
        return sums

    def folded(self, sums_by_code: np.ndarray, total_bins: int) -> np.ndarray:
        """Aggregate per-code sums into a flat histogram over the bins of all features."""
        sums = np.zeros(total_bins, sums_by_code.dtype)
        ordered_sums = sums_by_code.take(self._codes_by_cell)
        sums[self._arrays["filled_cells"]] = np.add.reduceat(
            ordered_sums, self._arrays["cell_starts"]
        )
        return sums
