"""Vertical partitioning of a suffix tree into subtrees that fit a memory budget (based on Mansour et al., 2011).

Suffixes are counted by their first word. Any prefix whose suffix count exceeds the budget is extended by one
word and its suffixes are recounted, until all prefixes fit. The prefixes are then packed into groups.

Prefixes are counted in a fixed number of cells (hash buckets) per length. Prefixes in the same cell are extended or
assigned together, which keeps results exact and the plan small regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Caps the plan, which is sent to every task, at 36 MiB per word of the longest prefix.
MAX_CELLS = 2**22


@dataclass(frozen=True)
class PrefixPlan:
    """Lookup tables, indexed by prefix length and cell, that mark a cell as ``extended`` or map it to its groups.

    A cell covers ``spans`` consecutive groups starting at ``groups``. Its span is 1 unless it exceeds the budget.
    """

    extended: np.ndarray
    groups: np.ndarray | None = None
    spans: np.ndarray | None = None

    @property
    def group_count(self) -> int:
        """Total number of groups. Group IDs are zero-based."""
        return int(self.groups[-1, -1] + self.spans[-1, -1])

    def assign(self, prefix_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group and the length of its partitioning prefix."""
        levels, cells = self.locate(prefix_hashes)
        salts = (prefix_hashes[-1] >> np.uint64(40)).view(np.int64)
        return (
            self.groups[levels, cells] + salts % self.spans[levels, cells],
            levels + 1,
        )

    def locate(self, prefix_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's final level and cell, given one row of hashes per prefix length."""
        cell_count = np.uint64(self.extended.shape[1])
        cells = (prefix_hashes[0] % cell_count).view(np.int64)
        levels = np.zeros(len(cells), np.int64)
        unresolved = np.flatnonzero(self.extended[0].take(cells))
        for level in range(1, len(self.extended)):
            levels[unresolved], cells[unresolved] = (
                level,
                prefix_hashes[level].take(unresolved) % cell_count,
            )
            unresolved = unresolved[self.extended[level].take(cells[unresolved])]
        return levels, cells


def plan_groups(
    count_longest_prefixes: Callable[[PrefixPlan], np.ndarray],
    cell_count: int,
    depth: int,
    budget: int,
    min_groups: int,
) -> PrefixPlan:
    """Choose prefixes of up to ``depth`` words and pack them into groups of at most ``budget`` suffixes.

    ``count_longest_prefixes`` scans the corpus once and counts, per cell, the suffixes that reach a plan's deepest
    level. The budget is lowered if needed to produce ``min_groups``. Only a cell of full-length prefixes can exceed it,
    in which case its prefixes are spread across multiple groups. Each takes a single leaf regardless of its frequency.
    """
    extended, sizes = np.zeros((0, min(cell_count, MAX_CELLS)), bool), []
    while not sizes or extended[-1].any():
        extended = np.pad(extended, ((0, 1), (0, 0)))
        sizes.append(count_longest_prefixes(PrefixPlan(extended)))
        budget = min(budget, max(1, int(sizes[0].sum()) // min_groups))
        extended[-1] = (sizes[-1] > budget) & (len(sizes) < depth)
    tables = _pack_cells_into_groups(np.where(extended, 0, sizes).ravel(), budget)
    return PrefixPlan(
        extended, *(table.astype(np.int32).reshape(extended.shape) for table in tables)
    )


def _pack_cells_into_groups(
    sizes: np.ndarray, budget: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack consecutive cells into groups. Return each cell's first group and number of groups."""
    cum_sizes = np.cumsum(sizes)
    spans = np.maximum(1, -(-sizes // budget))
    new_group_counts, start = np.zeros_like(spans), 0
    while start < len(sizes):
        new_group_counts[start] = spans[start]
        start = max(
            start + 1,
            int(
                np.searchsorted(
                    cum_sizes, cum_sizes[start] - sizes[start] + budget, side="right"
                )
            ),
        )
    return np.cumsum(new_group_counts) - spans, spans
