"""Find the minimum-cost edits that make a sequence of turns a valid conversation, using weighted CYK parsing.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs.
The grammar is in Chomsky normal form. Each nonterminal is named after the initials of the first and last role in the
span it derives, and ``EMPTY`` derives a span with no remaining turns. Terminal rules keep a turn, change its role
or delete it. Insertions consume no input, so they are applied as a closure over every chart cell instead of as rules.

A cell maps each nonterminal to its minimum (cost, edit script) pair, where the script has one letter per edit. Scripts
with the same span and cost are never proper prefixes of each other, so tie-breaking preserves optimal substructure.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
EDIT_COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# Penalty for leaving a truncated turn in the conversation.
TRUNCATION_COST = 3

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
# Allowed pairs of consecutive roles, by initial.
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

EMPTY = ""
NONTERMINALS = (EMPTY, "ss", "su", "sa", "uu", "ua", "au", "aa")
START_SYMBOLS = (EMPTY, "sa", "ua")
# Productions as (head, left, right) tuples.
BINARY_RULES = tuple(
    ((left + right)[:1] + (left + right)[-1:], left, right)
    for left in NONTERMINALS
    for right in NONTERMINALS
    if EMPTY in (left, right) or left[-1] + right[0] in VALID_ROLE_TRANSITIONS
)

# CYK is cubic in the chart width, so longer inputs are parsed hierarchically in chunks.
CHART_WIDTH = 10
_CHART_CACHE_SIZE = 2**15

# The terminal symbol for a turn: (role initial, fault or None).
Symbol = tuple[str, str | None]
Derivation = tuple[int, str]
ChartCell = dict[str, Derivation]


def _select_min_cost(derivations: Iterable[tuple[str, Derivation]]) -> ChartCell:
    cell = {}
    for head, derivation in derivations:
        if head not in cell or derivation < cell[head]:
            cell[head] = derivation
    return cell


def _apply_binary_rules(
    left: ChartCell, right: ChartCell
) -> Iterator[tuple[str, Derivation]]:
    for head, left_symbol, right_symbol in BINARY_RULES:
        if left_symbol in left and right_symbol in right:
            yield head, (
                left[left_symbol][0] + right[right_symbol][0],
                left[left_symbol][1] + right[right_symbol][1],
            )


def _build_insertion_cell() -> ChartCell:
    """Build the cell for an empty span, containing everything derivable by insertions alone."""
    cell = {EMPTY: (0, ""), **dict.fromkeys(("uu", "aa"), (EDIT_COSTS[INSERT], INSERT))}
    while (expanded := _select_min_cost(_apply_binary_rules(cell, cell))) != cell:
        cell = expanded
    return cell


_INSERTION_CELL = _build_insertion_cell()


def _insertion_closure(cell: ChartCell) -> ChartCell:
    """Add the derivations reachable by inserting turns before and after the span."""
    return _select_min_cost(
        _apply_binary_rules(
            _select_min_cost(_apply_binary_rules(_INSERTION_CELL, cell)),
            _INSERTION_CELL,
        )
    )


def _build_terminal_cell(symbol: Symbol) -> ChartCell:
    role_initial, fault = symbol
    cell = {EMPTY: (EDIT_COSTS[DELETE], DELETE)}
    if fault not in (BLANK, DUPLICATE):
        edits = {"uu": REROLE, "aa": REROLE} | (
            {2 * role_initial: KEEP} if role_initial in ("s", "u", "a") else {}
        )
        penalty = TRUNCATION_COST * (fault == TRUNCATED)
        cell |= {
            head: (EDIT_COSTS[edit] + penalty, edit) for head, edit in edits.items()
        }
    return _insertion_closure(cell)


def cyk_parse(cells: Sequence[ChartCell]) -> ChartCell:
    """Fill the CYK chart bottom-up from adjacent cells, trying every split point, and return the root cell."""
    chart = {(start, start + 1): cell for start, cell in enumerate(cells)}
    for length in range(2, len(cells) + 1):
        for start in range(len(cells) - length + 1):
            end = start + length
            splits = (
                _apply_binary_rules(chart[start, middle], chart[middle, end])
                for middle in range(start + 1, end)
            )
            chart[start, end] = _insertion_closure(
                _select_min_cost(chain.from_iterable(splits))
            )
    return chart[0, len(cells)] if cells else _INSERTION_CELL


def combine_cells(cells: Sequence[ChartCell]) -> ChartCell:
    """Run ``cyk_parse`` in chunks, in linear time. This is exact, as any derivation can split between any two turns."""
    while len(cells) > CHART_WIDTH:
        cells = [cyk_parse(chunk) for chunk in batched(cells, CHART_WIDTH)]
    return cyk_parse(cells)


class Parser:
    """Parses turn sequences and caches the results, since most conversations follow one of a few patterns."""

    def __init__(self) -> None:
        self._top_of = lru_cache(_CHART_CACHE_SIZE)(
            lambda symbols: cyk_parse(list(map(_build_terminal_cell, symbols)))
        )

    def cell_of(self, symbols: Iterable[Symbol]) -> ChartCell:
        """Return the chart cell that spans all ``symbols``."""
        return combine_cells(
            [self._top_of(chunk) for chunk in batched(symbols, CHART_WIDTH)]
        )


def find_best_repair(cell: ChartCell) -> Derivation:
    """Return the cost and edit script of the minimum-cost repair, breaking ties by the script's ASCII order."""
    return min(cell[symbol] for symbol in START_SYMBOLS if symbol in cell)
