"""Detect faults in conversations and repair their structure using the edits selected by ``repair_grammar``.

Conversations are processed in parts with a bounded number of turns. Almost all fit in one part and are sorted, parsed
and repaired after a single shuffle. Longer ones use a distributed sort, each part is parsed locally, and only the
parts' chart cells are shuffled to be combined.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    greatest,
    lag,
    left,
    lit,
    right,
    row_number,
    rtrim,
    sort_array,
    struct,
    try_subtract,
    try_sum,
    when,
)

from vouchercast.llm.frames import look_up, map_records, settle
from vouchercast.llm.ordering import with_preceding_weight
from vouchercast.llm.repair_grammar import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    VALID_ROLE_TRANSITIONS,
    TRUNCATED,
    ChartCell,
    Parser,
    find_best_repair,
    combine_cells,
)

TURNS_PER_PART = 1024
ISSUE_TYPES = ("gaps", *FAULTS, "illegal")

_SORT_COLUMNS = ("turn", "role", "text")
_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
# A repaired conversation ends with an assistant turn, so a turn's role is determined by the number of turns after it.
_REVERSE_ROLE_ORDER = ("assistant", "user")

_CONVERSATION_FIELD = "conversation struct<conv_id: bigint>"
_CELLS_SCHEMA = f"{_CONVERSATION_FIELD}, part bigint, cell array<struct<head: string, cost: bigint, audit: string>>"
_PLANS_SCHEMA = (
    f"{_CONVERSATION_FIELD}, part bigint, cost bigint, audit string, turns_after bigint"
)
_COUNT_FIELDS = ", ".join(f"{name} bigint" for name in ISSUE_TYPES)
_REPAIRS_SCHEMA = f"""
    conv_id bigint, part bigint, {_COUNT_FIELDS}, cost bigint, audit string,
    turns array<struct<role: string, text: string>>"""
_REPORTS_SCHEMA = f"conv_id bigint, {_COUNT_FIELDS}, cost bigint, audit string, repaired_sha256 string"


def repair_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Repair the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), returning a row per ``part``.

    Each row has the repaired ``turns``, the ``audit`` of the edits applied, the total edit ``cost`` of the whole
    conversation, and the part's issue counts. A turn is counted under the first fault that applies: ``blank`` if it is
    only whitespace, ``duplicate`` if the same role and text appeared earlier in the conversation, ``truncated`` if it
    does not end in one of ``.!?``. ``illegal`` counts invalid role transitions and ``gaps`` counts skipped turn numbers.

    Turns are ordered by ``turn`` (nulls first), then by role and text, so a repeated row counts as a duplicate. A null
    role or text is treated as empty. Roles are compared by their first character. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, empty input gives an empty result, and ``turns_per_part`` does not affect
    which edits are chosen.
    """
    if turns_per_part < 2:
        raise ValueError(f"A part needs at least two turns, not {turns_per_part}")
    normalized_turns = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        col("turn").cast("bigint"),
        *(coalesce(col(name), lit("")).alias(name) for name in ("role", "text")),
    )
    long_conversations = settle(
        normalized_turns.groupBy("conversation")
        .count()
        .filter(col("count") > turns_per_part)
    )
    single_part_turns = _index_turns_with_windows(
        normalized_turns.join(long_conversations, "conversation", "left_anti")
    )
    repaired = map_records(
        _group_into_parts(single_part_turns, turns_per_part),
        _repair_parts,
        _REPAIRS_SCHEMA,
    )
    (max_turns,) = long_conversations.agg(F.max("count")).first()
    if max_turns is None:
        return repaired
    parts = settle(
        _group_into_parts(
            _index_turns_with_ranges(
                normalized_turns.join(long_conversations, "conversation", "left_semi")
            ),
            turns_per_part,
        )
    )
    parts_with_plans = parts.join(
        _build_repair_plans(parts, max_turns, turns_per_part), ["conversation", "part"]
    )
    return repaired.union(map_records(parts_with_plans, _repair_parts, _REPAIRS_SCHEMA))


def build_repair_reports(repaired: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output to one row per conversation: issue counts, ``cost`` and full ``audit``.

    ``repaired_sha256`` is the digest of the repaired turns as ``role:text`` lines, computed one part at a time.
    """
    return map_records(
        repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _aggregate_reports,
        _REPORTS_SCHEMA,
    )


def _index_turns_with_windows(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, the ``previous`` turn's number and role, and the duplicate flag ``seen``."""
    conversation_window = Window.partitionBy("conversation").orderBy(*_SORT_COLUMNS)
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "position"
    )
    indexed_turns = turns.withColumns(
        {
            "position": row_number().over(conversation_window) - 1,
            "previous": lag(struct("turn", "role")).over(conversation_window),
        }
    )
    return indexed_turns.withColumn("seen", row_number().over(duplicate_window) > 1)


def _index_turns_with_ranges(turns: DataFrame) -> DataFrame:
    """Index turns like ``_index_turns_with_windows``, without moving a whole conversation into one task.

    Rows are assigned a global row number, which is then used as a join key.
    """
    numbered_turns = settle(
        with_preceding_weight(
            turns.withColumn("one", lit(1)), ["conversation", *_SORT_COLUMNS], "one"
        )
    )
    start_offsets = numbered_turns.groupBy("conversation").agg(
        F.min("before").alias("opening")
    )
    first_occurrences = numbered_turns.groupBy("conversation", "role", "text").agg(
        F.min("before").alias("before")
    )
    previous_turns = numbered_turns.selectExpr(
        "conversation", "before + 1 AS before", "struct(turn, role) AS previous"
    )
    return (
        look_up(numbered_turns, start_offsets, "conversation", spread_by="before")
        .join(
            first_occurrences.selectExpr("conversation", "before", "false AS seen"),
            ["conversation", "before"],
            "left",
        )
        .join(previous_turns, ["conversation", "before"], "left")
        .withColumns(
            {"position": col("before") - col("opening"), "seen": col("seen").isNull()}
        )
    )


def _group_into_parts(indexed_turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return one row per part, with its issue counts and sorted ``turns``."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(col("seen"), DUPLICATE)
        .when(~last_char.isin(*_SENTENCE_TERMINATORS), TRUNCATED)
    )
    classified_turns = indexed_turns.withColumns(
        {"fault": fault, "initial": left("role", lit(1))}
    )
    role_transition = concat(left("previous.role", lit(1)), "initial")
    gap_size = greatest(try_subtract("turn", "previous.turn") - 1, lit(0))
    return classified_turns.groupBy(
        "conversation", expr(f"position div {turns_per_part}").alias("part")
    ).agg(
        try_sum(gap_size).alias("gaps"),
        *(count_if(col("fault") == name).alias(name) for name in FAULTS),
        count_if(~role_transition.isin(*VALID_ROLE_TRANSITIONS)).alias("illegal"),
        sort_array(
            collect_list(struct("position", "initial", "fault", "role", "text"))
        ).alias("turns"),
    )


def _build_repair_plans(
    parts: DataFrame, max_turns: int, turns_per_part: int
) -> DataFrame:
    """Plan multi-part repairs: each part gets its slice of the best audit and the count of repaired turns after it."""
    symbols = parts.select("conversation", "part", "turns.initial", "turns.fault")
    cells = map_records(symbols, _parse_parts, _CELLS_SCHEMA)
    turns_per_cell = turns_per_part
    while turns_per_cell < max_turns:
        grouped_cells = cells.groupBy(
            "conversation", expr(f"part div {turns_per_part}").alias("wider_part")
        )
        collected_cells = grouped_cells.agg(
            sort_array(collect_list(struct("part", "cell"))).cell.alias("cells")
        )
        cells = map_records(collected_cells, _combine_cells, _CELLS_SCHEMA)
        turns_per_cell = turns_per_cell * turns_per_part
    return map_records(
        cells, partial(_split_repair_plans, turns_per_part), _PLANS_SCHEMA
    )


def _stored(cell: ChartCell) -> list[tuple]:
    return [(head, *derivation) for head, derivation in cell.items()]


def _deserialize_cell(entries: list[dict]) -> ChartCell:
    return {entry["head"]: (entry["cost"], entry["audit"]) for entry in entries}


def _parse_parts(parts: Iterable[dict]) -> Iterator[dict]:
    parser = Parser()
    return (
        {**part, "cell": _stored(parser.cell_of(zip(part["initial"], part["fault"])))}
        for part in parts
    )


def _combine_cells(groups: Iterable[dict]) -> Iterator[dict]:
    for group in groups:
        yield {
            **group,
            "part": group["wider_part"],
            "cell": _stored(
                combine_cells(list(map(_deserialize_cell, group["cells"])))
            ),
        }


def _split_repair_plans(
    turns_per_part: int, conversations: Iterable[dict]
) -> Iterator[dict]:
    part_edits_pattern = re.compile(
        f"{INSERT}*(?:[^{INSERT}]{INSERT}*){{1,{turns_per_part}}}"
    )
    for conversation in conversations:
        cost, audit = find_best_repair(_deserialize_cell(conversation["cell"]))
        remaining_turns = len(audit) - audit.count(DELETE)
        for part_index, edits in enumerate(
            match[0] for match in part_edits_pattern.finditer(audit)
        ):
            remaining_turns -= len(edits) - edits.count(DELETE)
            yield {
                **conversation,
                "part": part_index,
                "cost": cost,
                "audit": edits,
                "turns_after": remaining_turns,
            }


def _repair_parts(parts: Iterable[dict]) -> Iterator[dict]:
    """Apply each part's repair plan. A part without a plan is a complete conversation and is parsed here."""
    parser = Parser()
    for part in parts:
        if "audit" not in part:
            cost, audit = find_best_repair(
                parser.cell_of(map(itemgetter("initial", "fault"), part["turns"]))
            )
            part |= {"cost": cost, "audit": audit, "turns_after": 0}
        yield {
            **part,
            **part["conversation"],
            "turns": _apply_edits(part["turns"], part["audit"], part["turns_after"]),
        }


def _apply_edits(
    turns: list[dict], audit: str, turns_after: int
) -> list[tuple[str, str]]:
    input_turns, repaired_turns = reversed(turns), []
    for edit in reversed(audit):
        turn = {"text": ""} if edit == INSERT else next(input_turns)
        if edit != DELETE:
            role = (
                turn["role"]
                if edit == KEEP
                else _REVERSE_ROLE_ORDER[(turns_after + len(repaired_turns)) % 2]
            )
            repaired_turns.append((role, turn["text"]))
    return repaired_turns[::-1]


def _aggregate_reports(parts: Iterable[dict]) -> Iterator[dict]:
    for _, conversation_parts in groupby(parts, itemgetter("conv_id")):
        issue_counts = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = ""
        for part in conversation_parts:
            issue_counts.update({name: part[name] or 0 for name in ISSUE_TYPES})
            audits.append(part["audit"])
            for turn in part["turns"]:
                digest.update(f"{separator}{turn['role']}:{turn['text']}".encode())
                separator = "\n"
        yield {
            **part,
            **issue_counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
