"""Format conversations for fine-tuning with turn delimiters, escaped content and a loss mask.

Each turn consists of ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline. All control
tokens start with ``<|``, so roles and texts are escaped by inserting a backslash after any ``<`` that is followed by
zero or more backslashes and a ``|``. The text is otherwise unchanged, and removing that backslash restores it.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    inline,
    length,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from vouchercast.llm.frames import settle
from vouchercast.llm.ordering import with_preceding_weight
from vouchercast.llm.reply_trees import (
    select_best_paths,
    find_large_trees,
    message_precedence,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
# Longer conversations are split across rows so that no task has to hold an entire conversation in memory.
TURNS_PER_PART = 1024

_PATH_COLUMNS = ("leaf_id", "path_rank", "path_score")


def escape_control_tokens(text: Column) -> Column:
    """Escape the text so that it contains no control tokens."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape_control_tokens(text: Column) -> Column:
    """Restore text escaped by ``escape_control_tokens``."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _encode_role(role: Column) -> Column:
    return regexp_replace(regexp_replace(role, "%", "%25"), "\n", "%0A")


def _decode_role(role: Column) -> Column:
    return regexp_replace(regexp_replace(role, "%0A", "\n"), "%25", "%")


def format_reply_trees(
    messages_df: DataFrame,
    paths_per_tree: int = 1,
    trained_role: str = TRAINED_ROLE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the ``role`` and ``text`` along each path chosen by ``select_best_paths`` as one conversation.

    Returns ``tree_id``, ``leaf_id``, ``path_rank``, ``path_score``, the ``formatted`` text and its ``loss_mask``.
    The mask holds the zero-based ``start`` and the ``length``, in code points, of each ``trained_role`` turn's text.
    Conversations are split into ``n_parts`` rows of at most ``turns_per_part`` turns, indexed from 0 by ``part``.

    Null roles and texts are treated as empty strings. Duplicate rows for a message are resolved by precedence,
    with ties going to the smallest role and text. Other columns are ignored, and empty input gives an empty result.
    """
    contents_df = messages_df.select(
        "tree_id",
        "message_id",
        struct(message_precedence(), "role", "text").alias("content"),
    )
    return _format_paths(
        select_best_paths(messages_df, paths_per_tree),
        contents_df,
        trained_role,
        turns_per_part,
    )


def format_conversations(
    turns_df: DataFrame,
    trained_role: str = TRAINED_ROLE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format linear conversations (``conv_id``, ``turn``, ``role``, ``text``) as single-branch reply trees.

    Every row becomes a message, including duplicates. Ties on ``turn`` are broken by role and text, with nulls
    sorted last. See ``format_reply_trees`` for the output schema.
    """
    contents_df = _with_sort_position(turns_df)
    positions_df = contents_df.select("tree_id", "place", lit(1).alias("rows"))
    indexed_df = settle(
        with_preceding_weight(positions_df, ["tree_id", "place"], "rows")
    )
    # A first turn's parent ID belongs to a different tree, so that turn becomes a root.
    chains_df = indexed_df.selectExpr(
        "tree_id", "before AS message_id", "before - 1 AS parent_id", "0D AS score"
    )
    steps_df = settle(
        select_best_paths(chains_df).join(
            indexed_df.selectExpr("before AS message_id", "place"), "message_id"
        )
    )
    rekeyed_dfs = (
        df.withColumn("message_id", col("place")).drop("place")
        for df in (steps_df, contents_df)
    )
    return _format_paths(*rekeyed_dfs, trained_role, turns_per_part)


def _with_sort_position(turns_df: DataFrame) -> DataFrame:
    """Return each row's ``content`` with a unique sort key, ``place``. Texts are compared only for tied turns."""
    keyed_df = turns_df.selectExpr(
        "struct(conv_id, turn) AS slot", "struct(role, text) AS content"
    )
    duplicate_keys_df = settle(
        keyed_df.groupBy("slot").count().filter("count > 1").select("slot")
    )
    tiebreak_window = Window.partitionBy("slot").orderBy(
        *map(asc_nulls_last, ("content.role", "content.text"))
    )
    tied_df = settle(
        keyed_df.join(duplicate_keys_df, "slot", "left_semi").withColumn(
            "tie", row_number().over(tiebreak_window)
        )
    )
    unique_df = keyed_df.join(duplicate_keys_df, "slot", "left_anti").withColumn(
        "tie", lit(1)
    )
    return unique_df.union(tied_df).selectExpr(
        "slot.conv_id AS tree_id",
        "struct(slot.turn IS NULL AS unnumbered, slot.turn AS turn, tie) AS place",
        "content",
    )


def _format_paths(
    steps_df: DataFrame, contents_df: DataFrame, trained_role: str, turns_per_part: int
) -> DataFrame:
    """Match each path step with the minimum ``content`` of its message and render the turns.

    Rows partitioned by ``tree_id`` need no further shuffle, so most texts are shuffled only once. Large trees are
    partitioned by message and then by part instead, to avoid skew.
    """
    if turns_per_part < 1:
        raise ValueError(f"turns_per_part must be positive, not {turns_per_part}")
    step = struct(
        *_PATH_COLUMNS,
        "turn",
        floor(col("turn") / turns_per_part).alias("part"),
        ceil(col("n_turns") / turns_per_part).alias("n_parts"),
    )
    combined_df = contents_df.unionByName(
        steps_df.select("tree_id", "message_id", step.alias("step")),
        allowMissingColumns=True,
    )
    large_trees = find_large_trees(contents_df)
    split_dfs = [
        combined_df.filter(~large_trees.holds()).repartition("tree_id"),
        *([combined_df.filter(large_trees.holds())] if large_trees else []),
    ]
    return reduce(
        DataFrame.union,
        (_render_turns(_resolve_turns(df), trained_role) for df in split_dfs),
    )


def _resolve_turns(df: DataFrame) -> DataFrame:
    """Return one row per path step with its role and text. Each message collects at most one step per selected path."""
    messages_df = df.groupBy("tree_id", "message_id").agg(
        F.min("content").alias("content"), collect_list("step").alias("steps")
    )
    return messages_df.select(
        "tree_id", "content.role", "content.text", inline("steps")
    )


def _render_turns(turns_df: DataFrame, trained_role: str) -> DataFrame:
    part_keys = ("tree_id", *_PATH_COLUMNS, "part", "n_parts")
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    header, body = col("head"), col("body")
    turn_length = length(header) + length(body) + len(TURN_END)
    body_start = (
        F.sum(turn_length).over(Window.partitionBy(*part_keys).orderBy("turn"))
        - turn_length
        + length(header)
    )
    annotated_df = (
        turns_df.withColumn(
            "head",
            concat(
                lit(TURN_START), escape_control_tokens(_encode_role(role)), lit("\n")
            ),
        )
        .withColumn("body", escape_control_tokens(text))
        .withColumn(
            "span", struct(body_start.alias("start"), length(body).alias("length"))
        )
    )
    rendered_turn = struct("turn", concat(header, body, lit(TURN_END)).alias("written"))
    return annotated_df.groupBy(*part_keys).agg(
        array_join(sort_array(collect_list(rendered_turn)).written, "").alias(
            "formatted"
        ),
        sort_array(collect_list(when(role == trained_role, col("span")))).alias(
            "loss_mask"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = turn.substr(
            length(role) + 2, length(turn) - length(role) - 1 - len(TURN_END)
        )
        return struct(
            _decode_role(unescape_control_tokens(role)).alias("role"),
            unescape_control_tokens(text).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract the unescaped text of each span in the loss mask."""
    return transform(
        loss_mask,
        lambda span: unescape_control_tokens(
            formatted.substr((span.start + 1).cast("int"), span.length)
        ),
    )
