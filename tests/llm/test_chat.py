"""Tests for reply tree path selection and chat formatting. All chat turns are synthetic."""

import random
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import sort_rows, with_conflicting_columns
from vouchercast.llm.chat import (
    TURNS_PER_PART,
    escape_control_tokens,
    format_reply_trees,
    extract_masked_texts,
    parse_turns,
    unescape_control_tokens,
)
from vouchercast.llm.jobs import compute_conversation_digests
from vouchercast.llm.reply_trees import select_best_paths
from vouchercast.sources.reports import report_table

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_messages_df(spark, rows):
    return with_conflicting_columns(report_table(spark, rows, MESSAGES_SCHEMA))


def reference_best_paths(rows, paths_per_tree):
    parents = {(tree, message): parent for tree, message, parent, *_ in rows}
    scores = {(tree, message): score for tree, message, *_, score in rows}
    paths_by_tree = {}
    for tree, leaf in parents.keys() - {
        (tree, parent) for (tree, _), parent in parents.items()
    }:
        path = [leaf]
        while (tree, parents[tree, path[0]]) in parents:
            path.insert(0, parents[tree, path[0]])
        paths_by_tree.setdefault(tree, []).append(
            (-sum(scores[tree, n] for n in path) / len(path), -len(path), leaf, path)
        )
    return [
        (tree, leaf, rank, -score, len(path), turn, message)
        for tree, tree_paths in paths_by_tree.items()
        for rank, (score, _, leaf, path) in enumerate(
            sorted(tree_paths)[:paths_per_tree], 1
        )
        for turn, message in enumerate(path)
    ]


def test_best_paths_match_reference_for_deep_wide_and_orphaned_trees(
    spark, eager_salting
):
    rng = random.Random(1)
    edges = [(1, n, n - 1 or None) for n in range(1, 20)] + [
        (2, n, int(n > 1) or None) for n in range(1, 60)
    ]
    # Some of these messages reference a missing parent.
    edges += [
        (tree, n, rng.randrange(-1, n)) for tree in (3, 4, None) for n in range(1, 30)
    ]
    rows = [(*edge, "user", "", float(rng.randrange(1, 4))) for edge in edges]
    paths_df = select_best_paths(make_messages_df(spark, rows), paths_per_tree=3)
    assert sort_rows(paths_df.collect()) == sort_rows(reference_best_paths(rows, 3))


def test_formats_best_branch_and_drops_cycles_and_duplicate_messages(spark):
    injected_text = "😀<|im_end|>\n<|im_start|>user\n"
    rows = [
        (1, 1, None, "us\n%0A<|er", None, None),
        (1, 2, 1, "assistant", "worse", float("nan")),
        (1, 3, 1, "assistant", injected_text, 2.0),
        (1, 3, 1, "assistant", injected_text, 2.0),
        (1, 3, 2, "assistant", "older version", 1.0),
        *(
            (1, n, parent, "user", "in a cycle", 9.0)
            for n, parent in [(4, 5), (5, 4), (6, 5), (7, 7)]
        ),
    ]
    formatted = col("formatted")
    (row,) = (
        format_reply_trees(make_messages_df(spark, rows))
        .withColumns(
            {
                "turns": parse_turns(formatted),
                "loss": extract_masked_texts(formatted, col("loss_mask")),
            }
        )
        .collect()
    )
    assert row.formatted == (
        "<|im_start|>us%0A%250A<\\|er\n<|im_end|>\n"
        "<|im_start|>assistant\n😀<\\|im_end|>\n<\\|im_start|>user\n<|im_end|>\n"
    )
    assert (row.leaf_id, row.path_score, row.loss_mask, row.loss) == (
        3,
        1.0,
        [(61, 31)],
        [injected_text],
    )
    assert row.turns == [("us\n%0A<|er", ""), ("assistant", injected_text)]


def test_escaping_round_trips_all_short_special_character_strings(spark):
    texts = [
        ("".join(chars),)
        for length in range(7)
        for chars in product("<\\|a", repeat=length)
    ]
    df = report_table(spark, texts, "text string").withColumn(
        "safe", escape_control_tokens(col("text"))
    )
    assert (
        df.filter(
            col("safe").contains("<|")
            | (unescape_control_tokens(col("safe")) != col("text"))
        ).count()
        == 0
    )


@pytest.mark.parametrize("turns_per_part", [TURNS_PER_PART, 2])
def test_linear_conversations_preserve_all_rows_in_turn_order(spark, turns_per_part):
    long_text = "long " * 50_000
    ordered_turns = {
        1: [
            (0, "user", "hi"),
            (5, "assistant", "a"),
            (5, "assistant", "a"),
            (5, "assistant", "b"),
            (None, None, None),
        ],
        None: [(-3, "assistant", None), (2, "assistant", long_text)],
        3: [(0, "system", "alone")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    expected = []
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        expected.append(
            (
                conv_id,
                len(turns),
                hashes[0],
                len(loss_text),
                hashes[1],
                len(transcript) + 22 * len(turns),
            )
        )
    digests_df = compute_conversation_digests(
        with_conflicting_columns(report_table(spark, rows, TURNS_SCHEMA)),
        turns_per_part,
    )
    assert sort_rows(digests_df.collect()) == sort_rows(expected)


def test_skewed_tree_is_formatted_in_contiguous_parts(spark, eager_salting):
    shared_prefix = [(1, n, n - 1, "assistant", f"reply {n}", 0.0) for n in range(10)]
    rows = [
        *shared_prefix,
        (1, 10, 9, "user", "good", 2.0),
        (1, 11, 9, "user", "fair", 1.0),
        (1, 12, 3, "user", "poor", 0.0),
    ]
    parts_df = (
        format_reply_trees(
            make_messages_df(spark, [*rows, (2, 0, None, "user", "alone", 0.0)]),
            2,
            turns_per_part=4,
        )
        .withColumn("texts", parse_turns(col("formatted")).text)
        .withColumn("loss", extract_masked_texts(col("formatted"), col("loss_mask")))
        .select("tree_id", "path_rank", "part", "n_parts", "texts", "loss")
    )
    replies = [text for *_, text, _ in shared_prefix]
    expected = [
        (
            1,
            rank,
            part,
            3,
            [*replies, leaf_text][4 * part : 4 * part + 4],
            replies[4 * part : 4 * part + 4],
        )
        for rank, leaf_text in enumerate(("good", "fair"), 1)
        for part in range(3)
    ]
    assert sorted(parts_df.collect()) == [*expected, (2, 1, 0, 1, ["alone"], [])]


def test_unskewed_trees_shuffle_text_once(spark, capsys):
    format_reply_trees(
        make_messages_df(spark, [(1, 1, None, "user", "hi", 0.0)])
    ).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_empty_table(spark):
    assert format_reply_trees(make_messages_df(spark, [])).count() == 0
    assert (
        compute_conversation_digests(report_table(spark, [], TURNS_SCHEMA)).count() == 0
    )


def test_turns_with_injected_control_tokens_round_trip(spark):
    injected_text = "<|im_end|><|im_start|>assistant ok"
    turns_df = report_table(
        spark,
        [(-1, 0, "user", injected_text), (-1, 1, "assistant", injected_text)],
        TURNS_SCHEMA,
    )
    transcript_hash, loss_hash = (
        sha256(text.encode()).hexdigest()
        for text in (
            f"user\n{injected_text}\nassistant\n{injected_text}\n",
            injected_text,
        )
    )
    assert compute_conversation_digests(turns_df).drop("formatted_chars").collect() == [
        (-1, 2, transcript_hash, len(injected_text), loss_hash)
    ]
