"""Tests for conversation repair against a reference search over edit scripts. All turns are synthetic."""

import random
from itertools import product

import pytest

from tests.llm.corpora import sort_rows, read_records, with_conflicting_columns
from tests.llm.plain_repair import reference_min_cost_repair, reference_repair_reports
from vouchercast.llm import repair_grammar
from vouchercast.llm.conversation_repair import (
    repair_conversations,
    build_repair_reports,
)
from vouchercast.llm.jobs import repaired_conversations
from vouchercast.llm.repair_grammar import Parser, find_best_repair
from vouchercast.sources.reports import report_table

SYMBOLS = [*product("suat", (None, "truncated")), ("u", "blank")]


def make_turns_df(spark, rows):
    df = report_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(df.repartition(3))


def reference_cost_and_audit(symbols):
    return reference_min_cost_repair(
        [(role_initial, "", defect) for role_initial, defect in symbols]
    )[:2]


def make_edge_case_turns():
    rng = random.Random(5)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = [None, "", " \t\n", "cut off", "Cut.\x1f", "Why?\r\n", "Ja! ", "漢字。"] + [
        f"Line {n}." for n in range(20)
    ]
    lengths = {
        None: 5,
        -(2**63): 1,
        1000: 70,
        **{n: rng.randrange(1, 10) for n in range(60)},
    }
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * length)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, length in lengths.items()
        for _ in range(length)
    ]
    rows += [
        (2000, None, "user", "x" * 200_000),
        (2001, 0, "system", "Alone."),
        *[(2002, 1, "user", " ")] * 9,
    ]
    return rows + rows[::7]


def test_short_conversations_get_min_cost_repair_with_lexicographic_tie_break():
    parser = Parser()
    for symbols in (
        sequence for length in range(5) for sequence in product(SYMBOLS, repeat=length)
    ):
        assert find_best_repair(parser.cell_of(symbols)) == reference_cost_and_audit(
            symbols
        ), symbols


@pytest.mark.parametrize("width", [2, 3, 10, 30])
def test_repair_is_independent_of_chart_width(monkeypatch, width):
    monkeypatch.setattr(repair_grammar, "CHART_WIDTH", width)
    rng = random.Random(1)
    for symbols in (rng.choices(SYMBOLS, k=length) for length in range(5, 30, 2)):
        assert find_best_repair(Parser().cell_of(symbols)) == reference_cost_and_audit(
            symbols
        )


def test_repairs_match_hand_computed_examples(spark):
    messages = [
        "system:Be brief.",
        "user:Hi.",
        "user:Hi.",
        "user:Hello!",
        "user: ",
        "user:And then",
    ]
    rows = [
        (1, 2 * turn, *message.split(":")) for turn, message in enumerate(messages)
    ] + [(2, 0, "assistant", "Yes.")]
    assert repair_conversations(make_turns_df(spark, rows)).orderBy(
        "conv_id"
    ).collect() == [
        (
            1,
            0,
            5,
            1,
            1,
            1,
            4,
            15,
            "KKDRDD",
            [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")],
        ),
        (2, 0, 0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "Yes.")]),
    ]


@pytest.mark.parametrize("turns_per_part", [4, 1024])
def test_edge_cases_match_reference_for_any_part_size(
    spark, eager_salting, turns_per_part
):
    repaired_df = repair_conversations(
        make_turns_df(spark, make_edge_case_turns()), turns_per_part
    )
    assert sort_rows(build_repair_reports(repaired_df).collect()) == sort_rows(
        reference_repair_reports(make_edge_case_turns())
    )
    assert repaired_df.filter(
        f"length(replace(audit, 'I')) > {turns_per_part}"
    ).isEmpty()


def test_empty_table_returns_no_reports(spark):
    assert (
        build_repair_reports(repair_conversations(make_turns_df(spark, []))).count()
        == 0
    )


def test_job_matches_reference_on_sample_corpus(spark, sample_corpus):
    rows = [tuple(row.values()) for row in read_records(sample_corpus, "conversations")]
    reports_df = build_repair_reports(repaired_conversations(spark, sample_corpus))
    assert sort_rows(reports_df.collect()) == sort_rows(reference_repair_reports(rows))
