"""Tests for the quality rules against hand-computed values, a Python reference and the equivalent SQL."""

import random
import re
from collections import Counter

import pytest

from tests.comparing import assert_matches_sql
from tests.llm.corpora import make_documents_df, sort_rows, make_edge_case_texts, prose
from vouchercast.llm import jobs, jobs_sql, quality
from vouchercast.llm.quality import QualityRules, apply_quality_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0, True),
        "a b 😀\n#|<\n#|<\n\n \n\n#|< ": (5, 13, 9, 1, 0, True),
        "a a a a a a": (6, 6, 0, 0, 6, True),
        "a b c d e f g h i j": (10, 10, 0, 0, 0, False),
        "a b c d e x a b c d E": (11, 11, 0, 0, 0, False),
        "a b c d e a b c d e "
        + " ".join(map(str, range(10, 50))): (50, 90, 0, 0, 10, False),
        "a b c d e a b c d e "
        + " ".join(map(str, range(10, 49))): (49, 88, 0, 0, 10, True),
    }
    result_df = apply_quality_rules(
        make_documents_df(spark, enumerate(expected), partitions=1)
    ).orderBy("doc_id")
    assert result_df.select(*METRIC_COLUMNS, "kept").collect() == [
        (*values, not values[-1]) for values in expected.values()
    ]


@pytest.mark.parametrize("broadcast_limit", [quality.MAX_BROADCAST_LINES, 0])
def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(
    spark, monkeypatch, eager_salting, broadcast_limit
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_LINES", broadcast_limit)
    boilerplate = prose(0, 40)
    texts = [
        (n, f"{prose(n, 30)}\n\n  PAGE {n} of  9 \n{boilerplate}", "en", None)
        for n in range(1, 5)
    ]
    texts += [
        (5, f"{prose(5, 12)}\n{boilerplate}", "en", None),
        (6, f"{boilerplate}\n{prose(6, 9)}", "en", None),
    ]
    # Duplicate rows count once, so on this host the line appears in three documents, exactly at the limit.
    texts += [
        (n, f"{prose(n, 30)}\n{boilerplate}", "en", "other") for n in (7, 8, 9, 9, 9)
    ]
    rules = QualityRules(max_line_documents=3, max_line_share=1)
    result_df = apply_quality_rules(make_documents_df(spark, texts), rules=rules)
    assert sorted(
        result_df.select("doc_id", "n_common_lines", "clean_text", "kept").collect()
    ) == [
        *((n, 2, prose(n, 30) + "\n", True) for n in range(1, 5)),
        (5, 1, prose(5, 12), False),
        (6, 1, prose(6, 9), False),
        *((n, 0, text, True) for n, text, *_ in texts[6:]),
    ]


def test_line_in_large_share_of_small_host_is_boilerplate(spark):
    host_sizes = {"small": 10, "large": 60}
    texts = [
        (n, f"{prose(n, 20)}\n{'Imprint' * (n < 5)}", "en", host)
        for host in host_sizes
        for n in range(host_sizes[host])
    ]
    boilerplate_df = apply_quality_rules(make_documents_df(spark, texts)).filter(
        "n_common_lines > 0"
    )
    assert sorted(row.doc_id for row in boilerplate_df.collect()) == [0, 1, 2, 3, 4]


def test_returns_one_result_per_edge_case_row(spark):
    rows = (
        apply_quality_rules(make_documents_df(spark, make_edge_case_texts()))
        .select("doc_id", "n_words", "clean_text")
        .collect()
    )
    expected = [
        (doc_id, len((text or "").encode().split()), text or "")
        for doc_id, text in make_edge_case_texts()
    ]
    assert sort_rows(rows) == sort_rows(expected)


def reference_verdicts(rows, rules):
    def normalize(line):
        return tuple(re.sub(rb"\d", b"0", line.lower()).split())

    documents = [
        (doc_id, (text or "").encode(), host) for doc_id, text, _, host in rows
    ]
    host_sizes = Counter(host for *_, host in set(documents))
    doc_freq = Counter(
        (host, line)
        for _, text, host in set(documents)
        for line in set(map(normalize, text.split(b"\n")))
    )
    for doc_id, text, host in documents:
        words, lines = text.split(), text.split(b"\n")
        limit = min(
            rules.max_line_documents,
            max(rules.max_line_share * host_sizes[host], rules.min_line_documents - 1),
        )
        clean_text = b"\n".join(
            line
            for line in lines
            if not line.split() or doc_freq[host, normalize(line)] <= limit
        )
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        n_repeat_words = len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        )
        non_blank_lines = [line for line in lines if line.split()]
        failed = len(words) < 10 or 5 * n_repeat_words > len(words)
        metrics = (
            len(words),
            len(b"".join(words).decode()),
            len(re.findall(rb"[#*$%&|<>]", text)),
        )
        kept = not failed and len(clean_text.split()) >= max(
            10, rules.min_clean_share * len(words)
        )
        yield doc_id, *metrics, len(non_blank_lines) - len(
            set(non_blank_lines)
        ), n_repeat_words, failed, clean_text.decode(), kept


def test_verdicts_match_reference(spark):
    rng = random.Random(4)
    line_pool = [prose(n, 3 * n) for n in range(9)] + ["Page 1 | 2", " PAGE 7  | 3\r"]
    texts = (
        "\n".join([prose(100 + n, n % 14), *rng.choices(line_pool, k=n % 4)])
        for n in range(90)
    )
    rows = [
        (n, text, None, rng.choice(["big", "big", "big", "small", None]))
        for n, text in enumerate(texts)
    ]
    rows += rows[:9] + [(*row, None, None) for row in make_edge_case_texts()]
    rules = QualityRules(max_line_documents=7, max_line_share=0.2, min_line_documents=3)
    result_df = apply_quality_rules(make_documents_df(spark, rows), rules=rules).select(
        "doc_id", *METRIC_COLUMNS, "clean_text", "kept"
    )
    assert sort_rows(result_df.collect()) == sort_rows(reference_verdicts(rows, rules))


def test_handles_empty_input(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).count() == 0


def test_job_matches_sql(spark, sample_corpus):
    assert_matches_sql(
        jobs.quality_verdicts(spark, sample_corpus),
        jobs_sql.QUALITY_VERDICTS,
        sample_corpus,
    )
