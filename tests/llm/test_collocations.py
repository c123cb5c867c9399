"""Tests for phrase counts and collocations against a brute-force n-gram counter. All text is synthetic."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_texts,
    prose,
    read_records,
)
from vouchercast.llm import phrase_counts
from vouchercast.llm.batches import mix64
from vouchercast.llm.collocations import (
    CollocationSettings,
    rank_phrases,
    mine_collocations,
)
from vouchercast.llm.jobs import top_collocations
from vouchercast.llm.prefix_groups import plan_groups
from vouchercast.sources.reports import report_table


def count_all_ngrams(rows, max_words):
    """Count n-grams per language. The empty tuple holds the total word count."""
    counts_by_lang = defaultdict(Counter)
    for _, text, *lang in rows:
        counts = counts_by_lang["und" if lang in ([], [None]) else lang[0]]
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", clause)
            for start in range(len(words)):
                counts.update(
                    tuple(words[start:stop])
                    for stop in range(start, min(start + max_words, len(words)) + 1)
                )
    return counts_by_lang


def reference_collocations(rows, settings):
    results = []
    for lang, freq in count_all_ngrams(rows, settings.max_words).items():
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= settings.min_count
        }
        subsumed = {
            ngram[start:stop]
            for ngram in candidates
            for start in range(len(ngram))
            for stop in range(start, len(ngram) + bool(start))
            if 100 * freq[ngram] >= settings.absorbing_percent * freq[ngram[start:stop]]
        }
        ranked = []
        for words in candidates - subsumed:
            score, k = min(
                (2_000_000 * freq[words] // (freq[words[:k]] + freq[words[k:]]), k)
                for k in range(1, len(words))
            )
            ranked.append(
                (
                    -score,
                    -freq[words],
                    b" ".join(words),
                    freq[words[:k]],
                    freq[words[k:]],
                )
            )
        for rank, (score, count, phrase, left_count, right_count) in enumerate(
            sorted(ranked)[: settings.top], 1
        ):
            results.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -count,
                    left_count,
                    right_count,
                    freq[()],
                    -score,
                )
            )
    return sort_rows(results)


def make_skewed_corpus():
    """Build a corpus with a small vocabulary, a hot phrase that makes up a third of it, and all kinds of delimiters."""
    langs = ("en", "und", None, "a b")
    rows = [
        (n, f"{prose(n, 60, 9)}. New\tYork CITY, é ü!{prose(-n, 9, 40)}", langs[n % 4])
        for n in range(40)
    ]
    rows += [
        (50, "la " * 1500, "en"),
        (51, "a;b:c?d\re\vf\fg\nh " * 9, ""),
        (52, "...", "xx"),
        (53, "😀 ｚ\n" * 5, "en"),
    ]
    return rows + [
        (doc_id, text and text[:3000]) for doc_id, text in make_edge_case_texts()
    ]


def test_extending_frequent_prefixes_keeps_groups_within_budget():
    words = np.random.default_rng(1).zipf(1.6, (3, 20_000)).astype(np.uint64)
    hashes = mix64(mix64(np.cumsum(words << np.uint64([[0], [20], [40]]), axis=0)))

    def count_longest_prefixes(plan):
        levels, cells = plan.locate(hashes)
        return np.bincount(
            cells[levels == len(plan.extended) - 1], minlength=plan.extended.shape[1]
        )

    plan = plan_groups(
        count_longest_prefixes, cell_count=512, depth=3, budget=2500, min_groups=2
    )
    groups, prefix_lengths = plan.assign(hashes)
    group_sizes = np.bincount(groups)
    assert set(prefix_lengths) == {1, 2, 3}
    assert group_sizes.max() <= 2500 and len(group_sizes) <= 2 * 20_000 / 2500

    # Even with far too few cells, the number of distinct suffixes per group stays within budget.
    groups, _ = plan_groups(
        count_longest_prefixes, cell_count=2, depth=3, budget=200, min_groups=2
    ).assign(hashes)
    assert (
        Counter(group for group, _ in set(zip(groups, hashes[-1]))).most_common(1)[0][1]
        <= 200
    )


@pytest.mark.parametrize(("budget", "min_count"), [(40, 3), (2**20, 1)])
def test_counts_are_exact_under_any_budget(spark, monkeypatch, budget, min_count):
    monkeypatch.setattr(phrase_counts, "SEGMENT_BYTES", 1000)
    monkeypatch.setattr(phrase_counts, "BLOCKS_PER_MERGE", 3)
    monkeypatch.setattr(phrase_counts, "MAX_FAN_OUT", 10)
    rows = make_skewed_corpus()
    expected = [
        (lang, b" ".join(words), len(words), count)
        for lang, counts in count_all_ngrams(rows, 4).items()
        for words, count in counts.items()
        if count >= min_count
    ]
    counts_df = phrase_counts.count_phrases(
        make_documents_df(spark, rows), 4, min_count, budget
    )
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize("max_words", [2, 4])
def test_scores_ties_and_subsumption_match_brute_force(spark, eager_salting, max_words):
    rows = make_skewed_corpus() + make_edge_case_texts()
    settings = CollocationSettings(max_words, min_count=2, top=60)
    assert sort_rows(
        mine_collocations(make_documents_df(spark, rows), settings).collect()
    ) == reference_collocations(rows, settings)


def test_arithmetic_is_exact_beyond_64_bits(spark):
    large_count = 5 * 10**18
    counts = {
        "": large_count + 9,
        "a": large_count + 1,
        "b": large_count,
        "c": large_count,
        "a b": large_count,
        "b c": large_count - 2,
        "a b c": large_count // 5 * 4 - 1,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    counts_df = report_table(
        spark, rows, "lang string, phrase string, n_words int, count bigint"
    )
    top_phrases = (
        rank_phrases(counts_df, CollocationSettings())
        .orderBy("rank")
        .select("phrase", "score")
        .collect()
    )
    assert top_phrases == [("a b", 999_999), ("a b c", 799_999)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " .")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(make_documents_df(spark, rows)).count() == 0


def test_job_matches_brute_force_on_sample_corpus(spark, sample_corpus):
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_records(sample_corpus, "documents")
    ]
    expected = reference_collocations(rows, CollocationSettings())
    assert (
        expected
        and sort_rows(top_collocations(spark, sample_corpus).collect()) == expected
    )
