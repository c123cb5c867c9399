"""Tests for word-window deduplication against an exact set-based reference. All texts are synthetic."""

import hashlib
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_texts,
    prose,
    read_records,
)
from vouchercast.llm.count_min import SketchDimensions, SketchSlice
from vouchercast.llm.frames import select_keyed_texts, total_text_bytes
from vouchercast.llm.jobs import repeated_windows
from vouchercast.llm.window_dedup import (
    WindowDedupSettings,
    remove_repeated_windows,
    find_candidate_windows,
)


def reference_window_dedup(texts, window_size):
    """Return the document ID, word count, removed word count and kept text for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(texts), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            removed.update(range(start, start + window_size) if window in seen else ())
            seen.add(window)
        kept_text = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results[doc_id, text] = doc_id, len(words), len(removed), kept_text.decode()
    return sort_rows(results[row] for row in texts)


def run_window_dedup(spark, texts, settings):
    return sort_rows(
        remove_repeated_windows(make_documents_df(spark, texts), settings)
        .drop("removed")
        .collect()
    )


def test_sketch_merge_never_underestimates_and_is_order_independent():
    rng = np.random.default_rng(1)
    dimensions = SketchDimensions(slices=1, width=256, depth=3)
    sparse_counts = [
        np.unique(rng.integers(0, 300, 100).astype(np.uint32), return_counts=True)
        for _ in range(4)
    ]
    forward = SketchSlice(dimensions)
    backward = SketchSlice(dimensions)
    true_counts = np.zeros(300, int)
    for (codes, counts), backward_batch in zip(sparse_counts, reversed(sparse_counts)):
        forward.merge(codes, counts)
        backward.merge(*backward_batch)
        true_counts[codes] += counts
    estimates = forward.estimate(np.arange(300, dtype=np.uint32))
    assert (estimates >= true_counts).all() and 0 < (
        estimates > true_counts
    ).mean() < 0.4
    assert (estimates == backward.estimate(np.arange(300, dtype=np.uint32))).all()


def test_sketch_scales_by_adding_slices_of_bounded_width():
    dimensions = SketchDimensions.for_items(
        10**13, min_slices=2000, max_width=2**23, counters_per_item=4, depth=4
    )
    assert (
        dimensions.width <= 2**23 and dimensions.slices * dimensions.width >= 4 * 10**13
    )


def test_edge_cases_duplicates_and_in_document_repeats_match_reference(spark):
    passage = prose(1, 45)
    texts = [
        (n, f"{prose(100 + n, n)}\n{passage}\t{prose(200 + n, 25)}") for n in range(12)
    ]
    texts += [
        (20, "ha " * 70),
        (21, f"{prose(2, 20)}  {prose(2, 20)} {prose(2, 19)}"),
        (22, passage.upper()),
    ]
    texts += make_edge_case_texts()
    assert run_window_dedup(
        spark, texts, WindowDedupSettings()
    ) == reference_window_dedup(texts, 20)


@pytest.mark.parametrize(
    "work",
    [{"counters_per_window": 0.001}, {"max_slice_width": 64, "segment_bytes": 50}],
)
def test_result_is_independent_of_sketch_dimensions(spark, work):
    rng = random.Random(3)
    texts = [
        (n, prose(n, rng.randrange(40), vocabulary=5))
        for n in rng.sample(range(1000), 60)
    ]
    assert run_window_dedup(
        spark, texts, replace(WindowDedupSettings(window_words=4), **work)
    ) == reference_window_dedup(texts, 4)


def test_merges_adjacent_spans(spark):
    texts = [(1, "a b x c d x e f"), (2, "q a b c d r e f")]
    result_df = remove_repeated_windows(
        make_documents_df(spark, texts), WindowDedupSettings(window_words=2)
    )
    assert result_df.filter("doc_id = 2").select("removed", "kept").first() == (
        [(1, 5), (6, 8)],
        "q r",
    )


def test_candidates_include_all_repeats_with_few_false_positives(spark):
    documents = make_documents_df(
        spark, [(n, f"{prose(n, 500)} {prose(-1000, 30)}") for n in range(40)]
    )
    candidates_df = find_candidate_windows(
        select_keyed_texts(documents),
        total_text_bytes(documents),
        WindowDedupSettings(),
    )
    counts = Counter()
    for row in candidates_df.collect():
        counts.update(
            start >= 500
            for span in zip(row.bounds[::2], row.bounds[1::2])
            for start in range(*span)
        )
    assert counts[True] == 40 * 11 and counts[False] < 0.01 * 40 * 500


@pytest.mark.parametrize("texts", [[], [(1, None), (2, "too short")]])
def test_handles_input_without_a_full_window(spark, texts):
    assert run_window_dedup(
        spark, texts, WindowDedupSettings()
    ) == reference_window_dedup(texts, 20)


def test_job_matches_reference(spark, sample_corpus):
    texts = [
        (row["doc_id"], row["text"]) for row in read_records(sample_corpus, "documents")
    ]
    expected = [
        (*fields, hashlib.sha256(kept_text.encode()).hexdigest())
        for *fields, kept_text in reference_window_dedup(texts, 20)
    ]
    assert sort_rows(repeated_windows(spark, sample_corpus).collect()) == expected
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected)
