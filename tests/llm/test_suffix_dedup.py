"""Tests for suffix arrays, bounded LCP arrays and substring deduplication against brute force."""

import os
import random
import re
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_texts,
    prose,
    read_records,
)
from vouchercast.llm import anchors, jobs
from vouchercast.llm.anchors import iter_anchored_segments
from vouchercast.llm.bwt import (
    compute_bounded_lcp,
    mark_repeated_substrings,
    build_suffix_array,
)
from vouchercast.llm.suffix_dedup import remove_repeated_substrings

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00a\xff"), max_size=80).map(bytes)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def reference_suffix_dedup(texts, length):
    """Return the document ID, size in bytes, removed spans and kept bytes for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    seen, results = set(), {}
    for doc_id, data in sorted(
        set(rows),
        key=lambda r: (r[0] is None, r[0] or 0, xxh64_intdigest(r[1], 42) ^ 2**63),
    ):
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                keep_mask[start : start + length] = bytes(length)
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results[doc_id, data] = (
            doc_id,
            len(data),
            spans,
            bytes(compress(data, keep_mask)),
        )
    return [results[row] for row in rows]


def assert_matches_reference(spark, texts, length, **options):
    rows = remove_repeated_substrings(
        make_documents_df(spark, texts), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(reference_suffix_dedup(texts, length))


@deterministic_settings
@given(small_alphabet_bytes, st.integers(1, 12))
def test_suffix_array_and_bounded_lcp_match_sorted_suffixes(text, limit):
    symbols = [byte + 1 for byte in text * 2] + [0]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.uint16)).tolist() == suffix_array
    lcp = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    bwt = np.array([symbols[start - 1] for start in suffix_array], np.uint16)
    assert compute_bounded_lcp(bwt, limit).tolist() == [
        0,
        *(min(n, limit) for n in lcp),
    ]


@deterministic_settings
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=4), st.integers(1, 6))
def test_repeated_substrings_do_not_cross_segment_boundaries(texts, length):
    segments = [text.ljust(length) for text in texts]
    substrings = [
        segment[n : n + length]
        for segment in segments
        for n in range(len(segment) - length + 1)
    ]
    assert mark_repeated_substrings(segments, length).tolist() == [
        substring in substrings[:n] for n, substring in enumerate(substrings)
    ]


@deterministic_settings
@given(
    st.lists(small_alphabet_bytes, max_size=4), st.integers(1, 20), st.integers(0, 10)
)
def test_segments_cover_each_substring_once_and_equal_substrings_share_an_anchor(
    texts, anchor_length, extra_length
):
    length = anchor_length + extra_length
    positions = []
    anchor_by_substring = {}
    for segments in iter_anchored_segments(texts * 2, length, anchor_length):
        for text_index, start, size, anchor, may_repeat in zip(*segments):
            starts = range(start, start + size - length + 1)
            substrings = [
                texts[text_index % len(texts)][n : n + length] for n in starts
            ]
            assert all(
                anchor_by_substring.setdefault(substring, anchor) == anchor
                for substring in substrings
            )
            assert may_repeat or len(set(substrings)) == len(substrings)
            positions += [(text_index, n) for n in starts]
    assert positions == [
        (text_index, n)
        for text_index, text in enumerate(texts * 2)
        for n in range(len(text) - length + 1)
    ]


def test_marks_repeats_in_shard_too_large_for_packed_keys():
    text = random.Random(1).randbytes(1_100_000)
    repeated = mark_repeated_substrings(
        [text[start : start + 50] for start in range(0, len(text), 50)] * 2, 40
    )
    assert (
        not repeated[: len(repeated) // 2].any()
        and repeated[len(repeated) // 2 :].all()
    )


def test_edge_cases_and_repeats_at_length_threshold_match_reference(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = [
        (1, f"<{passage}>"),
        (2, f"({passage[:99]})"),
        (3, f"é{passage}é"),
        (4, passage[:50]),
        (5, passage[50:]),
    ]
    assert_matches_reference(
        spark,
        texts + make_edge_case_texts() + [(6, "ab" * 51), (7, "é" * 50), (8, "è" * 51)],
        100,
    )


def test_skewed_anchors_exceeding_one_shard_match_reference(
    spark, monkeypatch, eager_salting
):
    monkeypatch.setattr(anchors, "STRINGS_PER_PART", 50)
    shared_text = prose(1, 12)
    texts = [
        (n, f"{prose(n, 6, vocabulary=9)} {shared_text[: 14 + n % 40]} {prose(-n, 6)}")
        for n in range(10, 250)
    ]
    assert_matches_reference(
        spark,
        texts + [(n, shared_text * 2) for n in range(250, 370)],
        20,
        shard_bytes=600,
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="cannot compare"):
        remove_repeated_substrings(make_documents_df(spark, []), 100, shard_bytes=200)


def test_job_matches_reference(spark, sample_corpus):
    texts = [
        (row["doc_id"], row["text"]) for row in read_records(sample_corpus, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_suffix_dedup(texts, 100)
    ]
    assert sorted(jobs.repeated_passages(spark, sample_corpus).collect()) == sorted(
        expected
    )
