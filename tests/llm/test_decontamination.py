"""Tests for the phrase index against a brute-force scan of every document for every benchmark n-gram."""

import random
import re
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.comparing import assert_matches_sql, get_physical_plan
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
)
from vouchercast.llm import decontamination, jobs, jobs_sql, phrase_index
from vouchercast.llm.decontamination import compute_contamination, drop_contaminated
from vouchercast.llm.phrase_index import build_index, find_phrases
from vouchercast.sources.reports import report_table


def make_benchmark_items_df(spark, rows):
    return with_conflicting_columns(
        report_table(spark, rows, "item_id bigint, text string")
    )


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def find_matched_positions(words, ngram, slack):
    """Return the word positions covered by the shortest match from each start position."""
    positions = set()
    for start in (i for i, word in enumerate(words) if word == ngram[0]):
        candidates = iter(enumerate(words[start : start + len(ngram) + slack], start))
        match_positions = [
            next((i for i, word in candidates if word == term), None) for term in ngram
        ]
        if None not in match_positions:
            positions.update(range(start, match_positions[-1] + 1))
    return positions


def reference_contamination(doc_id, text, items, width, slack):
    words = split_words(text)
    exact_hits = set()
    near_hits = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        for start in range(max(len(item_words) - width + 1, bool(item_words))):
            exact_positions = find_matched_positions(
                words, item_words[start : start + width], 0
            )
            exact_hits |= exact_positions
            near_hits |= find_matched_positions(
                words, item_words[start : start + width], slack
            )
            matched_item_ids |= (
                {"" if item_id is None else str(item_id)} if exact_positions else set()
            )
    return doc_id, len(words), len(exact_hits), len(near_hits), sorted(matched_item_ids)


@pytest.mark.parametrize(
    ("width", "slack", "limit"), [(4, 2, 2**22), (1, 0, 2**22), (4, 2, 0)]
)
def test_hits_match_brute_force_on_dense_and_edge_case_texts(
    spark, monkeypatch, eager_salting, width, slack, limit
):
    monkeypatch.setattr(
        decontamination,
        "find_phrases",
        partial(find_phrases, max_broadcast_bytes=limit),
    )
    monkeypatch.setattr(phrase_index, "WINDOWS_PER_SEARCH", 20)
    monkeypatch.setattr(phrase_index, "CANDIDATES_PER_STEP", 200)
    rng = random.Random(1)
    texts = [
        (n, prose(n, rng.randrange(40), vocabulary=5)) for n in range(80)
    ] + make_edge_case_texts()
    items = [(n, prose(1000 + n, rng.randrange(2, 9), vocabulary=5)) for n in range(12)]
    items += [
        items[0],
        (2, "TWO, words!"),
        (None, "one"),
        (20, None),
        (21, "?!"),
        (22, prose(909, 20)),
        (23, "äöü"),
    ]
    index_df = build_index(make_documents_df(spark, texts), segment_bytes=500)
    report_df = compute_contamination(
        index_df, make_benchmark_items_df(spark, items), width, slack
    )
    actual = report_df.select(
        "doc_id", "n_words", "n_hit", "n_near_hit", "item_ids"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        reference_contamination(*row, items, width, slack) for row in texts
    )


def test_stored_index_returns_exact_and_proximity_spans_within_document_boundaries(
    spark, tmp_path
):
    texts = [
        (1, "So: The quick, brown FOX jumps."),
        (2, "the quick and brown fox"),
        (3, "the quick"),
        (4, "brown fox"),
    ]
    build_index(
        make_documents_df(spark, texts, partitions=1).sortWithinPartitions("doc_id"),
        str(tmp_path / "index"),
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    (segment,) = index_df.collect()
    assert dict(zip(map(bytes, segment.terms), segment.postings))[b"quick"] == [
        2,
        7,
        12,
    ]

    items_df = make_benchmark_items_df(
        spark,
        [(7, "the quick brown fox jumps"), (8, "fox brown quick the"), (9, "so the")],
    )
    matches_df = find_phrases(index_df, items_df, window=4, slack=1)
    assert sort_rows(
        matches_df.select("key.doc_id", "item_id", "start", "end", "exact").collect()
    ) == [
        (1, "7", 1, 6, True),
        (1, "9", 0, 2, True),
        (2, "7", 0, 5, False),
    ]
    assert "Exchange" not in get_physical_plan(matches_df)


def test_index_is_scanned_twice_without_broadcast_regardless_of_benchmark_size(
    spark, monkeypatch
):
    index_df = build_index(make_documents_df(spark, [(1, prose(1, 30))], 1))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = index_df.mapInArrow(count_rows_read, index_df.schema)
    monkeypatch.delattr(type(spark.sparkContext), "broadcast")
    for search_count, item_count in enumerate((2, 200), 1):
        items_df = make_benchmark_items_df(
            spark, [(n, prose(n, 30)) for n in range(item_count)]
        )
        matches = (
            find_phrases(instrumented_df, items_df, window=10, max_broadcast_bytes=100)
            .drop("key")
            .collect()
        )
        assert sorted(matches) == [
            ("1", start, start + 10, True) for start in range(21)
        ]
        assert rows_read.value == 2 * search_count


def test_drops_only_contaminated_rows_preserves_columns_and_deletes_index(
    spark, monkeypatch
):
    indexes = []

    def build_index_spy(*args):
        indexes.append(build_index(*args))
        return indexes[-1]

    monkeypatch.setattr(decontamination, "build_index", build_index_spy)
    passage = prose(5, 10)
    documents_df = make_documents_df(
        spark,
        [(1, f"start {passage} end"), (None, passage), (1, prose(5, 9)), (None, None)],
    )
    clean_df = drop_contaminated(
        documents_df, make_benchmark_items_df(spark, [(1, passage)])
    )
    assert {Path(urlparse(file).path).exists() for file in indexes[0].inputFiles()} == {
        False
    }
    assert clean_df.columns == documents_df.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == [
        (1, prose(5, 9)),
        (None, None),
    ]


def test_empty_tables(spark):
    assert (
        compute_contamination(
            build_index(make_documents_df(spark, [])),
            make_benchmark_items_df(spark, [(1, "word")]),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "word"), (2, None)]),
            make_benchmark_items_df(spark, []),
        ).count()
        == 2
    )


def test_job_matches_reference_sql(spark, sample_corpus):
    report_df = jobs.benchmark_contamination(spark, sample_corpus)
    assert_matches_sql(
        report_df.drop("n_near_hit"), jobs_sql.BENCHMARK_CONTAMINATION, sample_corpus
    )
