"""Tests for SimHash fingerprints, bit-sliced Hamming distances and connected components against brute force."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparing import get_physical_plan, session_settings
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_edge_case_texts,
    prose,
    read_records,
)
from vouchercast.llm import jobs
from vouchercast.llm.bit_slices import find_close_pairs
from vouchercast.llm.components import connected_components
from vouchercast.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from vouchercast.sources.reports import report_table


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_close_pairs(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.tril(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, -1)
    ).tolist()


def reference_simhash_groups(texts):
    fingerprints = [reference_fingerprint(text) for _, text in texts]
    roots = reference_component_roots(
        range(len(texts)), reference_close_pairs(fingerprints, 3)
    )
    ids_by_root = {}
    for i, (doc_id, _) in enumerate(texts):
        ids_by_root.setdefault(roots[i], []).extend([] if doc_id is None else [doc_id])
    return [
        (doc_id, fingerprints[i], min(ids_by_root[roots[i]], default=None))
        for i, (doc_id, _) in enumerate(texts)
    ]


def make_clustered_fingerprints(count, seed):
    rng = random.Random(seed)
    centers = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(count)
    )
    return sorted({rng.choice(centers) ^ mask for mask in flip_masks})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 40])
def test_find_close_pairs_returns_exactly_the_pairs_within_radius(radius):
    fingerprints = make_clustered_fingerprints(300, radius) * 2
    indices = np.arange(len(fingerprints))
    starts = np.maximum(indices - 500, 0) // 7 * 7
    actual = [
        pair
        for pairs in find_close_pairs(
            np.array(fingerprints, np.uint64), starts, indices, radius
        )
        for pair in zip(*pairs)
    ]
    assert sorted(actual) == [
        (i, j) for i, j in reference_close_pairs(fingerprints, radius) if j >= starts[i]
    ]


def test_key_length_grows_with_corpus_to_bound_bucket_size():
    settings_by_count = {
        count: SimHashSettings().sized_for(count)
        for count in (0, 10**6, 10**9, 5 * 10**10, 10**13)
    }
    assert [settings.key_parts for settings in settings_by_count.values()] == [
        2,
        2,
        2,
        3,
        4,
    ]
    for count, settings in settings_by_count.items():
        min_key_bits = min(
            (mask % 2**64).bit_count() for mask in settings.bucket_masks()
        )
        assert count / 2**min_key_bits < 256


@pytest.mark.parametrize("key_parts", [2, 3, 4])
def test_tiling_buckets_preserves_connected_components(spark, key_parts):
    fingerprints = make_clustered_fingerprints(400, 1)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    settings = SimHashSettings(key_parts=key_parts, tile_size=8)
    edges = find_near_duplicate_edges(
        report_table(spark, zip(signed), "fingerprint bigint"), settings
    ).collect()
    expected_edges = [
        (signed[i], signed[j]) for i, j in reference_close_pairs(fingerprints, 3)
    ]
    assert reference_component_roots(signed, edges) == reference_component_roots(
        signed, expected_edges
    )


def test_connected_components_of_chain_star_and_cycle(spark, eager_salting):
    chain = random.Random(3).sample(range(100, 124), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((60, n) for n in range(10, 60)),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (5, 5),
    ]
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        report_table(spark, edges, "node bigint, other bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_groups_match_reference_with_edge_cases_and_many_duplicates(
    spark, eager_salting
):
    texts = make_edge_case_texts() + [
        (n, prose(1, 300) + f" tail{n % 4}") for n in range(20)
    ]
    texts += [(n, prose(n, 50)) for n in range(20, 45)]
    groups = find_near_duplicate_groups(make_documents_df(spark, texts)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sort_rows(actual) == sort_rows(reference_simhash_groups(texts))


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    first, second, third = (prose(n, 200) for n in range(3))
    texts = [
        (5, first),
        (4, first.upper().replace("Ü", "ü")),
        (None, first),
        (7, second),
        (7, second),
        (None, third),
    ]
    documents = make_documents_df(spark, [*texts, (9, None), (8, " ")])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(documents)
        assert get_physical_plan(deduplicated_df).count("hashpartitioning") == 2
    assert deduplicated_df.columns == documents.columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == [
        (4,),
        (7,),
        (8,),
        (None,),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_job_matches_reference(spark, sample_corpus):
    texts = [
        (row["doc_id"], row["text"]) for row in read_records(sample_corpus, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_simhash_groups(texts)
    ]
    assert sorted(jobs.simhash_groups(spark, sample_corpus).collect()) == sorted(
        expected
    )
