"""Exact substring deduplication: remove long substrings seen earlier in the corpus (based on Lee et al., 2022).

A suffix array of the whole corpus would not fit on one machine. Equal substrings have equal anchors, however,
so suffixes can be sharded by anchor, with a separate Burrows-Wheeler transform (BWT) for each shard.

1. Split texts into anchored chunks and count the anchors. A chunk whose anchor occurs only once contains no
   duplicates, so most text is never shuffled.
2. Partition the remaining chunks by anchor. Identical chunks are indexed once, and the BWT identifies the
   substrings that have an earlier occurrence.
3. Salt anchors with too much text for one shard across several. Text that survives in those shards is
   reprocessed with longer, more selective anchors until every group has been compared within a single shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    struct,
)

from vouchercast.llm.anchors import iter_anchored_segments
from vouchercast.llm.batches import lengths_to_offsets, slices, align_batches_to_groups
from vouchercast.llm.bwt import mark_repeated_substrings
from vouchercast.llm.frames import KEY_TYPE, select_keyed_texts, settle
from vouchercast.operators.skew import Lookup, join_lookups, find_hot_keys_from_counts
from vouchercast.sources.storage import join_path, passing_folder

MIN_LENGTH = 100
SHARD_BYTES = 2**18

# Anchor lengths for the first rounds, as fractions of the minimum match length. Later rounds use the full length.
_ANCHOR_SHARES = (0.3, 0.7)

_CHUNKS_SCHEMA = (
    f"key {KEY_TYPE}, origin int, start int, size int, anchor bigint, echoes boolean"
)
_CHUNK_TEXTS_SCHEMA = (
    f"key {KEY_TYPE}, start int, shard bigint, crowded boolean, text binary"
)
_MATCHES_SCHEMA = f"key {KEY_TYPE}, start int, end int, undecided binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each input row.

    A UTF-8 byte is removed if it lies in a substring of ``min_length`` bytes that also starts earlier, either in
    a document with a smaller id or at a lower offset in the same document. Matches may overlap, never cross
    document boundaries, and are evaluated against the original input. Spans are maximal, sorted and end-exclusive.
    They may split a multi-byte character, so ``kept`` is binary. Nothing is removed from null or short texts.
    Duplicate rows do not count as earlier occurrences of each other, and different texts with the same id are
    ordered by hash. ``shard_bytes`` only affects performance.
    """
    if min_length < 1 or shard_bytes < 4 * min_length:
        raise ValueError(
            f"Shards of {shard_bytes} bytes cannot compare strings of {min_length}"
        )
    texts = select_keyed_texts(documents)
    spans = _find_repeated_spans(texts, min_length, shard_bytes)
    spans_by_document = settle(
        spans.groupBy("key").agg(collect_list(struct("start", "end")).alias("spans"))
    )
    return texts.join(spans_by_document, "key", "left").mapInArrow(
        _remove_spans_from_batches, _RESULT_SCHEMA
    )


def _find_repeated_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return unmerged byte ranges covering every substring that has an earlier occurrence."""
    fragments = texts.withColumn("origin", lit(0))
    spans = []
    for anchor_fraction in chain(_ANCHOR_SHARES, repeat(1)):
        chunks = _find_candidate_chunks(
            fragments, length, max(1, round(anchor_fraction * length)), shard_bytes
        )
        by_shard = chunks.repartition("shard").sortWithinPartitions("shard")
        matches = settle(
            by_shard.mapInArrow(
                partial(_search_shards, length, shard_bytes), _MATCHES_SCHEMA
            )
        )
        spans.append(matches.filter("undecided IS NULL").drop("undecided"))
        unresolved = matches.filter("undecided IS NOT NULL")
        if not unresolved.count():
            return reduce(DataFrame.union, spans)
        fragments = unresolved.selectExpr("key", "undecided AS text", "start AS origin")


def _find_candidate_chunks(
    fragments: DataFrame, length: int, anchor_length: int, shard_bytes: int
) -> DataFrame:
    """Return the text and shard of every chunk whose anchor occurs more than once.

    Each fragment is a ``text`` that starts at byte offset ``origin`` in the document identified by ``key``.
    """
    with passing_folder(fragments.sparkSession) as temp_dir:
        chunks = fragments.mapInArrow(
            partial(_split_into_anchored_chunks, length, anchor_length), _CHUNKS_SCHEMA
        )
        locations = _collect_chunk_locations(
            settle(chunks, join_path(temp_dir, "pieces")), shard_bytes
        )
    return fragments.join(locations, ["key", "origin"]).mapInArrow(
        _fetch_chunk_texts, _CHUNK_TEXTS_SCHEMA
    )


def _collect_chunk_locations(chunks: DataFrame, shard_bytes: int) -> DataFrame:
    anchor_stats = chunks.groupBy("anchor").agg(
        count("*").alias("count"),
        bool_or("echoes").alias("echoes"),
        ceil(F.sum("size") / shard_bytes).alias("shard_count"),
    )
    location = struct(
        "start",
        "size",
        expr("xxhash64(anchor, pmod(xxhash64(key, start), shard_count)) AS shard"),
        expr("shard_count > 1 AS crowded"),
    )
    repeated_anchors = Lookup(
        settle(anchor_stats.filter("count > 1 OR echoes").drop("echoes")), ("anchor",)
    )
    # A passage shared by most documents makes its anchor a hot key, so spread it across several tasks.
    hot_keys = {
        repeated_anchors.keys: find_hot_keys_from_counts(
            repeated_anchors.table, repeated_anchors.keys
        )
    }
    candidates = join_lookups(
        chunks, [repeated_anchors], hot_keys, spread_by=["key", "start"]
    ).filter("shard_count IS NOT NULL")
    return settle(
        candidates.groupBy("key", "origin").agg(collect_set(location).alias("places"))
    )


def _split_into_anchored_chunks(
    length: int, anchor_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        for chunks in iter_anchored_segments(
            batch["text"].to_pylist(), length, anchor_length
        ):
            fragment_offsets = batch["origin"].to_numpy()[chunks.text]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(chunks.text),
                    "origin": fragment_offsets,
                    "start": (fragment_offsets + chunks.start).astype(np.int32),
                    "size": chunks.size.astype(np.int32),
                    "anchor": chunks.anchor,
                    "echoes": chunks.echoes,
                }
            )


def _fetch_chunk_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts, row_indices = (
            batch["text"].to_pylist(),
            pc.list_parent_indices(batch["places"]).to_numpy(),
        )
        starts, sizes, shards, is_salted = batch["places"].flatten().flatten()
        relative_starts = starts.to_numpy() - batch["origin"].to_numpy()[row_indices]
        bounds = zip(
            row_indices.tolist(),
            relative_starts.tolist(),
            (relative_starts + sizes.to_numpy()).tolist(),
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "start": starts,
                "shard": shards,
                "crowded": is_salted,
                "text": pa.array(
                    [texts[row][start:end] for row, start, end in bounds], pa.binary()
                ),
            }
        )


def _sort_and_deduplicate_chunks(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Sort chunks by document and start offset, dropping the copies produced by duplicate rows."""
    doc_ids, text_hashes = chunks["key"].flatten()
    columns = (chunks["start"], text_hashes, doc_ids.fill_null(0), doc_ids.is_null())
    sort_keys = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
    order = np.lexsort(sort_keys)
    return chunks.take(order[np.append(True, np.diff(sort_keys[:, order]).any(axis=0))])


def _search_shards(
    length: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans, plus unresolved spans (with their text) that may still match in another shard."""
    for batch in align_batches_to_groups(
        slices(batches, "text", 2 * shard_bytes), "shard"
    ):
        chunks = _sort_and_deduplicate_chunks(batch)
        row_indices, starts, ends, is_repeated = _split_into_runs(
            chunks["text"], length
        )
        emit_mask = (
            is_repeated | chunks["crowded"].to_numpy(zero_copy_only=False)[row_indices]
        )
        row_indices = row_indices[emit_mask]
        starts = starts[emit_mask]
        ends = ends[emit_mask]
        is_repeated = is_repeated[emit_mask]
        unresolved_texts = np.full(len(row_indices), None)
        for run in np.flatnonzero(~is_repeated):
            unresolved_texts[run] = chunks["text"][row_indices[run]].as_py()[
                starts[run] : ends[run]
            ]
        chunk_offsets = chunks["start"].to_numpy()[row_indices]
        yield pa.record_batch(
            {
                "key": chunks["key"].take(row_indices),
                "start": (chunk_offsets + starts).astype(np.int32),
                "end": (chunk_offsets + ends).astype(np.int32),
                "undecided": pa.array(unresolved_texts, pa.binary()),
            }
        )


def _split_into_runs(chunks: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Split sorted chunks into runs of new or repeated substrings, as arrays (chunk index, start, end, is repeated)."""
    sizes = pc.binary_length(chunks).to_numpy()
    encoded = chunks.dictionary_encode()
    # Dictionary indices are assigned in order of first occurrence.
    is_first = (
        np.diff(np.maximum.accumulate(encoded.indices.to_numpy()), prepend=-1) > 0
    )
    first_indices = np.flatnonzero(is_first)
    duplicate_indices = np.flatnonzero(~is_first)
    is_repeated = mark_repeated_substrings(encoded.dictionary.to_pylist(), length)
    offsets = lengths_to_offsets(sizes[first_indices] - length + 1)
    bounds = np.union1d(
        offsets, np.flatnonzero(is_repeated[1:] != is_repeated[:-1]) + 1
    )
    dictionary_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    return (
        np.concatenate([first_indices[dictionary_indices], duplicate_indices]),
        np.concatenate(
            [
                bounds[:-1] - offsets[dictionary_indices],
                np.zeros_like(duplicate_indices),
            ]
        ),
        np.concatenate(
            [
                bounds[1:] - offsets[dictionary_indices] + length - 1,
                sizes[duplicate_indices],
            ]
        ),
        np.concatenate(
            [is_repeated[bounds[:-1]], np.ones_like(duplicate_indices, bool)]
        ),
    )


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = batch["text"].to_pylist()
        merged_spans = [
            _merge_spans(spans.values) if spans.is_valid else []
            for spans in batch["spans"]
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_bytes": [len(text) for text in texts],
                "removed": pa.array(merged_spans, _SPAN_LIST_TYPE),
                "kept": pa.array(map(_remove_spans, texts, merged_spans), pa.binary()),
            }
        )


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    starts, ends = (np.sort(column.to_numpy()) for column in spans.flatten())
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *chain.from_iterable(spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
