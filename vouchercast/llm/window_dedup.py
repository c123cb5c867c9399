"""Deduplicate sliding windows of words, using a count-min sketch as a prefilter for exact matching.

Grouping all windows by content would shuffle twenty times the corpus size, so the first pass only counts them in a
sketch, at a few bytes each. The sketch never undercounts, so a window with an estimated count of one is unique. The
second pass groups the remaining *candidates* by their exact words and finds the first occurrence in each group. All
other candidates are duplicates. The sketch therefore affects only performance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    lit,
    replace,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from vouchercast.llm.batches import (
    WHITESPACE,
    TokenizedTexts,
    iter_groups,
    hash_texts,
    iter_number_lists,
    lengths_to_offsets,
    concat_ranges,
    iter_records,
    mix64,
    slices,
)
from vouchercast.llm.count_min import SketchDimensions, SketchSlice
from vouchercast.llm.frames import (
    KEY_TYPE,
    repartition_evenly,
    select_keyed_texts,
    settle,
    get_shuffle_partitions,
    total_text_bytes,
)
from vouchercast.sources.storage import join_path, passing_folder

# Assumed word length, including the space, for sizing the sketch. Shorter words only raise the false positive rate.
BYTES_PER_WORD = 5

_KEY_ARROW_TYPE = pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64())])
# A row holds either a segment's sketch for one slice, or its metadata: the ``keys`` and ``n_words`` of its documents.
# ``starts`` holds word offsets relative to the segment.
_CANDIDATES_SCHEMA = (
    f"segment binary, starts array<int>, keys array<{KEY_TYPE}>, n_words array<bigint>"
)
_SKETCHES_SCHEMA = (
    f"{_CANDIDATES_SCHEMA}, slice int, codes array<int>, counts array<tinyint>"
)
_SKETCHES_ARROW_SCHEMA = pa.schema(
    {
        "segment": pa.binary(),
        "starts": pa.list_(pa.int32()),
        "keys": pa.list_(_KEY_ARROW_TYPE),
        "n_words": pa.list_(pa.int64()),
        "slice": pa.int32(),
        "codes": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int8()),
    }
)
_BOUNDS_ARROW_SCHEMA = pa.schema(
    {"key": _KEY_ARROW_TYPE, "bounds": pa.list_(pa.int32())}
)
_PASSAGES_SCHEMA = f"key {KEY_TYPE}, start int, words binary"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>, kept binary"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class WindowDedupSettings:
    """Deduplication settings. A window is ``window_words`` consecutive words; the rest only tune performance.

    With the defaults, about one in 500 unique windows is a false positive, and a sketch slice uses at most 64 MiB.
    Each partition's text is sketched in segments of ``segment_bytes``.
    """

    window_words: int = 20
    sketch_depth: int = 4
    counters_per_window: float = 4.0
    max_slice_width: int = 2**22
    segment_bytes: int = 2**21

    def __post_init__(self) -> None:
        if min(vars(self).values()) <= 0:
            raise ValueError(f"All settings must be positive: {self}")


def remove_repeated_windows(
    documents: DataFrame, settings: WindowDedupSettings = WindowDedupSettings()
) -> DataFrame:
    """Remove duplicate word windows from the documents.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans and the ``kept`` text for every row.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is in a window
    that also occurs earlier in the input: in a document with a smaller ``doc_id``, or at an earlier offset in the same
    one. The remaining words are joined by single spaces. Spans are zero-based word offsets with an exclusive ``end``.

    Null, empty and short texts have no windows, so no words are removed. A null ``doc_id`` sorts last, different texts
    with the same id are ordered by hash, and rows with the same id and text count as one document and get the same
    result. Other columns are ignored, and empty input produces an empty result.
    """
    spark = documents.sparkSession
    texts_df = select_keyed_texts(documents)
    corpus_bytes = total_text_bytes(documents)
    with passing_folder(spark) as temp_dir:
        candidates_df = settle(
            find_candidate_windows(texts_df, corpus_bytes, settings),
            join_path(temp_dir, "suspects"),
        )
        passages_df = texts_df.join(candidates_df, "key").mapInArrow(
            partial(_extract_passages, settings.window_words), _PASSAGES_SCHEMA
        )
        # Deduplicate whole passages first, since exploding them repeats each word for every window that contains it.
        deduped_df = settle(
            _deduplicate_passages(passages_df), join_path(temp_dir, "passages")
        )
        first_occurrences_df = _find_first_occurrences(
            deduped_df, corpus_bytes, settings.window_words, temp_dir
        )
        first_starts_df = first_occurrences_df.groupBy("key").agg(
            collect_list("start").alias("firsts")
        )
        dedup_index_df = settle(candidates_df.join(first_starts_df, "key", "left"))
    result_df = texts_df.join(dedup_index_df, "key", "left").mapInArrow(
        partial(_remove_spans_from_batches, settings.window_words), _RESULT_SCHEMA
    )
    return result_df.withColumn("kept", col("kept").cast("string"))


def find_candidate_windows(
    texts_df: DataFrame, corpus_bytes: int, settings: WindowDedupSettings
) -> DataFrame:
    """Find the windows whose estimated count in the merged sketch is greater than one.

    ``texts_df`` is the output of ``select_keyed_texts``, totalling ``corpus_bytes`` of text. Each result row has a
    document's ``key`` and ``bounds``: alternating start and end offsets of each run of candidate window starts.
    """
    shape = SketchDimensions.for_items(
        corpus_bytes // BYTES_PER_WORD,
        get_shuffle_partitions(texts_df.sparkSession),
        settings.max_slice_width,
        settings.counters_per_window,
        settings.sketch_depth,
    )
    # Sort so that a retried task splits its partition into the same segments.
    sketches_df = texts_df.sortWithinPartitions("key").mapInArrow(
        partial(_build_sketches, shape, settings), _SKETCHES_SCHEMA
    )
    candidates_df = repartition_evenly(sketches_df, "slice").mapInArrow(
        partial(_merge_and_estimate, shape), _CANDIDATES_SCHEMA
    )
    by_segment_df = candidates_df.repartition("segment").sortWithinPartitions("segment")
    return by_segment_df.mapInArrow(
        _group_candidates_by_document, f"key {KEY_TYPE}, bounds array<int>"
    ).dropDuplicates(["key"])


def _find_window_starts(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word offset and the text index of each window."""
    window_counts = np.maximum(words.counts - width + 1, 0)
    return concat_ranges(words.offsets[:-1], window_counts), np.repeat(
        np.arange(len(window_counts)), window_counts
    )


def _hash_windows(words: TokenizedTexts, width: int) -> np.ndarray:
    """Hash the ``width`` words starting at each offset by repeatedly doubling the span that each hash covers."""
    hashes = hash_texts(words.vocabulary).take(words.ids)
    span_length = 1
    while step := min(span_length, width - span_length):
        hashes = mix64(mix64(hashes[:-step]) + hashes[step:])
        span_length = span_length + step
    return hashes


def _build_sketches(
    shape: SketchDimensions,
    settings: WindowDedupSettings,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build sparse sketches with one entry per distinct window in a segment, so common passages cannot skew a slice."""
    for batch in slices(batches, "text", settings.segment_bytes):
        words = TokenizedTexts.split(batch["text"].to_pylist(), WHITESPACE)
        keys = batch["key"].to_pylist()
        starts, _ = _find_window_starts(words, settings.window_words)
        if not len(starts):
            continue
        hashes = _hash_windows(words, settings.window_words).take(starts)
        order = np.argsort(hashes)
        hashes = hashes.take(order)
        starts = starts.take(order).astype(np.int32)
        is_new_hash = np.append(True, hashes[1:] != hashes[:-1])
        # Cap counts at 2, as only unique vs. repeated matters. Further occurrences are candidates without a lookup.
        counts = (2 - np.append(is_new_hash[1:], True)[is_new_hash]).astype(np.int8)
        (slice_ids, codes), segment_id = shape.locate(
            hashes[is_new_hash]
        ), xxh3_128_digest(repr(keys))
        metadata = {
            "segment": segment_id,
            "keys": keys,
            "n_words": words.counts,
            "starts": starts[~is_new_hash],
        }
        metadata["slice"] = int.from_bytes(segment_id) % shape.slices
        yield pa.RecordBatch.from_pylist([metadata], _SKETCHES_ARROW_SCHEMA)
        slice_offsets = np.flatnonzero(
            np.diff(slice_ids, prepend=-1, append=-1)
        ).astype(np.int32)
        sparse_sketch = {
            "starts": starts[is_new_hash],
            "codes": codes.view(np.int32),
            "counts": counts,
        }
        columns = {
            field.name: pa.nulls(len(slice_offsets) - 1, field.type)
            for field in _SKETCHES_ARROW_SCHEMA
        }
        columns |= {
            "segment": pa.repeat(segment_id, len(slice_offsets) - 1),
            "slice": slice_ids[slice_offsets[:-1]],
        }
        columns |= {
            name: pa.ListArray.from_arrays(slice_offsets, values)
            for name, values in sparse_sketch.items()
        }
        yield pa.record_batch(columns, _SKETCHES_ARROW_SCHEMA)


def _merge_and_estimate(
    shape: SketchDimensions, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the sketches of each slice and drop windows counted once from ``starts``. Metadata rows pass through."""
    for slice_batches in iter_groups(batches, "slice"):
        merged, sketches = SketchSlice(shape), [
            batch.filter(batch["keys"].is_null()) for batch in slice_batches
        ]
        code_arrays = [
            batch["codes"].flatten().to_numpy().view(np.uint32) for batch in sketches
        ]
        for batch, codes in zip(sketches, code_arrays):
            merged.merge(codes, batch["counts"].flatten().to_numpy())
        results = [
            _filter_starts(batch, merged.estimate(codes) > 1)
            for batch, codes in zip(sketches, code_arrays)
        ]
        results += [batch.filter(batch["keys"].is_valid()) for batch in slice_batches]
        yield from (
            result.drop_columns(["slice", "codes", "counts"])
            for result in results
            if len(result)
        )


def _filter_starts(sketches: pa.RecordBatch, mask: np.ndarray) -> pa.RecordBatch:
    offsets = lengths_to_offsets(mask)[
        lengths_to_offsets(sketches["starts"].value_lengths().to_numpy())
    ]
    starts = pa.ListArray.from_arrays(
        offsets, sketches["starts"].flatten().filter(mask), sketches["starts"].type
    )
    return sketches.set_column(1, sketches.field(1), starts).filter(
        np.diff(offsets) > 0
    )


def _group_candidates_by_document(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for segment_batch in map(pa.concat_batches, iter_groups(batches, "segment")):
        metadata = next(
            iter_records([segment_batch.select(["keys", "n_words"]).drop_null()])
        )
        offsets = lengths_to_offsets(metadata["n_words"])
        is_candidate = np.zeros(offsets[-1], bool)
        is_candidate[segment_batch["starts"].flatten().to_numpy()] = True
        bounds = (
            _find_run_bounds(is_candidate[start:stop])
            for start, stop in pairwise(offsets)
        )
        records = [
            {"key": key, "bounds": doc_bounds}
            for key, doc_bounds in zip(metadata["keys"], bounds)
            if len(doc_bounds)
        ]
        yield pa.RecordBatch.from_pylist(records, _BOUNDS_ARROW_SCHEMA)


def _find_run_bounds(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False))


def _extract_passages(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the passage covered by each run of consecutive candidate windows."""
    for batch in slices(batches, "text"):
        row_indices, starts, passages = [], [], []
        for row_index, (text, bounds) in enumerate(
            zip(batch["text"].to_pylist(), iter_number_lists(batch["bounds"]))
        ):
            words = text.split(maxsplit=bounds[-1] + width)
            row_indices += [row_index] * (len(bounds) // 2)
            starts += bounds[::2]
            passages += (
                b" ".join(words[start : stop + width - 1])
                for start, stop in zip(bounds[::2], bounds[1::2])
            )
        yield _build_passage_batch(batch["key"].take(row_indices), starts, passages)


def _build_passage_batch(
    keys: pa.Array, starts: Iterable[int], words: list[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": keys,
            "start": pa.array(starts, pa.int32()),
            "words": pa.array(words, pa.binary()),
        }
    )


def _deduplicate_passages(passages_df: DataFrame) -> DataFrame:
    """Keep the first passage for each distinct ``words``. Each task shuffles only its local first occurrences."""
    position = struct(col("key.doc_id").isNull().alias("nameless"), "key", "start")
    # The hash is only an optimization: it lets the sort skip most comparisons of ``words``.
    grouped_df = passages_df.groupBy(xxhash64("words"), "words").agg(
        F.min(position).alias("place")
    )
    return grouped_df.select("place.key", "place.start", "words")


def _find_first_occurrences(
    passages_df: DataFrame, corpus_bytes: int, width: int, temp_dir: str
) -> DataFrame:
    """Return ``key`` and ``start`` for the first occurrence of each window in the materialized ``passages_df``.

    Exploded windows are up to ``width`` times the size of their passages, so they are processed in waves. Each wave
    shuffles at most about ``corpus_bytes`` and is released before the next. The wave count does not grow with the data.
    """
    word_count = (
        length("words") - length(replace(col("words"), lit(" ")).cast("binary")) + 1
    )
    (exploded_bytes,) = passages_df.agg(
        F.sum(length("words") / word_count * width * (word_count - width + 1))
    ).first()
    waves = math.ceil(exploded_bytes / corpus_bytes) if exploded_bytes else 1
    repartitioned_df = passages_df.repartition(
        get_shuffle_partitions(passages_df.sparkSession), "key", "start"
    )
    window_dfs = (
        repartitioned_df.mapInArrow(
            partial(_explode_windows, width, wave, waves), _PASSAGES_SCHEMA
        )
        for wave in range(waves)
    )
    deduped_dfs = (
        settle(
            _deduplicate_passages(df).drop("words"), join_path(temp_dir, f"wave-{n}")
        )
        for n, df in enumerate(window_dfs)
    )
    return reduce(DataFrame.union, deduped_dfs)


def _explode_windows(
    width: int, wave: int, waves: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "words", 2**18):
        passages = batch["words"].to_pylist()
        words, text = TokenizedTexts.split(passages, WHITESPACE), b" ".join(
            [b"", *passages, b""]
        )
        starts, row_indices = _find_window_starts(words, width)
        in_wave = _hash_windows(words, width).take(starts) % np.uint64(waves) == wave
        starts = starts[in_wave]
        row_indices = row_indices[in_wave]
        space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
        delimiter_pairs = zip(
            space_offsets[starts].tolist(), space_offsets[starts + width].tolist()
        )
        windows = [text[left + 1 : right] for left, right in delimiter_pairs]
        starts_in_doc = (
            starts - words.offsets[row_indices] + batch["start"].to_numpy()[row_indices]
        )
        yield _build_passage_batch(
            batch["key"].take(row_indices), starts_in_doc, windows
        )


def _remove_spans_from_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        word_lists = [text.split() for text in batch["text"].to_pylist()]
        spans = list(
            map(
                partial(_find_repeated_spans, width),
                iter_number_lists(batch["bounds"]),
                iter_number_lists(batch["firsts"]),
            )
        )
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_words": list(map(len, word_lists)),
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "removed": pa.array(spans, _SPAN_LIST_TYPE),
                "kept": list(map(_remove_spans, word_lists, spans)),
            }
        )


def _find_repeated_spans(
    width: int, bounds: list[int], firsts: list[int]
) -> list[tuple[int, int]]:
    """Return the merged word spans covered by candidate windows other than the first occurrences in ``firsts``."""
    if sum(bounds[1::2]) - sum(bounds[::2]) == len(firsts):
        return []
    starts, stops = np.reshape(bounds, (-1, 2)).T
    duplicate_starts = np.setdiff1d(
        concat_ranges(starts, stops - starts), firsts, assume_unique=True
    )
    is_span_start = np.append(True, np.diff(duplicate_starts) > width)
    return list(
        zip(
            duplicate_starts[is_span_start].tolist(),
            (duplicate_starts[np.roll(is_span_start, -1)] + width).tolist(),
        )
    )


def _remove_spans(words: list[bytes], spans: list[tuple[int, int]]) -> bytes:
    remaining_chunks = (
        words[end:start]
        for (_, end), (start, _) in pairwise([(0, 0), *spans, (len(words), len(words))])
    )
    return b" ".join(b" ".join(chunk) for chunk in remaining_chunks if chunk)
