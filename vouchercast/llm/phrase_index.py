"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document, as in a search engine: each row is a segment of a few megabytes
of text with its own terms and postings. Building it therefore needs no shuffle, and the segment size
bounds the posting list of even the most frequent term.

Small item sets are broadcast. Large ones stay in a DataFrame, and their windows are joined to the segments
on each window's rarest term. Both strategies scan the index a fixed number of times and return the same matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    length,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from vouchercast.llm.batches import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    chunk_by_weight,
    lengths_to_offsets,
    concat_ranges,
    slices,
)
from vouchercast.llm.frames import (
    KEY_TYPE,
    select_keyed_texts,
    look_up,
    map_records,
    settle,
    utf8_bytes,
)
from vouchercast.operators.skew import skew_join

SEGMENT_BYTES = 2**22
# Maximum total size of the items for a broadcast search.
MAX_BROADCAST_BYTES = 2**22
# Maximum number of windows per segment search when the items are joined instead.
WINDOWS_PER_SEARCH = 2**17
# Number of candidate matches to verify at a time.
CANDIDATES_PER_STEP = 2**19

_INDEX_SCHEMA = f"keys array<{KEY_TYPE}>, n_words array<bigint>, terms array<binary>, postings array<array<int>>"
_MATCHES_SCHEMA = (
    f"key {KEY_TYPE}, item_id string, start bigint, end bigint, exact boolean"
)

# Rows are large, so have the writer check the row group size after every row.
_INDEX_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}

_SEPARATORS_TO_SPACE = bytes.maketrans(NON_ALPHANUMERIC, b" " * len(NON_ALPHANUMERIC))
_POSITION_BITS = 32
_NO_TERM = -1
_INT64_MAX = np.iinfo(np.int64).max


def _tokenize(texts: Iterable[bytes]) -> TokenizedTexts:
    return TokenizedTexts.split([text.lower() for text in texts], NON_ALPHANUMERIC)


def build_index(
    documents: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word of every document and write the index to ``path`` or the scratch directory.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Within a segment,
    ``postings[i]`` lists the positions of ``terms[i]`` in the concatenated documents, which are described by ``keys``
    and ``n_words``. The index is stored as plain Parquet and can be reused across searches.
    """
    segments = select_keyed_texts(documents).mapInArrow(
        partial(_build_inverted_index, segment_bytes), _INDEX_SCHEMA
    )
    return settle(segments, path, _INDEX_WRITE_OPTIONS)


def _build_inverted_index(
    segment_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", segment_bytes):
        words = _tokenize(batch["text"].to_pylist())
        sorted_entries = np.sort(
            words.ids.astype(np.int64) << _POSITION_BITS | np.arange(len(words.ids))
        )
        columns = {
            "keys": batch["key"],
            "n_words": pa.array(words.counts),
            "terms": words.vocabulary.cast(pa.binary()),
            "postings": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(words.ids)),
                sorted_entries.astype(np.int32),
            ),
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
        )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the ``key`` and ``n_words`` of every indexed row."""
    return index.select(inline(arrays_zip("keys", "n_words"))).toDF("key", "n_words")


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slack: int = 0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Search the index for every sequence of ``window`` consecutive words in ``items`` (``item_id``, ``text``).

    Shorter items produce one window, and items without words produce none. A match is ``exact`` if the words
    are consecutive, and a proximity match if they appear in order with up to ``slack`` intervening words.
    Overlapping matches with the same type, item and document may be merged. ``start`` and ``end`` (exclusive) are
    zero-based word offsets in the document. ``item_id`` is cast to string, with null replaced by the empty string.
    """
    if window < 1 or slack < 0:
        raise ValueError(
            f"window must be positive and slack not negative, not {window} and {slack}"
        )
    texts = items.select(
        coalesce(col("item_id").cast("string"), lit("")), utf8_bytes("text")
    ).toDF("item_id", "text")
    (total_bytes,) = texts.agg(
        F.sum(octet_length("item_id") + length("text") + 1)
    ).first()
    if (total_bytes or 0) <= max_broadcast_bytes:
        windows = _encode_item_windows(
            [(item_id, bytes(text)) for item_id, text in texts.collect()], window
        )
        broadcast_windows = index.sparkSession.sparkContext.broadcast(windows)
        return index.mapInArrow(
            partial(_search_broadcast_windows, broadcast_windows, slack),
            _MATCHES_SCHEMA,
        )
    segments = index.withColumn("segment", xxhash64("keys"))
    searches = segments.join(
        _route_windows_to_segments(segments, texts, window), "segment"
    )
    return searches.mapInArrow(
        partial(_search_routed_windows, window, slack), _MATCHES_SCHEMA
    )


def _route_windows_to_segments(
    segments: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Pair each ``segment`` with batches of ``windows`` whose rarest term it contains. No other window can match it."""
    windows = map_records(
        texts,
        partial(_explode_item_windows, width),
        "item_id string, words array<binary>",
    )
    window_terms = settle(windows.distinct()).withColumn(
        "term", explode(array_distinct("words"))
    )
    postings = segments.select("segment", explode("terms").alias("term"))
    term_segments = settle(
        postings.join(window_terms.select("term").distinct(), "term", "left_semi")
    )
    term_counts = look_up(
        window_terms, term_segments.groupBy("term").count(), "term", spread_by="words"
    ).fillna(0, ["count"])
    rarest_terms = settle(
        term_counts.groupBy("item_id", "words").agg(
            F.min(struct("count", "term")).term.alias("term")
        )
    )
    # If a window has only common words, even its rarest term is a hot key, so spread it across tasks.
    routed = skew_join(rarest_terms, term_segments, ("term",))
    row_number = F.row_number().over(
        Window.partitionBy("segment").orderBy("item_id", "words")
    )
    searches = routed.withColumn(
        "search_no", floor(row_number / WINDOWS_PER_SEARCH)
    ).groupBy("segment", "search_no")
    return searches.agg(collect_list(struct("item_id", "words")).alias("windows"))


def _explode_item_windows(width: int, items: Iterable[dict]) -> Iterator[dict]:
    for item in items:
        words = item["text"].lower().translate(_SEPARATORS_TO_SPACE).split()
        for start in range(max(len(words) - width + 1, bool(words))):
            yield {"item_id": item["item_id"], "words": words[start : start + width]}


def _encode_item_windows(
    items: Sequence[tuple[str, bytes]], width: int
) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Return the item IDs, the vocabulary, each window's item index, and one row of term IDs per window."""
    words = _tokenize(text for _, text in items)
    window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    item_indices = np.repeat(np.arange(len(items)), window_counts)
    positions = concat_ranges(words.offsets[:-1], window_counts)[:, None] + np.arange(
        width
    )
    in_bounds = positions < words.offsets[item_indices + 1, None]
    windows = np.where(in_bounds, words.ids[positions * in_bounds], _NO_TERM)
    return (
        pa.array([item_id for item_id, _ in items], pa.string()),
        words.vocabulary.cast(pa.binary()),
        item_indices,
        windows,
    )


class _IndexSegment:
    """A searchable index row. Only the postings of terms in ``vocabulary`` are unpacked."""

    def __init__(self, row: pa.RecordBatch, vocabulary: pa.Array) -> None:
        self.keys, n_words, terms, postings = (
            row[name].flatten() for name in ("keys", "n_words", "terms", "postings")
        )
        self.document_starts = lengths_to_offsets(n_words.to_numpy())
        postings = postings.take(pc.index_in(vocabulary, terms))
        # Append a padding term with no postings for short windows.
        self.frequencies = np.append(
            postings.value_lengths().fill_null(0).to_numpy(), 0
        )
        self.list_starts = lengths_to_offsets(self.frequencies)
        self.positions = postings.flatten().to_numpy()
        term_ids = np.repeat(np.arange(len(self.frequencies)), self.frequencies)
        self.entries = np.append(
            term_ids << _POSITION_BITS | self.positions, _INT64_MAX
        )

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value far past the segment if none."""
        base = terms.astype(np.int64) << _POSITION_BITS
        return self.entries[np.searchsorted(self.entries, base + min_positions)] - base

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_starts, positions, side="right") - 1

    def matches(
        self, windows: np.ndarray, slack: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of window indices, starts, ends and exact-match flags for each chunk of windows."""
        candidates = np.flatnonzero(
            ((self.frequencies > 0)[windows] | (windows == _NO_TERM)).all(axis=1)
        )
        has_term = windows[candidates] != _NO_TERM
        terms = windows[candidates] % len(self.frequencies)
        lengths = has_term.sum(axis=1)
        frequencies = np.where(has_term, self.frequencies[terms], _INT64_MAX)
        for chunk in chunk_by_weight(
            frequencies.min(axis=1) * (slack + 1), CANDIDATES_PER_STEP
        ):
            frequency_order = np.argsort(frequencies[chunk], axis=1)
            window_ids, starts = self._intersect(
                terms[chunk], lengths[chunk], frequency_order, slack
            )
            window_ids, starts, ends = self._follow(
                terms[chunk], lengths[chunk], window_ids, starts, slack
            )
            yield candidates[chunk][window_ids], starts, ends, ends - starts == lengths[
                chunk
            ][window_ids]

    def _intersect(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        frequency_order: np.ndarray,
        slack: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows and starts where every term occurs at its offset or up to ``slack`` positions later.

        Candidate starts come from the rarest term's postings and are filtered by the remaining terms, rarest first.
        """
        rarest = terms[np.arange(len(terms)), frequency_order[:, 0]]
        window_ids = np.repeat(np.arange(len(terms)), self.frequencies[rarest])
        starts = (
            self.positions[
                concat_ranges(self.list_starts[rarest], self.frequencies[rarest])
            ]
            - frequency_order[window_ids, 0]
        )
        candidates = window_ids[:, None] << _POSITION_BITS | np.maximum(
            starts[:, None] - np.arange(slack + 1), 0
        )
        window_ids, starts = np.divmod(np.unique(candidates), 1 << _POSITION_BITS)
        for rank in range(1, terms.shape[1]):
            offsets = frequency_order[window_ids, rank]
            within_slack = (
                self.next_position(terms[window_ids, offsets], starts + offsets)
                <= starts + offsets + slack
            )
            keep_mask = within_slack | (offsets >= lengths[window_ids])
            window_ids = window_ids[keep_mask]
            starts = starts[keep_mask]
        return window_ids, starts

    def _follow(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        window_ids: np.ndarray,
        starts: np.ndarray,
        slack: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep candidates whose terms occur in order, within ``slack`` and in one document, and add end positions."""
        limits = np.minimum(
            starts + lengths[window_ids] + slack,
            self.document_starts[self.document_at(starts) + 1],
        )
        ends = starts + 1
        for offset in range(1, terms.shape[1]):
            next_ends = (
                np.minimum(self.next_position(terms[window_ids, offset], ends), limits)
                + 1
            )
            ends = np.where(offset < lengths[window_ids], next_ends, ends)
        keep_mask = (ends <= limits) & (
            self.next_position(terms[window_ids, 0], starts) == starts
        )
        return window_ids[keep_mask], starts[keep_mask], ends[keep_mask]


def _iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _search_broadcast_windows(
    windows: Broadcast, slack: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_single_row_batches(batches):
        yield from _search(row, *windows.value, slack)


def _search_routed_windows(
    width: int, slack: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_single_row_batches(batches):
        windows = [
            (window["item_id"], b" ".join(window["words"]))
            for window in row["windows"].flatten().to_pylist()
        ]
        yield from _search(row, *_encode_item_windows(windows, width), slack)


def _search(
    row: pa.RecordBatch,
    item_ids: pa.Array,
    vocabulary: pa.Array,
    item_indices: np.ndarray,
    windows: np.ndarray,
    slack: int,
) -> Iterator[pa.RecordBatch]:
    segment = _IndexSegment(row, vocabulary)
    for window_ids, starts, ends, is_exact in segment.matches(windows, slack):
        # Shift spans into disjoint ranges per item, match type and document so they can be merged in one pass.
        shift = (
            (item_indices[window_ids] * 2 + is_exact) << _POSITION_BITS
        ) + segment.document_at(starts)
        first_indices, merged_ends = _merge_spans(starts + shift, ends + shift)
        doc_indices = segment.document_at(starts[first_indices])
        yield pa.record_batch(
            {
                "key": segment.keys.take(doc_indices),
                "item_id": item_ids.take(item_indices[window_ids[first_indices]]),
                "start": starts[first_indices] - segment.document_starts[doc_indices],
                "end": merged_ends
                - shift[first_indices]
                - segment.document_starts[doc_indices],
                "exact": is_exact[first_indices],
            }
        )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, returning each run's first span index and end position."""
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = starts[order] > np.append(-1, max_ends)[:-1]
    return order[is_run_start], max_ends[np.roll(is_run_start, -1)]
