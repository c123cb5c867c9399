"""Quality rules: per-document metrics and removal of boilerplate lines repeated across a host's documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    least,
    lit,
    sort_array,
    xxhash64,
)
from xxhash import xxh64_intdigest

from vouchercast.llm.batches import WHITESPACE, TokenizedTexts, mix64, slices
from vouchercast.llm.frames import KEY_TYPE, select_keyed_texts, look_up, settle

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Broadcast up to this many common line hashes (8 bytes each) to avoid shuffling the texts. Larger sets use a join.
MAX_BROADCAST_LINES = 2**22

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_common_lines",
    "n_clean_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A line is common within a host if it appears in more than ``max_line_documents`` of its documents, or in more than
    ``max_line_share`` of them and at least ``min_line_documents``. A document fails the base checks with fewer than
    ``min_words`` words or over ``max_repeat_percent`` of them in repeated windows. It is depleted if removing
    common lines leaves fewer than ``min_words`` words or less than ``min_clean_share`` of the original word count.
    """

    max_line_documents: int = 20
    max_line_share: float = 0.1
    min_line_documents: int = 5
    min_words: int = 10
    max_repeat_percent: int = 20
    min_clean_share: float = 0.3


def apply_quality_rules(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the quality metrics, ``clean_text`` and ``kept`` flag for each input row.

    Words are split on ASCII whitespace and lines on line feeds. ``word_chars`` counts the code points in
    words, ``n_symbols`` the characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words in five-word windows that occur more than once in the text.

    Lines are compared across documents with the same value in the ``host`` column, after normalizing ASCII case,
    digits and whitespace; blank lines are never removed. ``n_common_lines`` counts the removed lines and
    ``n_clean_words`` the remaining words. A document is ``kept`` unless ``base_failed`` or ``depleted`` is true.
    Null hosts are grouped together, duplicate rows count as one document, and a null text fails with all counts 0.
    """
    texts = select_keyed_texts(documents, xxhash64(documents[host]).alias("host"))
    lines = settle(
        texts.mapInArrow(
            _extract_distinct_line_hashes,
            f"key {KEY_TYPE}, host bigint, lines array<bigint>",
        )
    )
    common = _find_common_lines(lines, rules)
    if common.count() <= MAX_BROADCAST_LINES:
        broadcast_hashes = documents.sparkSession.sparkContext.broadcast(
            np.sort(common.toArrow()["line"].to_numpy())
        )
    else:
        broadcast_hashes = None
        texts = texts.join(
            _collect_common_lines_by_document(lines, common), "key", "left"
        )
    schema = ", ".join(
        [
            "doc_id bigint",
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
            "clean_text binary",
        ]
    )
    n_words = col("n_words")
    n_clean_words = col("n_clean_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_clean_words < rules.min_words) | (
        n_clean_words < rules.min_clean_share * n_words
    )
    return texts.mapInArrow(
        partial(_measure_and_clean, broadcast_hashes), schema
    ).withColumns(
        {
            "clean_text": col("clean_text").cast("string"),
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def _find_common_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the hashes of lines that exceed a document frequency threshold within their host."""
    deduplicated = lines.dropDuplicates(["key", "host"])
    counts = (
        deduplicated.select("host", explode("lines").alias("line"))
        .groupBy("host", "line")
        .count()
    )
    candidates = settle(
        counts.filter(
            col("count") >= min(rules.min_line_documents, rules.max_line_documents + 1)
        )
    )
    host_sizes = lines.groupBy("host").agg(count_distinct("key").alias("documents"))
    threshold = least(
        lit(rules.max_line_documents), rules.max_line_share * col("documents")
    )
    return settle(
        look_up(candidates, host_sizes, "host", spread_by="line")
        .filter(col("count") > threshold)
        .select("line")
    )


def _collect_common_lines_by_document(lines: DataFrame, common: DataFrame) -> DataFrame:
    occurrences = lines.select("key", explode("lines").alias("line"))
    matched = look_up(
        occurrences, common.withColumn("found", lit(True)), "line", spread_by="key"
    ).filter("found")
    return settle(
        matched.groupBy("key").agg(sort_array(collect_set("line")).alias("common"))
    )


def _hash_lines(text: bytes, host: int) -> np.ndarray:
    """Hash each normalized line, using the host as the seed. Blank lines map to 0."""
    lines = (
        b" ".join(line.split())
        for line in text.lower().translate(_DIGITS_TO_ZERO).split(b"\n")
    )
    return np.array(
        [xxh64_intdigest(line, host % 2**64) if line else 0 for line in lines],
        np.uint64,
    ).view(np.int64)


def _extract_distinct_line_hashes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        hashes = map(_hash_lines, batch["text"].to_pylist(), batch["host"].to_pylist())
        lines = pa.array(
            [sorted(set(line_hashes.tolist()) - {0}) for line_hashes in hashes],
            pa.list_(pa.int64()),
        )
        yield pa.record_batch(
            {"key": batch["key"], "host": batch["host"], "lines": lines}
        )


def _remove_common_lines(
    text: bytes, host: int, common: np.ndarray
) -> tuple[bytes, int, int]:
    """Return the cleaned text and the counts of removed lines and words. ``common`` must be sorted."""
    if not len(common):
        return text, 0, 0
    lines = text.split(b"\n")
    hashes = _hash_lines(text, host)
    is_common = common.take(np.searchsorted(common, hashes), mode="clip") == hashes
    removed = list(compress(lines, is_common))
    return (
        b"\n".join(compress(lines, ~is_common)),
        len(removed),
        sum(len(line.split()) for line in removed),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    """Flag words in windows that occur more than once in the same text. Windows are compared by 64-bit hash."""
    text_indices = np.repeat(
        np.arange(len(words.counts), dtype=np.uint64), words.counts
    )
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    ids = words.ids.astype(np.uint64)
    hashes = text_indices[starts] + 1
    for offset in range(REPEAT_WINDOW):
        hashes = mix64(hashes) + ids[starts + offset]
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    mask = np.zeros(len(ids), bool)
    mask[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _measure_and_clean(
    everywhere: Broadcast | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute metrics and remove common lines, taken from the ``everywhere`` broadcast or else the ``common`` column."""
    for batch in slices(batches, "text"):
        texts = batch["text"].to_pylist()
        if everywhere is None:
            common = [
                np.array(lines or [], np.int64) for lines in batch["common"].to_pylist()
            ]
        else:
            common = [everywhere.value] * len(texts)
        clean_texts, lines_removed, words_removed = zip(
            *map(_remove_common_lines, texts, batch["host"].to_pylist(), common)
        )
        words = TokenizedTexts.split(texts, WHITESPACE)
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_words": words.counts,
                "word_chars": [
                    len(text.translate(None, WHITESPACE + _CONTINUATION_BYTES))
                    for text in texts
                ],
                "n_symbols": [
                    len(text) - len(text.translate(None, SYMBOLS)) for text in texts
                ],
                "n_dup_lines": list(map(_count_duplicate_lines, texts)),
                "n_repeat_words": words.sum_by_text(_repeated_window_mask(words)),
                "n_common_lines": lines_removed,
                "n_clean_words": words.counts - words_removed,
                "clean_text": pa.array(clean_texts, pa.binary()),
            }
        )
