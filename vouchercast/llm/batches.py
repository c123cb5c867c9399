"""Executor-side helpers for size-bounded Arrow batches and vectorized word tokenization."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Target bytes of text per slice. Keeps derived arrays near CPU cache size and well below worker memory.
SLICE_BYTES = 2**21
# Number of rows converted to or from Python objects at a time.
RECORDS_PER_CHUNK = 256

# The odd 64-bit integer closest to 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    values = values * _GOLDEN_RATIO_64
    values ^= values >> np.uint64(29)
    return values


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text. Converting via NumPy is much faster than via a list."""
    return np.fromiter(
        map(xxh3_64_intdigest, texts.to_numpy(zero_copy_only=False)), np.uint64
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each maximal run of consecutive equal values."""
    bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return [slice(start, stop) for start, stop in pairwise(bounds) if start < stop]


def chunk_by_weight(weights: Sequence[int] | np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive chunks whose total weight, excluding the last item, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(weights)]))


def slices(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` bytes in ``column``, which must not contain nulls."""
    for batch in batches:
        for chunk in chunk_by_weight(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[chunk]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``column`` so that no group of equal keys spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[column].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def iter_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[list[pa.RecordBatch]]:
    """Yield a list of batch slices for each distinct value of ``column``. Input must be sorted by that column."""
    parts = (
        batch[run]
        for batch in batches
        for run in find_runs(batch[column].to_numpy(zero_copy_only=False))
    )
    return (list(group) for _, group in groupby(parts, lambda part: part[column][0]))


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting each batch in chunks rather than all at once."""
    for batch in batches:
        for start in range(0, len(batch), RECORDS_PER_CHUNK):
            yield from batch[start : start + RECORDS_PER_CHUNK].to_pylist()


def iter_number_lists(column: pa.ListArray) -> Iterator[list]:
    """Yield each row of a numeric list column as a Python list, empty for null. Much faster than ``to_pylist``."""
    values = column.flatten().to_numpy()
    offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    return (values[start:stop].tolist() for start, stop in pairwise(offsets.tolist()))


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy ``large_binary`` array from ``data`` and its 64-bit byte ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def with_trailing_space(words: pa.Array) -> pa.Array:
    """Append a space to each word in a ``large_binary`` array."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    return pc.binary_join_element_wise(words, empty, space)


def flatten_binary_array(array: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the data and offsets of a ``large_binary`` array. Inverse of ``to_binary_array``."""
    offsets = np.frombuffer(
        array.buffers()[1], np.int64, len(array) + 1, 8 * array.offset
    )
    data = (
        array.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
        if offsets[-1]
        else b""
    )
    return data, offsets - offsets[0]


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], separators: bytes) -> TokenizedTexts:
        """Tokenize texts into maximal runs of non-separator bytes. ``separators`` must include the space."""
        data = b" ".join([b"", *texts, b""])
        in_word = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        words = to_binary_array(
            data.translate(None, separators), lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(words.dictionary, words.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values within each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])
