"""Segment texts so that identical fixed-length substrings get the same anchor, regardless of position.

A window is a substring of the given length. Its anchor is its minimizer (Roberts et al., 2004): the minimum
hash over its shorter substrings. The anchor depends only on the window's bytes, and adjacent windows usually
share it. A segment is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from vouchercast.llm.batches import chunk_by_weight, lengths_to_offsets, mix64

# Long texts are hashed in parts of this many windows, which also caps the windows per segment.
STRINGS_PER_PART = 2**16

_WORD_BYTES = 8


class AnchoredSegments(NamedTuple):
    """Parallel arrays with one entry per segment.

    ``echoes`` flags segments in which the anchor recurs. Only those can contain duplicate windows.
    """

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    echoes: np.ndarray


def iter_anchored_segments(
    texts: Sequence[bytes], length: int, anchor_length: int
) -> Iterator[AnchoredSegments]:
    """Yield segments that cover every window of ``length`` bytes in ``texts`` exactly once."""
    part_size = STRINGS_PER_PART + length - 1
    locations = [
        (i, start)
        for i, text in enumerate(texts)
        for start in range(0, len(text) - length + 1, STRINGS_PER_PART)
    ]
    parts = [
        memoryview(texts[text_id])[start : start + part_size]
        for text_id, start in locations
    ]
    for chunk in chunk_by_weight([len(part) for part in parts], STRINGS_PER_PART):
        text_ids, starts = np.array(locations[chunk]).T
        segments = _build_segments(parts[chunk], length, anchor_length)
        yield segments._replace(
            text=text_ids[segments.text], start=starts[segments.text] + segments.start
        )


def _build_segments(
    parts: Sequence[memoryview], length: int, anchor_length: int
) -> AnchoredSegments:
    offsets = lengths_to_offsets([len(part) for part in parts])
    hashes = _hash_substrings(b"".join(parts), anchor_length)
    anchors = _sliding_minimum(hashes, length - anchor_length + 1)
    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - length + 1] = True
    anchor_repeats = np.flatnonzero(
        (hashes[length - anchor_length :] == anchors) & ~is_boundary[:-1]
    )
    bounds = np.flatnonzero(is_boundary)
    part_ids = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    within_part = bounds[:-1] + length <= offsets[part_ids + 1]
    starts = bounds[:-1][within_part]
    stops = bounds[1:][within_part]
    part_ids = part_ids[within_part]
    has_repeat = np.searchsorted(anchor_repeats, starts) < np.searchsorted(
        anchor_repeats, stops
    )
    return AnchoredSegments(
        part_ids,
        starts - offsets[part_ids],
        stops - starts + length - 1,
        anchors[starts],
        has_repeat,
    )


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly combining the hashes of shorter substrings."""
    hashed_length = min(length, _WORD_BYTES)
    words = np.ndarray(
        len(data) - hashed_length + 1, "<u8", data + bytes(_WORD_BYTES), strides=1
    )
    hashes = mix64(words & np.uint64(256**hashed_length - 1))
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        hashed_length += step
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
