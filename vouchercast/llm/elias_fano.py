"""Elias-Fano encoding of a non-decreasing sequence, with random access (Elias, 1974; Vigna, 2013).

Each value is split into low bits, stored verbatim, and high bits, stored in unary: value ``i`` sets bit
``high + i`` of a bit vector. ``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each.
"""

from __future__ import annotations

import struct

import numpy as np

# Sampling interval for the positions of set bits. The samples cost an eighth of a bit per value.
SELECT_STRIDE = 256

# Header fields: the number of values and the number of low bits per value.
_HEADER_FORMAT = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits.astype(bool), bitorder="little").tobytes()


def _unpack_bits(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(data[start // 8 : (stop + 7) // 8], bitorder="little")[
        start % 8 :
    ][: stop - start]


def encode(values: np.ndarray) -> bytes:
    """Code unsigned 64-bit values that never decrease: a header, select samples, low bits and high bits."""
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("Elias-Fano coding needs values that never decrease")
    num_low_bits = (
        max((int(values[-1]) // len(values)).bit_length() - 1, 0) if len(values) else 0
    )
    lows = values[:, None] >> np.arange(num_low_bits, dtype=np.uint64) & 1
    bit_positions = (values >> num_low_bits).astype(np.int64) + np.arange(len(values))
    samples = bit_positions[::SELECT_STRIDE].astype("<u4").tobytes()
    return (
        struct.pack(_HEADER_FORMAT, len(values), num_low_bits)
        + samples
        + _pack_bits(lows)
        + _pack_bits(np.bincount(bit_positions))
    )


class EliasFano:
    """A zero-copy reader for a sequence produced by ``encode``."""

    def __init__(self, encoded: bytes) -> None:
        self._count, self._low_bits = struct.unpack_from(_HEADER_FORMAT, encoded)
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // SELECT_STRIDE), _HEADER_BYTES
        )
        packed_bits = np.frombuffer(encoded, np.uint8)[
            _HEADER_BYTES + self._samples.nbytes :
        ]
        self._lows, self._highs = np.split(
            packed_bits, [(self._count * self._low_bits + 7) // 8]
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(f"There is no value {index} among {self._count}")
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, reading only the bits between the enclosing samples."""
        stop = min(stop, self._count)
        if start >= stop:
            return np.empty(0, np.uint64)
        start_sample = start // SELECT_STRIDE
        stop_sample = -(-stop // SELECT_STRIDE)
        start_bit = int(self._samples[start_sample])
        stop_bit = (
            int(self._samples[stop_sample])
            if stop_sample < len(self._samples)
            else 8 * len(self._highs)
        )
        bit_positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self._highs, start_bit, stop_bit))[
                start % SELECT_STRIDE :
            ][: stop - start]
        )
        highs = (bit_positions - np.arange(start, stop)).astype(np.uint64)
        lows = _unpack_bits(
            self._lows, start * self._low_bits, stop * self._low_bits
        ).reshape(stop - start, self._low_bits)
        return highs << self._low_bits | (
            lows << np.arange(self._low_bits, dtype=np.uint64)
        ).sum(axis=1)
