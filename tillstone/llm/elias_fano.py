"""Elias-Fano encoding of non-decreasing integers, with vectorised queries directly on the encoded data.

Each value is split into low and high bits. The low bits are bit-packed. For the value at index i, high part h sets
bit h + i of a bit vector, so the i-th set bit gives its high part and the h-th zero marks the end of bucket h.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_HEADER_BYTES = 24
_MAX_LOW_BITS = 56

# Decoding this many consecutive values costs about as much as one binary search over the packed values.
_DECODED_PER_TARGET = 8


def _pack_low_bits(values: np.ndarray, width: int) -> bytes:
    """Bit-pack the low bits. 64 values fill exactly ``width`` words, so values 64 positions apart share a shift."""
    lanes = np.zeros((-(-len(values) // 64), 64), np.int64)
    np.bitwise_and(
        values, np.int64((1 << width) - 1), out=lanes.reshape(-1)[: len(values)]
    )
    words = np.zeros((width + 1, len(lanes)), "<u8")
    for lane, low in enumerate(lanes.view(np.uint64).T):
        word_index, bit_offset = divmod(lane * width, 64)
        words[word_index] |= low << bit_offset
        if bit_offset + width > 64:
            words[word_index + 1] |= low >> (64 - bit_offset)
    return words[:width].T.copy().tobytes()[: -(-len(values) * width // 8)]


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing integers using about ``2 + log2(max_value / count)`` bits per value."""
    count = len(values)
    max_value = int(values[-1]) if len(values) else 0
    width = min(max(0, (max_value // max(1, count)).bit_length() - 1), _MAX_LOW_BITS)
    high = np.zeros((max_value >> width) + count + 1, bool)
    positions = np.arange(count)
    positions += values >> width
    high[positions] = True
    header = np.array([count, width, max_value], "<i8").tobytes()
    return b"".join(
        [
            header,
            _pack_low_bits(values, width),
            bytes(8),
            np.packbits(high, bitorder="little").tobytes(),
        ]
    )


def _count_preceding_zeros(bit_vector: np.ndarray) -> np.ndarray:
    """Count the zeros before each set bit of a bit vector."""
    positions = np.flatnonzero(np.unpackbits(bit_vector, bitorder="little").view(bool))
    min_dtype = np.min_scalar_type(8 * len(bit_vector))
    return positions.astype(min_dtype) - np.arange(len(positions), dtype=min_dtype)


class EliasFano:
    """A view over the output of :func:`encode`, which may be memory-mapped.

    The bit vector is indexed lazily on first use, so that locating a one or a zero takes a single read.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.count, self._width, self._largest = (
            data[:_HEADER_BYTES].view("<i8").tolist()
        )
        low_bytes = -(-self.count * self._width // 8)
        # View a 64-bit word at every byte offset, so that any value's low bits can be fetched in a single read.
        self._low_words = np.ndarray(
            low_bytes + 1, "<i8", data, _HEADER_BYTES, strides=(1,)
        )
        self._vector = data[_HEADER_BYTES + low_bytes + 8 :]

    @cached_property
    def _highs(self) -> np.ndarray:
        return _count_preceding_zeros(self._vector)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        return np.insert(_count_preceding_zeros(~self._vector), 0, 0)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self._width) - 1
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._highs[indices].astype(np.int64) << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``count`` if none), and whether it is an exact match."""
        if len(targets):
            min_high, max_high = (
                min(int(x), self._largest) >> self._width
                for x in (targets.min(), targets.max())
            )
            start, end = self._bucket_starts[[min_high, max_high + 1]].tolist()
            if 0 < end - start <= _DECODED_PER_TARGET * len(targets):
                values = self._highs[start:end].astype(
                    np.int64
                ) << self._width | self._low(np.arange(start, end))
                indices = np.searchsorted(values, targets)
                return start + indices, values.take(indices, mode="clip") == targets
        return self._search(targets)

    def _search(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute :meth:`successor` for sparse targets by binary search within each target's high-bits bucket."""
        high = np.minimum(targets, self._largest) >> self._width
        low = targets & ((1 << self._width) - 1)
        lower_bound, bucket_end = (
            self._bucket_starts[bucket].astype(np.int64) for bucket in (high, high + 1)
        )
        lower_bound[targets > self._largest] = self.count
        active = np.flatnonzero(lower_bound < bucket_end)
        start = lower_bound[active]
        size = (bucket_end - lower_bound)[active]
        target_low = low[active]
        while len(active):
            half = size >> 1
            is_below = self._low(start + half) < target_low
            start = start + is_below * (half + 1)
            size = (size - is_below) >> 1
            lower_bound[active], pending = start, np.flatnonzero(size > 0)
            active = active[pending]
            start = start[pending]
            size = size[pending]
            target_low = target_low[pending]
        return lower_bound, (lower_bound < bucket_end) & (self._low(lower_bound) == low)
