"""Elias-Fano encoding of a non-decreasing sequence, with vectorized lookups.

Each value is split into low and high bits. The low bits are stored verbatim. The high bits are stored in unary, with a
one for each value and a zero for each increment. This takes about ``2 + log2(max_value / count)`` bits per value.
"""

from functools import cached_property

import numpy as np

from trustmart.llm.arrays import sliding_uint64_view

_HEADER_BYTES = 16
_MAX_LOW_BITS = 56


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing, non-negative integers as a header followed by the low bits and the high bits."""
    values = np.ascontiguousarray(values, "<i8")
    count = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
    low = np.unpackbits(
        values.view(np.uint8).reshape(count, 8)[:, : (width + 7) // 8],
        axis=1,
        bitorder="little",
    )
    # Zero padding terminates the last bucket and allows an eight-byte read of the last low bits.
    high = np.zeros(count + (max_value >> width) + 64, np.uint8)
    high[(values >> width) + np.arange(count)] = 1
    packed = [
        np.packbits(bits, bitorder="little").tobytes()
        for bits in (low[:, :width], high)
    ]
    return b"".join([np.array([count, width], "<i8").tobytes(), *packed])


class EliasFano:
    """A view over an encoded buffer, possibly memory-mapped. Only the high-bit select indexes are built in memory."""

    def __init__(self, buffer):
        self._count, self._width = np.frombuffer(buffer, "<i8", 2).tolist()
        body = np.frombuffer(buffer, np.uint8, offset=_HEADER_BYTES)
        self._low_bits, self._high_bits = (
            sliding_uint64_view(body),
            body[(self._count * self._width + 7) // 8 :],
        )
        self._mask = (1 << self._width) - 1

    def __len__(self) -> int:
        return self._count

    def _select(self, bit: int) -> np.ndarray:
        """For each high bit equal to ``bit``, return the number of opposite bits that precede it."""
        positions = np.flatnonzero(
            np.unpackbits(self._high_bits, bitorder="little") == bit
        )
        return positions - np.arange(len(positions))

    @cached_property
    def _high_parts(self) -> np.ndarray:
        return self._select(1)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        return np.insert(self._select(0), 0, 0)

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._low_bits[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & self._mask
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._high_parts[indices] << self._width | self._low_parts(indices)

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none."""
        buckets = targets >> self._width
        target_low_bits = targets & self._mask
        lower, upper = (
            self._bucket_starts.take(buckets + step, mode="clip") for step in (0, 1)
        )
        active = np.flatnonzero(lower < upper)
        while len(active):
            low, high = lower[active], upper[active]
            middle = (low + high) >> 1
            is_below = self._low_parts(middle) < target_low_bits[active]
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
            lower[active], upper[active] = low, high
            active = active[low < high]
        return lower
