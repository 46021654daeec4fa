"""Elias-Fano encoding of a non-decreasing sequence, with vectorised random access and successor search."""

from typing import NamedTuple

import numpy as np

from spikewatch.llm.arrays import lengths_to_offsets

_WORD = np.dtype("<u8")

# Select lookup table: entry 8 * byte + k is the position of the k-th set bit (zero-based) in that byte.
_SELECT_IN_BYTE = (
    np.argsort(~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable")
    .astype(np.uint8)
    .ravel()
)


class EliasFano(NamedTuple):
    """A compressed sequence of about ``3 + log2(max_value / count)`` bits per value, queried in place.

    ``low`` holds the bit-packed low bits of all values. For value ``i``, ``high`` has a set bit at its
    high bits plus ``i``, so each zero terminates a bucket of values with the same high bits. ``ones``
    counts the set bits before each word of ``high``. ``shape`` holds the value count and the number of low bits.
    """

    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of values in the range [0, 2**56)."""
        values = np.ascontiguousarray(values, "<i8")
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=max(width, 1),
            bitorder="little",
        )
        low = np.append(
            np.packbits(bits[:, :width], bitorder="little"), np.zeros(8, np.uint8)
        )
        positions = (values >> width) + np.arange(len(values))
        bitmap = np.zeros((positions[-1] + 1) // 64 * 64 + 64, bool)
        bitmap[positions] = True
        high = np.packbits(bitmap, bitorder="little").view(_WORD)
        return cls(
            np.array([len(values), width]),
            low,
            high,
            lengths_to_offsets(np.bitwise_count(high)).astype(np.uint32),
        )

    @property
    def zeros(self) -> np.ndarray:
        return np.arange(0, 64 * len(self.ones), 64, dtype=np.uint32) - self.ones

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(indices, True) - indices) << int(
            self.shape[1]
        ) | self._low_bits(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (the value count if none), and an exact-match mask."""
        count, width = self.shape.tolist()
        out_of_range = targets >> width >= self.zeros[-1]
        buckets = np.where(out_of_range, 0, targets >> width)
        target_low_bits = targets & ((1 << width) - 1)
        start = np.where(
            buckets > 0,
            self._select(np.maximum(buckets - 1, 0), False) - buckets + 1,
            0,
        )
        end = self._select(buckets, False) - buckets
        start[out_of_range] = count
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            middle = (start[active] + end[active]) >> 1
            diff = self._low_bits(middle) - target_low_bits[active]
            start[active] = np.where(diff < 0, middle + 1, start[active])
            end[active] = np.where(diff < 0, end[active], middle)
            is_match[active] |= diff == 0
            active = active[start[active] < end[active]]
        return start, is_match

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.shape[1])
        unaligned_words = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=1)
        bit_offsets = indices * width
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << width) - 1
        )

    def _select(self, ranks: np.ndarray, select_ones: bool) -> np.ndarray:
        """Return the position in ``high`` of the set bit (unset if not ``select_ones``) with each zero-based rank."""
        prefix_counts = self.ones if select_ones else self.zeros
        ranks = ranks.astype(np.uint32)
        word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
        word = (
            self.high.take(word_index) if select_ones else ~self.high.take(word_index)
        )
        remaining = (ranks - prefix_counts.take(word_index)).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(word & np.uint64((1 << half_width) - 1))
            in_upper_half = (remaining >= lower_popcount).view(np.uint8)
            remaining -= lower_popcount * in_upper_half
            bit_offsets += in_upper_half * half_width
            word >>= in_upper_half * half_width
        return word_index * 64 + (
            bit_offsets
            + _SELECT_IN_BYTE.take((word.view(np.int64) & 255) * 8 + remaining)
        )
