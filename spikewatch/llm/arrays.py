"""NumPy views of Arrow text columns, and shared array utilities for executor tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices small enough for their arrays to fit in the CPU cache.
SLICE_BYTES = 128 << 10

# Odd 64-bit multipliers: the golden ratio constant and the first multiplier of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the string containing each byte position. ``positions`` must be sorted ascending."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )


def iter_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with up to ``max_bytes`` of text. An oversized row gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(column).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            int(
                np.searchsorted(
                    end_offsets,
                    (end_offsets[start - 1] if start else 0) + max_bytes,
                    "right",
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


class RollingHash:
    """Polynomial hashing of any span of a byte array in constant time. Not safe against adversarial collisions."""

    def __init__(self):
        self._powers = self._inverse_powers = self._sums = np.zeros(0, np.uint64)

    def load(self, data: np.ndarray) -> "RollingHash":
        """Precompute the prefix sums used to hash spans of ``data``."""
        if len(data) >= len(self._powers):
            size = max(len(data), SLICE_BYTES) + 1
            self._powers = np.cumprod(np.full(size, GOLDEN_RATIO_64, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(size, pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
            )
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._powers[: len(data)], out=self._sums[1:])
        return self

    def spans(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        return mix_bits(
            (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` bytes, in order."""
        count = max(len(self._sums) - width, 0)
        return self.spans(slice(0, count), slice(width, width + count))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit ``values`` so that the high output bits depend on all input bits."""
    return (values ^ (values >> np.uint64(31))) * np.uint64(_MIX_MULTIPLIER)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(length)`` for each length in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
