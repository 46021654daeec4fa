"""Plan the bin packing of piece lengths into sequences: exact fits first, then best-fit decreasing.

The plan is built from a histogram of piece lengths. Its size and cost depend on the sequence capacity,
not the corpus size, because each combination is applied in bulk, as many times as the counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout with one piece per entry of ``lengths``, used ``repeats`` times."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that exactly cover ``counts``, the number of pieces per length.

    Starting from the longest piece, the remaining capacity is filled exactly with as few available pieces
    as possible, up to three. Pieces with no exact fit fall back to best-fit decreasing. Exact fits can
    consume short pieces that the fallback needs. If the plan then uses more sequences than best-fit
    decreasing alone, the last exact fits are undone and their pieces go to the fallback. Binary search
    finds an exact fit that pushes the sequence count above that baseline, and all earlier ones are kept.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Lengths must be from 1 to {capacity}")
    sum_index = SumIndex(counts, capacity)
    exact_fits = []
    for longest in sorted(counts, reverse=True):
        while sum_index.counts[longest] and (
            lengths := next(sum_index.completions(longest), None)
        ):
            exact_fits.append(PackingPattern(lengths, sum_index.take(lengths)))

    def build_plan(num_exact_fits: int) -> list[PackingPattern]:
        remaining = sum_index.counts.copy()
        for lengths, repeats in exact_fits[num_exact_fits:]:
            for length in lengths:
                remaining[length] += repeats
        return exact_fits[:num_exact_fits] + best_fit_decreasing(remaining, capacity)

    plan = build_plan(len(exact_fits))
    baseline = sequence_count(best_fit_decreasing(counts, capacity))
    if sequence_count(plan) <= baseline:
        return plan
    return build_plan(
        bisect_left(
            range(len(exact_fits)),
            True,
            key=lambda i: sequence_count(build_plan(i + 1)) > baseline,
        )
    )


def sequence_count(patterns: list[PackingPattern]) -> int:
    return sum(pattern.repeats for pattern in patterns)


class SumIndex:
    """Tracks the available pieces and how many combinations of one, two or three lengths reach each sum."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = +Counter(counts)
        self._capacity = capacity
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in self.counts:
            for size in (1, 2, 3):
                self._ways[size, length:] += self._ways[size - 1, :-length]

    def completions(self, length: int) -> Iterator[tuple[int, ...]]:
        """Yield the available exact fits made of ``length`` and up to three more pieces, fewest pieces first."""
        for size in range(4):
            for rest in self._combinations(size, self._capacity - length, 1):
                if self._available((length, *rest)):
                    yield length, *rest

    def take(self, lengths: tuple[int, ...]) -> int:
        """Consume a combination as many times as the counts allow, and return the number of repeats."""
        repeats = self._available(lengths)
        for length, multiplicity in Counter(lengths).items():
            self.counts[length] -= multiplicity * repeats
            if not self.counts[length]:
                for size in (3, 2, 1):
                    self._ways[size, length:] -= self._ways[size - 1, :-length]
        return repeats

    def _available(self, lengths: tuple[int, ...]) -> int:
        return min(self.counts[length] // lengths.count(length) for length in lengths)

    def _combinations(
        self, size: int, total: int, min_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield descending lengths that sum to ``total``. Even splits come first to conserve short pieces."""
        if not self._ways[size, total]:
            return
        if size == 0:
            yield ()
            return
        candidates = np.arange(total // size, min_length - 1, -1)
        for shortest in candidates[
            (self._ways[1, candidates] > 0)
            & (self._ways[size - 1, total - candidates] > 0)
        ].tolist():
            yield from (
                (*rest, shortest)
                for rest in self._combinations(size - 1, total - shortest, shortest)
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that has room for it."""
    patterns_by_gap: defaultdict[int, list[PackingPattern]] = defaultdict(list)
    gaps: list[int] = []

    def add_pattern(lengths: tuple[int, ...], repeats: int) -> None:
        if repeats:
            patterns_by_gap[capacity - sum(lengths)].append(
                PackingPattern(lengths, repeats)
            )
            insort(gaps, capacity - sum(lengths))

    add_pattern((), sum(counts.values()))
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = gaps.pop(bisect_left(gaps, length))
            lengths, repeats = patterns_by_gap[gap].pop()
            pieces_per_sequence = min(gap // length, remaining)
            num_sequences = min(repeats, remaining // pieces_per_sequence)
            add_pattern(lengths, repeats - num_sequences)
            add_pattern(lengths + (length,) * pieces_per_sequence, num_sequences)
            remaining -= pieces_per_sequence * num_sequences
    return [
        pattern
        for gap in sorted(patterns_by_gap)
        for pattern in patterns_by_gap[gap]
        if pattern.lengths
    ]
