"""Find repeated substrings in a block of strings by merging the Burrows-Wheeler transforms (BWT) of its shards.

Each shard sorts only its own suffixes. The shards are then merged by refining an interleave (Holt and
McMillan, 2014), which also produces the longest common prefix (LCP) array (Egidi and Manzini, 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from spikewatch.llm.arrays import (
    Texts,
    run_start_mask,
    concat_ranges,
    lengths_to_offsets,
)

SHARD_BYTES = 32 << 10

# Bytes map to symbols 1 to 256. Each string ends in a terminator that matches nothing, including other terminators.
TERMINATOR = 0
_BYTE_VALUES = 256


@dataclass(frozen=True)
class Transform:
    """The BWT of one shard: each suffix's start offset, bucket and preceding symbol, sorted by bucket and suffix."""

    starts: np.ndarray
    buckets: np.ndarray
    preceding: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, buckets: np.ndarray) -> "Transform":
        """Build the BWT. ``buckets`` holds a non-decreasing ID per symbol that may change only after a terminator."""
        suffix_array = _build_suffix_array(symbols, buckets)
        return cls(suffix_array, buckets, symbols[suffix_array - 1])


def find_repeated_runs(
    strings: Texts, buckets: np.ndarray, copy_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte span (string index, start, end) of each run of windows that are duplicated in their bucket.

    String ``i`` counts as ``copy_counts[i]`` occurrences. Equal ``buckets`` must be contiguous. Adjacent strings
    go to different shards, which keeps each shard fast to sort and defers long matches to the merge.
    """
    shard_count = min(len(strings), len(strings.data) // SHARD_BYTES + 2)
    symbols = np.insert(
        strings.data.astype(np.uint16) + 1, strings.offsets[1:], TERMINATOR
    )
    buckets = np.cumsum(run_start_mask(buckets)).astype(
        np.min_scalar_type(len(strings))
    )
    sizes = strings.lengths + 1
    offsets = lengths_to_offsets(sizes)
    shards, suffix_positions = [], []
    for shard_id in range(shard_count):
        string_sizes = sizes[shard_id::shard_count]
        positions = np.repeat(
            offsets[shard_id:-1:shard_count], string_sizes
        ) + concat_ranges(string_sizes)
        shards.append(
            Transform.of(
                symbols[positions],
                np.repeat(buckets[shard_id::shard_count], string_sizes),
            )
        )
        suffix_positions.append(positions[shards[-1].starts])

    interleave, lcp = merge_shards(shards, window_size)
    match_ranks = np.flatnonzero(lcp == window_size)
    is_repeated = np.repeat(copy_counts > 1, sizes)
    is_repeated[
        np.concatenate(suffix_positions)[
            interleave[np.append(match_ranks - 1, match_ranks)]
        ]
    ] = True
    window_counts = np.maximum(sizes - window_size, 0)
    is_repeated &= np.repeat(
        np.tile([True, False], len(sizes)),
        np.ravel([window_counts, sizes - window_counts], "F"),
    )

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    string_ids = np.searchsorted(offsets, run_starts, "right") - 1
    return (
        string_ids,
        run_starts - offsets[string_ids],
        run_stops - 1 + window_size - offsets[string_ids],
    )


def merge_shards(
    shards: Sequence[Transform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of all shards by bucket and by their first ``depth`` symbols, using only the BWTs.

    Returns the interleave, as row indices into the concatenated shards, and the LCP array: the length of
    each row's common prefix with the previous row in its bucket, capped at ``depth``.

    Rows that share their first ``h`` symbols form a block of the interleave, identified by its end offset.
    When a block splits, the blocks its rows reach through the LF mapping (extending left by one symbol) split
    in the same order. The last sub-block keeps the ID. Each pass therefore processes only the rows that have
    just split off, which keeps periodic text cheap, and suffixes are never compared directly.
    """
    bwt, buckets = map(
        np.concatenate, zip(*((shard.preceding, shard.buckets) for shard in shards))
    )
    offsets = lengths_to_offsets([len(shard.starts) for shard in shards])
    inverse_lf = np.concatenate(
        [
            offset + np.lexsort([shard.preceding, shard.buckets])
            for shard, offset in zip(shards, offsets)
        ]
    )
    lf_mapping = np.empty_like(inverse_lf)
    lf_mapping[inverse_lf] = np.arange(len(inverse_lf))

    symbol_order = np.lexsort([bwt, buckets])
    rows = lf_mapping[symbol_order]
    first_symbols = bwt[symbol_order]
    is_start = (
        run_start_mask(first_symbols)
        | run_start_mask(buckets[symbol_order])
        | (first_symbols == TERMINATOR)
    )
    lcp = ~is_start * np.int32(depth)
    bounds = np.flatnonzero(np.append(is_start, True)).astype(np.int32)
    block_ids = bounds[1:].repeat(np.diff(bounds))
    row_to_block = np.empty_like(block_ids)
    block_starts = np.empty(len(rows) + 1, np.int32)
    row_to_block[rows], block_starts[bounds[1:]] = block_ids, bounds[:-1]

    for prefix_length in range(1, depth):
        symbols = bwt[rows]
        symbol_order = symbols.argsort(kind="stable")[
            len(rows) - np.count_nonzero(symbols) :
        ]
        if not len(symbol_order):
            break
        rows = lf_mapping[rows][symbol_order]
        parent_ids = row_to_block[rows]
        is_start = run_start_mask(parent_ids)
        run_starts = np.flatnonzero(is_start | run_start_mask(block_ids[symbol_order]))
        parent_ids = parent_ids[run_starts].astype(np.intp)
        sizes = np.append(run_starts[1:], len(rows)) - run_starts
        starts = (
            block_starts[parent_ids]
            + run_starts
            - np.maximum.accumulate(run_starts * is_start[run_starts])
        )
        ends = starts + sizes
        block_starts[parent_ids] = ends
        block_starts[ends] = starts
        is_new_block = ends != parent_ids
        rows = rows[is_new_block.repeat(sizes)]
        ends = ends[is_new_block]
        lcp[ends] = prefix_length
        row_to_block[rows] = block_ids = ends.astype(np.int32).repeat(
            sizes[is_new_block]
        )
    return np.argsort(row_to_block), lcp


def _build_suffix_array(symbols: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Build each bucket's suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    terminator_positions = np.flatnonzero(symbols == TERMINATOR)
    bits_per_symbol = (len(terminator_positions) + _BYTE_VALUES).bit_length()
    prefix_length = (63 - int(buckets[-1]).bit_length()) // bits_per_symbol
    padded = np.concatenate(
        [
            symbols.astype(np.int64) + len(terminator_positions),
            np.zeros(prefix_length, np.int64),
        ]
    )
    padded[terminator_positions] = np.arange(len(terminator_positions))
    keys = buckets.astype(np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + len(symbols)]

    suffix_array = np.empty_like(keys)
    rank = np.empty_like(keys)
    positions = suffixes = np.arange(len(symbols))
    while len(suffixes):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_start = run_start_mask(keys[key_order])
        suffix_array[positions], rank[suffixes] = suffixes, np.maximum.accumulate(
            positions * is_start
        )
        tied_indices = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        positions = positions[tied_indices]
        suffixes = suffixes[tied_indices]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
