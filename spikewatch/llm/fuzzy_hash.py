"""Context-triggered piecewise hashing (Kornblum, 2006): short fingerprints that an edit changes only locally.

A rolling hash over a small window splits a text into chunks of roughly the block size, and each chunk adds one
character to a signature. The fingerprint format is ``block size:signature:signature at twice that size``. Two
fingerprints are compared by the edit distance between their signatures at a common block size.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from spikewatch.llm.arrays import RollingHash, Texts, iter_slices

CONTEXT_BYTES = 7
MIN_BLOCK_SIZE = 3
SIGNATURE_LENGTH = 64

_BASE64_ALPHABET = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)
_LEVELS = 64


def fingerprint(text: Column) -> Column:
    """Compute the fuzzy hash of a text's UTF-8 bytes. Null and empty texts hash to ``3::``.

    The block size is the smallest of 3, 6, 12, ... that splits the text into at most 64 chunks, so the
    signature covers the whole text evenly at any length. A text that only repeats a short phrase has very few
    trigger points at that size, so it matches little other than itself.
    """

    @arrow_udf("string")
    def fingerprint_udf(column: pa.Array) -> pa.Array:
        hasher = RollingHash()
        return pa.array(
            [
                fuzzy_hash
                for rows in iter_slices(column)
                for fuzzy_hash in _compute_fingerprints(Texts.of(column[rows]), hasher)
            ],
            pa.string(),
        )

    return fingerprint_udf(coalesce(text, lit("")))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Compute the similarity of two fingerprints, from 0 to 1, as one minus the normalised edit distance.

    Returns 1 for equal fingerprints, 0 if block sizes differ by more than a factor of two, and null for null input.
    """

    @arrow_udf("double")
    def similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [None if None in pair else _compute_similarity(*pair) for pair in pairs],
            pa.float64(),
        )

    return similarity_udf(first, second)


def _compute_fingerprints(texts: Texts, hasher: RollingHash) -> Iterator[str]:
    trigger_points, row_ids, levels = _find_trigger_points(
        texts, hasher.load(texts.data)
    )
    level_counts = np.bincount(
        row_ids * _LEVELS + levels, minlength=len(texts) * _LEVELS
    ).reshape(-1, _LEVELS)
    counts_at_or_above = np.cumsum(level_counts[:, ::-1], axis=1)[:, ::-1]
    selected_levels = np.argmax(counts_at_or_above < SIGNATURE_LENGTH, axis=1)
    fine, coarse = (
        _build_signatures(
            texts, hasher, trigger_points[levels >= selected_levels[row_ids] + step]
        )
        for step in (0, 1)
    )
    return (
        f"{MIN_BLOCK_SIZE << level}:{a}:{b}"
        for level, a, b in zip(selected_levels.tolist(), fine, coarse)
    )


def _find_trigger_points(
    texts: Texts, hasher: RollingHash
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate chunk boundary's position, row index and level (maximum block size doublings)."""
    window_hashes = hasher.windows(CONTEXT_BYTES) >> np.uint64(16)
    threshold = (1 << 48) // MIN_BLOCK_SIZE
    starts = np.flatnonzero(window_hashes < threshold)
    row_ids = texts.owners(starts)
    in_bounds = starts + CONTEXT_BYTES < texts.offsets[row_ids + 1]
    starts = starts[in_bounds]
    row_ids = row_ids[in_bounds]
    _, exponents = np.frexp(threshold / (window_hashes[starts] + 1.0))
    return starts + CONTEXT_BYTES, row_ids, exponents - 1


def _build_signatures(
    texts: Texts, hasher: RollingHash, trigger_points: np.ndarray
) -> list[str]:
    boundaries = np.union1d(texts.offsets, trigger_points)
    chars = (
        _BASE64_ALPHABET[hasher.spans(boundaries[:-1], boundaries[1:]) >> np.uint64(58)]
        .tobytes()
        .decode()
    )
    offsets = np.searchsorted(boundaries, texts.offsets).tolist()
    return [chars[start:stop] for start, stop in zip(offsets, offsets[1:])]


def _compute_similarity(first: str, second: str) -> float:
    if first == second:
        return 1.0
    left = _parse_fingerprint(first)
    right = _parse_fingerprint(second)
    common_sizes = left.keys() & right.keys()
    if not common_sizes:
        return 0.0
    left_signature = left[min(common_sizes)]
    right_signature = right[min(common_sizes)]
    # The texts are known to differ, so use a distance of at least 1 even if these signatures match.
    return 1 - max(edit_distance(left_signature, right_signature), 1) / max(
        len(left_signature), len(right_signature), 1
    )


def _parse_fingerprint(fuzzy_hash: str) -> dict[int, str]:
    block_size, fine, coarse = fuzzy_hash.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance, storing each column of the DP matrix as two bit vectors (Myers, 1999)."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    full_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = full_mask, 0
    for char in right:
        matches = char_masks.get(char, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()
