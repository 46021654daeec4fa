"""Sparse feature vectors of hashed n-grams for the text classifiers."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spikewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    RollingHash,
    Texts,
    run_start_mask,
    lengths_to_offsets,
    find_runs,
    mix_bits,
    iter_slices,
)

_BYTES = np.arange(256)
_IS_WORD_BYTE = np.isin(_BYTES, list(string.ascii_letters.encode())) | (_BYTES >= 0x80)
_SPACE, _LETTER, _DIGIT, _SYMBOL = range(4)
_BYTE_CLASSES = np.select(
    [_BYTES <= ord(" "), _IS_WORD_BYTE, np.isin(_BYTES, list(string.digits.encode()))],
    [_SPACE, _LETTER, _DIGIT],
    _SYMBOL,
).astype(np.uint8)
_LETTERS_ONLY = np.where(_IS_WORD_BYTE, _BYTES, ord(" ")).astype(np.uint32)


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in CSR format. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, cell_indices: np.ndarray, row_count: int, feature_bits: int
    ) -> "SparseRows":
        """Build a count matrix from ``cell_indices``, each packed as ``row << feature_bits | column``."""
        cell_indices = np.sort(cell_indices)
        starts, counts = find_runs(cell_indices)
        cell_indices = cell_indices[starts]
        offsets = np.searchsorted(
            cell_indices,
            np.arange(row_count + 1, dtype=cell_indices.dtype) << feature_bits,
        )
        return cls(
            offsets,
            (cell_indices & ((1 << feature_bits) - 1)).astype(np.int32),
            counts.astype(np.float32),
        )

    @classmethod
    def stacked(cls, parts: Sequence["SparseRows"]) -> "SparseRows":
        sizes, columns, values = map(
            np.concatenate,
            zip(*((part.sizes, part.columns, part.values) for part in parts)),
        )
        return cls(lengths_to_offsets(sizes), columns, values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row. ``terms`` must have one entry per stored value."""
        sums = np.zeros(len(self))
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return sums

    def normalised(self, values: np.ndarray) -> "SparseRows":
        """Return ``values`` L2-normalised by row, with the same sparsity pattern. Zero rows stay zero."""
        norms = np.sqrt(self.sums(values * values)).astype(np.float32)
        return SparseRows(
            self.offsets,
            self.columns,
            values / np.repeat(np.where(norms, norms, 1), self.sizes),
        )

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bounds = self.offsets.tolist()
        return (
            (self.columns[start:stop], self.values[start:stop])
            for start, stop in zip(bounds, bounds[1:])
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        products = [
            values @ matrix.take(columns, axis=0) for columns, values in self.rows()
        ]
        return np.array(products).reshape(len(self), matrix.shape[1])


def token_ngrams(column: pa.Array, feature_bits: int) -> Iterator[SparseRows]:
    """Yield hashed counts of token unigrams, token bigrams and shape trigrams for each slice of ``column``.

    A token is a case-sensitive run of letters, digits or symbols. A symbol token is its own shape. A word's
    shape records only whether it starts or ends with an uppercase letter, repeats the previous word, or starts
    a trigram that occurs elsewhere in the text. This captures all-caps text and repetition across languages.
    """
    hasher = RollingHash()
    for rows in iter_slices(column):
        texts = Texts.of(column[rows])
        byte_classes = _BYTE_CLASSES.take(texts.data)
        boundaries = np.append(run_start_mask(byte_classes), True)
        boundaries[texts.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        is_token = byte_classes[boundaries[:-1]] != _SPACE
        starts = boundaries[:-1][is_token]
        stops = boundaries[1:][is_token]
        row_ids = texts.owners(starts).astype(np.uint64)
        tokens = hasher.load(texts.data).spans(starts, stops)

        is_upper = (texts.data >= ord("A")) & (texts.data <= ord("Z"))
        shape_flags = (
            byte_classes[starts]
            + 4 * is_upper[starts]
            + 8 * is_upper[stops - 1]
            + 16 * _flag_repeated_tokens(tokens, row_ids)
        )
        shape_flags *= run_start_mask(tokens) | run_start_mask(row_ids)
        shapes = np.where(
            byte_classes[starts] == _SYMBOL, tokens, shape_flags.astype(np.uint64)
        )
        cell_indices = []
        for ngram_hashes, ngram_starts in (
            _hash_ngrams(tokens, row_ids, 1),
            _hash_ngrams(tokens, row_ids, 2),
            _hash_ngrams(shapes, row_ids, 3),
        ):
            cell_indices.append(
                row_ids[ngram_starts] << feature_bits
                | ngram_hashes >> (64 - feature_bits)
            )
        yield SparseRows.counted(
            np.concatenate(cell_indices).astype(
                _cell_index_dtype(len(texts), feature_bits)
            ),
            len(texts),
            feature_bits,
        )


def letter_ngrams(column: pa.Array, feature_bits: int) -> Iterator[SparseRows]:
    """Yield hashed counts of byte bigrams and trigrams for each slice of ``column``.

    Non-letter ASCII bytes are treated as spaces, and each text is padded with a space at both ends.
    """
    for rows in iter_slices(column):
        texts = Texts.of(column[rows])
        padded = np.insert(
            _LETTERS_ONLY.take(texts.data), np.repeat(texts.offsets, 2), ord(" ")
        )
        bigrams = padded[1:-1] << 8 | padded[2:]
        row_prefixes = np.repeat(
            np.arange(len(texts), dtype=_cell_index_dtype(len(texts), feature_bits))
            << feature_bits,
            texts.lengths + 2,
        )
        non_blank = np.flatnonzero(bigrams != ord(" ") * 0x101)
        trigrams = padded[:-2] << 16 | bigrams
        cell_indices = [
            row_prefixes
            | ngrams * np.uint32(GOLDEN_RATIO_64 >> 32) >> (32 - feature_bits)
            for ngrams in (bigrams, trigrams)
        ]
        yield SparseRows.counted(
            np.concatenate([indices.take(non_blank) for indices in cell_indices]),
            len(texts),
            feature_bits,
        )


def map_slices(
    parts: Iterable[SparseRows], func: Callable[[SparseRows], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to each slice of a batch and concatenate the results."""
    return np.concatenate([func(part) for part in parts])


def _cell_index_dtype(row_count: int, feature_bits: int) -> type:
    return np.uint32 if row_count.bit_length() + feature_bits <= 32 else np.uint64


def _hash_ngrams(
    tokens: np.ndarray, row_ids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of each n-gram that does not cross a text boundary."""
    starts = np.flatnonzero(row_ids[: max(len(row_ids) - n + 1, 0)] == row_ids[n - 1 :])
    ngram_hashes = np.full(len(starts), n, np.uint64)
    for offset in range(n):
        ngram_hashes = mix_bits(
            ngram_hashes * np.uint64(GOLDEN_RATIO_64) + tokens[offset:].take(starts)
        )
    return ngram_hashes, starts


def _flag_repeated_tokens(tokens: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    trigram_hashes, starts = _hash_ngrams(tokens, row_ids, 3)
    _, inverse, counts = np.unique(
        trigram_hashes + row_ids[starts], return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(tokens), bool)
    is_repeated[starts] = counts[inverse] > 1
    return is_repeated
