"""One shard of the n-gram trie: Elias-Fano levels with quantised, absolutely discounted probabilities."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from spikewatch.llm.arrays import run_start_mask, lengths_to_offsets
from spikewatch.llm.ngram.elias_fano import EliasFano

# Sentinel for unknown words and for padding past the end of a document. Real word ids start at 1.
NO_WORD = 0

# Codes 1 to 255 map to values from 1 down to 10 ** -_DECADES, with the finest resolution near 1.
_DECADES = 14
_CODE_VALUES = 10 ** (-_DECADES * (np.arange(255) / 254) ** 2)

# Code 0 marks a missing n-gram: its discounted probability is 0 and its backoff weight is 1.
PROBABILITIES = np.append(0.0, _CODE_VALUES)
BACKOFFS = np.append(1.0, _CODE_VALUES)


class Level(NamedTuple):
    """A trie level holding the sorted n-grams of one length.

    The children of node ``i`` in the parent level span ``pointers[i]`` up to ``pointers[i + 1]``.
    ``words`` starts with 0, followed by each child's last word id plus the value just before its sibling
    range, which makes the whole level monotonic. ``probabilities`` and ``backoffs`` hold one code per node,
    except that the first level needs neither and the last needs no backoffs.
    """

    pointers: EliasFano
    words: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1 if there is none."""
        is_run_start = run_start_mask(parents) | run_start_mask(words)
        parents = parents[is_run_start]
        words = words[is_run_start]
        index, is_match = self.words.successor(
            self.words.at(self.pointers.at(parents)) + words
        )
        hits = np.flatnonzero(is_match & (words != NO_WORD))
        hits = hits[index[hits] <= self.pointers.at(parents[hits] + 1)]
        nodes = np.full(len(words), -1)
        nodes[hits] = index[hits] - 1
        return nodes[np.cumsum(is_run_start) - 1]


def quantise(values: np.ndarray) -> np.ndarray:
    """Map each value in (0, 1] to the nearest 8-bit code."""
    return (
        1 + np.rint(254 * np.sqrt(np.clip(-np.log10(values) / _DECADES, 0, 1)))
    ).astype(np.uint8)


def build_trie(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    discount: float,
) -> list[Level]:
    """Build trie levels from distinct, sorted ``ngrams`` (one column per word position) and their ``counts``.

    A shard holds every n-gram for its two-word prefixes, but not every n-gram for their first words.
    ``first_word_counts`` therefore supplies the corpus-wide count of each n-gram's first word.
    """
    levels, empty_codes = [], np.zeros(0, np.uint8)
    rows = np.arange(len(counts))
    parents = np.zeros(len(counts), np.int64)
    context_counts = np.ones(1)
    for column in ngrams:
        has_word = column[rows] != NO_WORD
        rows, parents = rows[has_word], parents[has_word]
        is_run_start = run_start_mask(parents) | run_start_mask(column[rows])
        nodes = np.cumsum(is_run_start) - 1
        node_parents = parents[is_run_start]
        fan_out = np.bincount(node_parents, minlength=len(context_counts))
        level = Level(
            *_encode_level(fan_out, column[rows[is_run_start]]),
            empty_codes,
            empty_codes,
        )
        if levels:
            node_counts = np.bincount(nodes, counts[rows])
            level = level._replace(
                probabilities=quantise(
                    (node_counts - discount) / context_counts[node_parents]
                )
            )
        else:
            node_counts = first_word_counts[rows[is_run_start]]
        if len(levels) > 1:
            levels[-1] = levels[-1]._replace(
                backoffs=quantise(
                    np.where(fan_out, discount * fan_out / context_counts, 1)
                )
            )
        levels.append(level)
        parents, context_counts = nodes, node_counts
    return levels


def look_up(
    levels: Sequence[Level], ngrams: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Traverse the trie, yielding probability codes and then backoff codes for each prefix length from 2 up."""
    rows = np.arange(len(ngrams[0]))
    nodes = np.zeros(len(ngrams[0]), np.int64)
    for depth, (level, column) in enumerate(zip(levels, ngrams)):
        nodes = level.children(nodes, column[rows].astype(np.int64))
        rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
        for level_codes in (level.probabilities, level.backoffs) if depth else ():
            codes = np.zeros(len(column), np.uint8)
            if len(level_codes):
                codes[rows] = level_codes[nodes]
            yield codes


def to_arrays(levels: Sequence[Level]) -> dict[str, np.ndarray]:
    arrays = {}
    for depth, level in enumerate(levels):
        arrays |= {
            f"{depth}.probabilities": level.probabilities,
            f"{depth}.backoffs": level.backoffs,
        }
        for name, sequence in (("pointers", level.pointers), ("words", level.words)):
            arrays |= {
                f"{depth}.{name}.{field}": values
                for field, values in sequence._asdict().items()
            }
    return arrays


def from_arrays(arrays: Mapping[str, np.ndarray], order: int) -> list[Level]:
    def load_sequence(name: str) -> EliasFano:
        return EliasFano(*(arrays[f"{name}.{field}"] for field in EliasFano._fields))

    def load_level(depth: int) -> Level:
        codes = arrays[f"{depth}.probabilities"], arrays[f"{depth}.backoffs"]
        return Level(
            load_sequence(f"{depth}.pointers"), load_sequence(f"{depth}.words"), *codes
        )

    return [load_level(depth) for depth in range(order)]


def _encode_level(
    fan_out: np.ndarray, words: np.ndarray
) -> tuple[EliasFano, EliasFano]:
    pointers = lengths_to_offsets(fan_out)
    sizes = fan_out[fan_out > 0]
    bases = lengths_to_offsets(words[np.cumsum(sizes) - 1])[:-1]
    return EliasFano.encode(pointers), EliasFano.encode(
        np.append(0, np.repeat(bases, sizes) + words.astype(np.int64))
    )
