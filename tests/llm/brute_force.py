"""Brute-force reference implementations of the corpus operators, for small inputs."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable

import xxhash


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def ngram_scores(
    corpus: list, texts: list, order: int, round_fn: Callable, discount: float = 0.75
) -> list[tuple]:
    """Return (token count, known token count, base score, score) per text, applying ``round_fn`` to stored weights."""

    def iter_token_contexts(text):
        tokens = [None, *utf8(text).lower().split(), None]
        for i in range(1, len(tokens)):
            yield tokens[i], [
                tuple(tokens[i - size : i]) for size in range(min(order, i + 1))
            ]

    counts_by_context = defaultdict(Counter)
    for text in corpus:
        for token, contexts in iter_token_contexts(text):
            for context in contexts:
                counts_by_context[context][token] += 1
    unigram_counts = counts_by_context[()]
    totals = {context: counts.total() for context, counts in counts_by_context.items()}

    def score_tokens(text):
        for token, contexts in iter_token_contexts(text):
            prob = unigram_prob = (unigram_counts[token] + 1) / (
                totals[()] + len(unigram_counts) + 1
            )
            for context in filter(counts_by_context.__contains__, contexts[1:]):
                next_counts = counts_by_context[context]
                discounted = (
                    round_fn((next_counts[token] - discount) / totals[context])
                    if token in next_counts
                    else 0
                )
                prob = (
                    discounted
                    + round_fn(discount * len(next_counts) / totals[context]) * prob
                )
            yield 1, unigram_counts[token] > 0, math.log10(unigram_prob), math.log10(
                prob
            )

    return [tuple(map(sum, zip(*score_tokens(text)))) for text in texts]


def remove_repeated_spans(texts: list, window: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes of each text."""
    encoded = [utf8(text) for text in texts]
    counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = utf8(text).lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        f"{xxhash.xxh64(b' '.join(words[i : i + shingle_size]), seed=42).intdigest():064b}"
        for i in starts
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hashes))) for column in zip(*hashes)
        ),
        2,
    )


def hamming_groups(fingerprints: list[int], max_distance: int) -> list[set[int]]:
    """Group distinct unsigned fingerprints into connected components by Hamming distance."""
    groups = []
    for value in set(fingerprints):
        adjacent = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return groups


def find_contamination(
    texts: list, benchmark_items: list[tuple], window: int = 10
) -> list[tuple[int, list, list]]:
    """Return the word count, matched word positions and matched benchmark item IDs of each text."""

    def tokenize(text):
        return tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[words[i : i + window]].add(item_id)
    ngram_sizes = {len(words) for words in item_ids_by_ngram}
    results = []
    for words in map(tokenize, texts):
        positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if words[i : i + size] in item_ids_by_ngram:
                    positions.update(range(i, i + size))
                    matched_ids |= item_ids_by_ngram[words[i : i + size]]
        results.append((len(words), sorted(positions), sorted(matched_ids - {None})))
    return results


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]
