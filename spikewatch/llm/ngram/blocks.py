"""Blocks of tokenized documents, the unit of data exchange between the corpus and the model shards.

Shuffling one row per token would cost far more than shuffling the text itself. Instead, each block sends every
shard one row, a ``message``, with its distinct words or n-grams for that shard, and receives one row in response.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from spikewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    find_runs,
    mix_bits,
    iter_slices,
)
from spikewatch.llm.ngram.storage import pack_columns
from spikewatch.llm.ngram.trie import NO_WORD
from spikewatch.llm.rows import text_or_empty

MESSAGE_SCHEMA = "block long, shard int, message binary"

# Texts are lowercased first, so this token cannot collide with a real word.
_END_TOKEN = "END"


def tokenize_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize documents into one row per ``block``. The result must be materialized before use.

    ``doc_ids`` and ``sizes`` describe the block's documents. ``tokens`` are indices into the ``hashes`` dictionary,
    which holds the 64-bit hash of each distinct word, most frequent first. An end token is appended to every document.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target_bytes = (
                batch["text"].nbytes // -(-batch["text"].nbytes // block_bytes)
                + block_bytes // 32
            )
            yield from (
                _encode_block(batch[rows])
                for rows in iter_slices(batch["text"], target_bytes)
            )

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    schema = f"doc_ids array<{dict(texts.dtypes)['doc_id']}>, sizes array<long>, tokens binary, hashes binary"
    return texts.mapInArrow(tokenize, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(len(batch)):
            yield from batch.slice(row, 1).to_pylist()


def build_shard_messages(
    block: int, shards: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield a batch with one message per run of equal ``shards``, holding the matching slice of ``columns``."""
    starts, lengths = find_runs(shards)
    payloads = [
        pack_columns(*(column[start : start + length] for column in columns))
        for start, length in zip(starts, lengths)
    ]
    yield build_message_batch(
        [block] * len(payloads), shards[starts].tolist(), payloads
    )


def build_message_batch(
    blocks: Sequence[int], shards: Sequence[int], payloads: Sequence[bytes]
) -> pa.RecordBatch:
    columns = [
        pa.array(blocks, pa.int64()),
        pa.array(shards, pa.int32()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["block", "shard", "message"])


def windows(
    token_ids: np.ndarray, doc_lengths: Sequence[int], order: int
) -> list[np.ndarray]:
    """Return, as columns, a sliding window of ``order`` words for each token, starting at the previous token.

    A document's end token also serves as the next one's start token. Positions past the end are padded with ``NO_WORD``.
    """
    is_doc_end = np.zeros(len(token_ids), bool)
    is_doc_end[np.cumsum(doc_lengths) - 1] = True
    columns = [np.roll(token_ids, 1), token_ids]
    past_end = np.zeros(len(token_ids), bool)
    for offset in range(1, order - 1):
        past_end |= np.roll(is_doc_end, 1 - offset)
        columns.append(np.where(past_end, NO_WORD, np.roll(token_ids, -offset)))
    return columns


def partition_ngrams(
    ngrams: Sequence[np.ndarray], shard_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort n-grams by shard, then by words. Return the sort indices, run start mask and each distinct n-gram's shard.

    The shard key is the first two words, which avoids skew by spreading even the most frequent word across all shards.
    """
    sort_indices, is_run_start = argsort_rows(ngrams)
    shard_keys = ngrams[0].astype(np.uint64) * np.uint64(GOLDEN_RATIO_64) + ngrams[1]
    shards = (mix_bits(shard_keys) >> np.uint64(32)) * np.uint64(
        shard_count
    ) >> np.uint64(32)
    shards = shards.astype(np.min_scalar_type(shard_count))[sort_indices]
    by_shard = np.argsort(shards, kind="stable")
    is_run_start = is_run_start[by_shard]
    return sort_indices[by_shard], is_run_start, shards[by_shard][is_run_start]


def argsort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows of unsigned integers, and a mask of where each run of equal rows starts."""
    keys = columns[0].astype(np.uint64)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 64:
            keys = inverse_indices(*argsort_rows([keys])).astype(np.uint64)
        keys *= np.uint64(radix)
        keys += column
    sort_indices = np.argsort(keys)
    return sort_indices, run_start_mask(keys.take(sort_indices))


def inverse_indices(sort_indices: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Map each original row to its index among the sorted distinct rows."""
    inverse = np.empty_like(sort_indices)
    inverse[sort_indices] = np.cumsum(is_run_start) - 1
    return inverse


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    terminated_texts = pc.binary_join_element_wise(
        pc.ascii_lower(batch["text"].cast(pa.string())), _END_TOKEN, " "
    )
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated_texts))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    frequency_order = np.argsort(
        -np.bincount(encoded.indices.to_numpy()), kind="stable"
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        "<u8",
    )
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "sizes": pa.ListArray.from_arrays(
                [0, len(batch)], words.value_lengths().cast(pa.int64())
            ),
            "tokens": [
                pack_columns(
                    np.argsort(frequency_order).astype(np.uint32)[
                        encoded.indices.to_numpy()
                    ]
                )
            ],
            "hashes": [hashes[frequency_order].tobytes()],
        }
    )
