"""Pack tokenized documents into training sequences with little padding and no unnecessary splits."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from spikewatch.llm.arrays import concat_ranges, lengths_to_offsets, iter_slices
from spikewatch.llm.pack_plan import PackingPattern, plan_patterns
from spikewatch.llm.rows import (
    content_hash,
    with_row_numbers,
    text_or_empty,
    unique_column_name,
)
from spikewatch.llm.staging import materialize
from spikewatch.llm.tokenization import Encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODE_BYTES = 4 << 20


def tokenize_into_pieces(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each row into pieces with columns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``eos_token_id`` is appended to every document, so null or empty text yields one token. Only documents
    longer than ``capacity`` are split: the first piece holds the remainder and the rest are full. ``ids``
    holds little-endian unsigned 32-bit integers. Other columns are dropped.

    ``tokenizer_file`` is read on the driver only. It defaults to the byte-level BPE in ``$TOKENIZER_DIR``.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            for rows in iter_slices(batch["text"], _ENCODE_BYTES):
                ids, offsets = encoder.encode(batch["text"][rows])
                ids_with_eos = np.insert(
                    ids.astype(_TOKEN_ID_DTYPE), offsets[1:], eos_token_id
                )
                yield _build_piece_batch(
                    batch["doc_id"][rows], ids_with_eos, np.diff(offsets) + 1, capacity
                )

    texts = documents.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    id_type = dict(texts.dtypes)["doc_id"]
    return texts.mapInArrow(
        tokenize, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length). Both start at 0 with no gaps.

    The plan covers the whole corpus, but only the length histogram is collected. Pieces of equal length
    are assigned to slots in id order, so the result does not depend on input partitioning or row order.
    Only their keys are ranked, so token ids are shuffled just once.
    """
    join_key = unique_column_name(pieces, "key")
    keyed_pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            join_key, monotonically_increasing_id()
        ),
        "pieces",
    )
    patterns = plan_patterns(
        dict(keyed_pieces.groupBy("length").count().collect()), capacity
    )
    sort_keys = keyed_pieces.select(
        "length",
        "doc_id",
        "piece",
        content_hash(keyed_pieces.drop(join_key)).alias("content"),
        join_key,
    )
    ranked, _ = with_row_numbers(
        sort_keys, [col(name) for name in sort_keys.columns], "number"
    )
    placements = ranked.select(
        join_key, _piece_placement(col("number"), patterns).alias("place")
    ).select(join_key, "place.*")
    # Force a sort-merge join: placements grow with the corpus, but compress so well that Spark would broadcast them.
    return keyed_pieces.join(placements.hint("merge"), join_key).drop(join_key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, "parts.doc_id", "parts.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(piece_indices), buffers
            ).cast(pa.binary()),
        }
    )


def _piece_placement(row_number: Column, patterns: list[PackingPattern]) -> Column:
    """Map a piece's row number, ordered by length, to its ``sequence_id`` and ``offset``.

    Each slot in a pattern covers a range of consecutive row numbers, one per sequence using that pattern.
    """
    slots = [
        (length, repeats, first_sequence_id, offset)
        for (lengths, repeats), first_sequence_id in zip(
            patterns, lengths_to_offsets([pattern.repeats for pattern in patterns])
        )
        for length, offset in zip(lengths, lengths_to_offsets(lengths))
    ]
    _, repeats, first_sequence_ids, offsets = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    first_row_numbers = lengths_to_offsets(repeats)

    @arrow_udf("struct<sequence_id:long,offset:long>")
    def compute_placements(row_numbers: pa.Array) -> pa.Array:
        slot_indices = (
            np.searchsorted(first_row_numbers, row_numbers.to_numpy(), "right") - 1
        )
        sequence_ids = (
            first_sequence_ids[slot_indices]
            + row_numbers.to_numpy()
            - first_row_numbers[slot_indices]
        )
        return pa.StructArray.from_arrays(
            [pa.array(sequence_ids), pa.array(offsets[slot_indices])],
            ["sequence_id", "offset"],
        )

    return compute_placements(row_number)
