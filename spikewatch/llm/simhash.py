"""Near-duplicate detection with SimHash fingerprints and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, each with its own hash table. Two fingerprints within the maximum distance
are close in at least one segment, so probing a small Hamming ball around each segment finds every matching pair.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from spikewatch.llm.arrays import concat_ranges, lengths_to_offsets
from spikewatch.llm.components import connected_components, spanning_forest_edges
from spikewatch.llm.rows import content_hash, long_array, row_key, unique_column_name
from spikewatch.llm.staging import materialize
from spikewatch.operators.joins import join_null_safe

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENTS = 3
SEED = 42

TILE_FINGERPRINTS = 256
_PROBES_AT_ONCE = 2048


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words
    is treated as one shingle. Null texts and texts without words hash to zero.
    """

    @arrow_udf("long")
    def simhashes(column: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(value.as_py(), shingle_words) for value in column
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return simhashes(coalesce(text, lit("")).cast("binary"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` and ``representative`` for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest ``doc_id`` in the connected component, and is null only if all its IDs are null.
    ``representative`` is the ``row_key`` of that document. Other columns are dropped.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        documents.select("doc_id", row_key().alias("row_key"), fingerprint), "simhashes"
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-simhashes",
    )
    labels = connected_components(
        find_hamming_edges(fingerprints.select("fingerprint"), max_distance, segments)
    )
    labelled = fingerprints.join(
        labels.toDF("fingerprint", "label"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("label", coalesce("label", "fingerprint"))
    representatives = labelled.groupBy("label").agg(F.min("first").alias("first"))
    groups = join_null_safe(labelled.drop("first"), representatives, ["label"]).select(
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        col("first.row_key").alias("representative"),
    )
    return hashed_docs.join(groups, "fingerprint").select(
        *hashed_docs.columns, "component_id", "representative"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ``doc_id``, with all its columns."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance, segments)
    key_col, hash_col, rank_col = (
        unique_column_name(documents, name) for name in ("row_key", "content", "copy")
    )
    representative_keys = groups.filter(col("row_key") == col("representative")).select(
        col("row_key").alias(key_col)
    )
    return (
        documents.withColumns({key_col: row_key(), hash_col: content_hash(documents)})
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(hash_col))
        )
        .filter(col(rank_col) == 1)
        .join(representative_keys, key_col, "left_semi")
        .drop(key_col, hash_col, rank_col)
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS
) -> DataFrame:
    """Return edges (left, right) that put any two of the distinct ``fingerprints`` within ``max_distance`` in one component.

    The components do not depend on ``segments``. Cost is lowest near 64 / log2(fingerprint count), so use 2
    for billions of fingerprints. Skewed buckets are split into tiles that are compared in separate tasks, and
    each task returns a spanning forest of its verified pairs rather than all of them.
    """
    if max_distance < 0 or not 1 <= segments <= BITS:
        raise ValueError(
            "max_distance must not be negative, and segments must be from 1 to 64"
        )
    segment_masks, flip_masks = zip(*segment_probe_masks(max_distance, segments))
    bucket_keys = ["segment", "key"]
    entries = fingerprints.select(
        "fingerprint", posexplode(long_array(segment_masks)).alias("segment", "mask")
    )
    entries = entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
    tile_counts = entries.groupBy(*bucket_keys).agg(
        ceil(count("*") / TILE_FINGERPRINTS).alias("tiles")
    )
    hash_tables = materialize(
        join_null_safe(entries, tile_counts, bucket_keys)
        .groupBy(
            *bucket_keys,
            "tiles",
            pmod(xxhash64("fingerprint"), col("tiles")).alias("tile")
        )
        .agg(collect_list("fingerprint").alias("members")),
        "hamming-tables",
    )

    flips = explode(array(*map(long_array, flip_masks))[col("segment")])
    probe_key = col("key").bitwiseXOR(col("flip"))
    is_same_bucket = col("flip") == 0
    candidates = (
        hash_tables.withColumn("flip", flips)
        # Edges are undirected, so for each pair of buckets, or of tiles in a bucket, only the lower probes the higher.
        .filter(
            (probe_key > col("key"))
            | (is_same_bucket & (F.size("members") * col("tiles") > 1))
        )
        .withColumns(
            {
                "key": probe_key,
                "first_tile": when(is_same_bucket, col("tile")).otherwise(0),
            }
        )
        .select(*bucket_keys, "first_tile", col("members").alias("probes"))
        .join(
            hash_tables.filter(col("tile") == 0).select(*bucket_keys, "tiles"),
            bucket_keys,
        )
        .withColumn("tile", explode(sequence("first_tile", col("tiles") - 1)))
        .join(hash_tables, [*bucket_keys, "tile"])
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                spanning_forest_edges(pairs) for pairs in _within(batch, max_distance)
            ]
            yield pa.record_batch(
                list(spanning_forest_edges(np.hstack(forests))), ["left", "right"]
            )

    return candidates.select("probes", "members").mapInArrow(
        verify_candidates, "left long, right long"
    )


def segment_probe_masks(
    max_distance: int, segments: int
) -> list[tuple[int, list[int]]]:
    """Return each segment's bit mask and the XOR masks used to probe it, as signed 64-bit integers.

    The sum of (radius + 1) over all segments exceeds ``max_distance``, so a pair that falls outside
    every segment's Hamming ball cannot be a match.
    """
    probe_masks = []
    for segment_index in range(min(segments, max_distance + 1)):
        bits = [
            1 << bit
            for bit in range(
                BITS * segment_index // segments, BITS * (segment_index + 1) // segments
            )
        ]
        radius = (max_distance - segment_index) // segments
        flips = [
            sum(flipped_bits)
            for size in range(radius + 1)
            for flipped_bits in combinations(bits, size)
        ]
        probe_masks.append(
            (_to_signed(sum(bits)), [_to_signed(flip) for flip in flips])
        )
    return probe_masks


def _to_signed(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)


def _within(candidates: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield chunks of (probe, member) pairs whose full fingerprints are within ``max_distance``, as 2 x N arrays."""
    probes, members = (column.flatten().to_numpy() for column in candidates.columns)
    probe_counts, member_counts = (
        column.value_lengths().to_numpy() for column in candidates.columns
    )
    member_offsets = lengths_to_offsets(member_counts)[:-1].repeat(probe_counts)
    counts = member_counts.repeat(probe_counts)
    for start in range(0, len(probes), _PROBES_AT_ONCE):
        chunk = slice(start, start + _PROBES_AT_ONCE)
        left = probes[chunk].repeat(counts[chunk])
        right = members[
            member_offsets[chunk].repeat(counts[chunk]) + concat_ranges(counts[chunk])
        ]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield np.stack([left[is_match], right[is_match]])


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
