"""Exact substring deduplication: remove every byte of any long substring that occurs more than once in the corpus.

A global suffix array is not needed, as long as identical windows are colocated. Suffixes are therefore
partitioned by an anchor (minimizer): the minimum hash of any short span within their window. Consecutive
windows with the same anchor form a segment. Segments whose anchor occurs only once cannot match and are
skipped. The rest are deduplicated with their occurrence counts, partitioned by anchor, and searched by
merging Burrows-Wheeler transforms.

A skewed anchor, whose distinct text exceeds the block size, is recursively repartitioned by longer anchors.
At the deepest level anchors span the whole window, so task size stays bounded and no repeat is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    substring,
)

from spikewatch.llm import bwt
from spikewatch.llm.arrays import (
    RollingHash,
    Texts,
    run_start_mask,
    concat_ranges,
    find_runs,
    iter_slices,
)
from spikewatch.llm.rows import row_key, text_or_empty
from spikewatch.llm.staging import materialize, materialize_scoped
from spikewatch.operators.joins import join_null_safe

WINDOW_BYTES = 400
BLOCK_BYTES = 512 << 10

# Each level of recursion divides the number of candidate anchor spans per window by this factor.
_ANCHOR_CHOICES_DIVISOR = 17

_SEGMENT_LOCATIONS_SCHEMA = "owner binary, offset int, length int, anchor long, segment binary, copies long, recurs boolean"
_RUNS_SCHEMA = "owner binary, start int, end int"


def remove_repeats(
    documents: DataFrame, window: int = WINDOW_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` for each row.

    A byte of the UTF-8 text is removed if it lies in a ``window``-byte substring that also occurs elsewhere,
    including overlapping matches in the same document. All occurrences are removed, even in duplicate rows.
    ``spans`` lists the maximal removed ranges [start, end) in ascending order. ``kept`` holds the remaining
    bytes as binary, because a span may split a character. Texts shorter than the window are unchanged. Other
    columns are dropped. ``block_bytes`` limits how much a task merges at once and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    keyed_docs = documents.select(
        "doc_id", row_key().alias("owner"), text_or_empty().cast("binary").alias("text")
    )
    texts = keyed_docs.select("owner", "text", lit(1).cast("long").alias("copies"))
    repeated_ranges = _find_repeated_ranges(
        texts, window, window - window // 3, block_bytes
    )
    runs_by_doc = repeated_ranges.groupBy("owner").agg(
        sort_array(collect_set(struct("start", "end"))).alias("runs")
    )
    schema = f"doc_id {dict(keyed_docs.dtypes)['doc_id']}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"
    return (
        keyed_docs.join(runs_by_doc, "owner", "left")
        .select("doc_id", "text", "runs")
        .mapInArrow(_remove_spans_from_batches, schema)
    )


def _find_repeated_ranges(
    texts: DataFrame, window: int, anchor_choices: int, block_bytes: int
) -> DataFrame:
    """Return byte ranges (owner, start, end) covering exactly the repeated windows of ``texts`` (owner, text, copies)."""
    locations = _find_shared_segments(texts, window, anchor_choices)
    with materialize_scoped(
        _deduplicate_segments(texts, locations), "segments"
    ) as segments:
        anchor_sizes = (
            locations.dropDuplicates(["segment"])
            .groupBy("anchor")
            .agg(F.sum("length").alias("bytes"))
        )
        skewed_anchors = materialize(
            anchor_sizes.filter(
                (col("bytes") > block_bytes) & lit(anchor_choices > 1)
            ).select("anchor"),
            "crowded",
        )
        by_anchor = (
            segments.join(skewed_anchors, "anchor", "left_anti")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        runs = by_anchor.mapInArrow(
            lambda batches: _find_runs_in_blocks(batches, window, block_bytes),
            _RUNS_SCHEMA,
        )
        if not skewed_anchors.isEmpty():
            skewed_segments = segments.join(skewed_anchors, "anchor", "left_semi").drop(
                "anchor"
            )
            runs = runs.union(
                _find_repeated_ranges(
                    skewed_segments,
                    window,
                    -(-anchor_choices // _ANCHOR_CHOICES_DIVISOR),
                    block_bytes,
                )
            )
        located_runs = locations.join(runs.toDF("segment", "start", "end"), "segment")
        absolute_bounds = [
            (col("offset") + col(bound)).alias(bound) for bound in ("start", "end")
        ]
        return materialize(located_runs.select("owner", *absolute_bounds), "repeats")


def _find_shared_segments(
    texts: DataFrame, window: int, anchor_choices: int
) -> DataFrame:
    """Return the location and digest of each segment whose anchor occurs more than once."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for batch in batches:
            yield from (
                _build_segment_batch(batch[row_slice], hasher, window, anchor_choices)
                for row_slice in iter_slices(batch["text"])
            )

    with materialize_scoped(
        texts.mapInArrow(segment_batches, _SEGMENT_LOCATIONS_SCHEMA), "places"
    ) as locations:
        shared_anchors = locations.groupBy("anchor").agg(
            F.sum(col("copies") + col("recurs").cast("long")).alias("uses")
        )
        shared_anchors = shared_anchors.filter(col("uses") > 1).select("anchor")
        return materialize(
            join_null_safe(
                locations.drop("recurs"), shared_anchors, ["anchor"], "left_semi"
            ),
            "shared-places",
        )


def _build_segment_batch(
    batch: pa.RecordBatch, hasher: RollingHash, window: int, anchor_choices: int
) -> pa.RecordBatch:
    texts = Texts.of(batch["text"])
    span_hashes = hasher.load(texts.data).windows(window - anchor_choices + 1)
    min_hashes = _sliding_minimum(span_hashes, anchor_choices)
    is_start = run_start_mask(min_hashes)
    is_start[texts.offsets[texts.offsets < len(is_start)]] = True
    starts = np.flatnonzero(is_start)
    start_limits = texts.offsets[texts.owners(starts) + 1] - window + 1
    counts = np.minimum(np.append(starts[1:], len(is_start)), start_limits) - starts

    # Periodic text has long runs with one anchor. Capping segment length yields identical segments that deduplicate.
    chunk_counts = -(-np.maximum(counts, 0) // anchor_choices)
    chunk_offsets = concat_ranges(chunk_counts) * anchor_choices
    starts, counts = np.repeat(starts, chunk_counts) + chunk_offsets, np.minimum(
        np.repeat(counts, chunk_counts) - chunk_offsets, anchor_choices
    )
    row_indices = texts.owners(starts)
    anchors = min_hashes[starts]
    lengths = counts + window - 1

    candidate_hashes = np.sort(span_hashes[span_hashes <= anchors.max(initial=0)])
    data = texts.data.tobytes()
    digests = [
        xxhash.xxh3_128_digest(data[start : start + size])
        for start, size in zip(starts.tolist(), lengths.tolist())
    ]
    return pa.record_batch(
        {
            "owner": batch["owner"].take(row_indices),
            "offset": (starts - texts.offsets[row_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors.view(np.int64),
            "segment": pa.array(digests, pa.binary()),
            "copies": batch["copies"].take(row_indices),
            "recurs": np.searchsorted(candidate_hashes, anchors, "right")
            - np.searchsorted(candidate_hashes, anchors)
            > 1,
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _deduplicate_segments(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per distinct segment: its digest as ``owner``, its ``text``, total ``copies`` and ``anchor``."""
    first_location = F.min(struct("owner", "offset", "length", "anchor")).alias("first")
    distinct_segments = locations.groupBy("segment").agg(
        first_location, F.sum("copies").alias("copies")
    )
    segments_by_owner = distinct_segments.groupBy("first.owner").agg(
        collect_list(
            struct("segment", "first.offset", "first.length", "first.anchor", "copies")
        ).alias("wanted")
    )
    numbered_texts = texts.withColumn(
        "repeat", row_number().over(Window.partitionBy("owner").orderBy("owner"))
    )
    exploded = (
        numbered_texts.filter(col("repeat") == 1)
        .join(segments_by_owner, "owner")
        .select("text", inline("wanted"))
    )
    text = substring("text", col("offset") + 1, col("length"))
    return exploded.select(
        col("segment").alias("owner"), text.alias("text"), "copies", "anchor"
    )


def _find_runs_in_blocks(
    batches: Iterator[pa.RecordBatch], window: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_by_anchor(batches, block_bytes):
        anchors = block["anchor"].to_numpy()
        copies = block["copies"].to_numpy()
        row_indices, starts, ends = bwt.find_repeated_runs(
            Texts.of(block["text"]), anchors, copies, window
        )
        bounds = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
        yield pa.record_batch({"owner": block["owner"].take(row_indices), **bounds})


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor into blocks of about ``block_bytes``, keeping each anchor in one block."""
    pending = []
    for batch in batches:
        for row_slice in iter_slices(batch["text"], block_bytes):
            block = pa.concat_batches([*pending, batch[row_slice]])
            last_anchor_start = int(find_runs(block["anchor"].to_numpy())[0][-1])
            pending = [block[last_anchor_start:]]
            if last_anchor_start:
                yield block[:last_anchor_start]
    yield from pending


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for row_slice in iter_slices(batch["text"], BLOCK_BYTES):
            texts = batch["text"][row_slice].to_pylist()
            spans = [
                _merge_overlapping_runs(runs or [])
                for runs in batch["runs"][row_slice].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "spans": pa.array(spans, spans_type),
                    "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
                }
            )


def _merge_overlapping_runs(sorted_runs: list[dict]) -> list[dict]:
    spans = []
    for run in sorted_runs:
        if spans and run["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], run["end"])
        else:
            spans.append(run)
    return spans


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    boundaries = [
        0,
        *(span[bound] for span in spans for bound in ("start", "end")),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
