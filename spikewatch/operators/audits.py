"""Data quality audits of producer output: log files, duplicate events and required fields."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from spikewatch.functions.measures import LOG_LEVELS, finite_latency, sums
from spikewatch.functions.time import MINUTE, floor_time
from spikewatch.operators.enrich import enrich
from spikewatch.operators.joins import join_null_safe
from spikewatch.operators.json_lines import FINISHED_SUFFIX, STAGING_SUFFIX
from spikewatch.operators.ordering import (
    with_preceding_max,
    with_row_number,
    with_preceding_sum,
)
from spikewatch.operators.tally import count_by
from spikewatch.schemas import EVENT_KEY, EVENT_PARTITIONS
from spikewatch.scratch import checkpointed


def audit_required_fields(records: DataFrame) -> DataFrame:
    """Count missing or invalid values for each required field, and fully valid records, per service."""

    def null_to_empty(name: str) -> Column:
        return coalesce(name, lit(""))

    violations = {
        "bad_timestamp": col("event_time").isNull(),
        "bad_level": ~null_to_empty("log_level").isin(*LOG_LEVELS),
        "bad_latency": finite_latency().isNull(),
        "bad_status": col("status_code").isNull(),
        "bad_host": null_to_empty("host") == "",
    }
    is_valid = ~reduce(or_, violations.values()) & (null_to_empty("service_name") != "")
    return (
        enrich(records)
        .groupBy("service_name")
        .agg(
            count("*").alias("records"),
            *[
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
            count_if(is_valid).alias("clean_records"),
        )
    )


def audit_duplicates(events: DataFrame) -> DataFrame:
    """Count duplicate events and errors, and the maximum copies of any one event, per date and service."""
    # Shuffle only a 128-bit digest of each event, so shuffle size is independent of message length.
    digest = [
        xxhash64(lit(seed), *_null_safe_hash_inputs(EVENT_KEY)) for seed in (1, 2)
    ]
    copies = col("copies")
    is_error = col("is_error")
    return (
        count_by(events, *EVENT_PARTITIONS, is_error, *digest)
        .groupBy(*EVENT_PARTITIONS)
        .agg(
            F.sum(copies).alias("events"),
            F.sum(copies - 1).alias("repeated_events"),
            F.sum(copies * is_error).alias("errors"),
            F.sum((copies - 1) * is_error).alias("repeated_errors"),
            F.max(copies).alias("most_copies"),
        )
    )


def _null_safe_hash_inputs(names: Sequence[str]) -> list[Column]:
    """Pair each column with a null flag. Spark's hashes skip nulls, so ``(null, "x")`` and ``("x", null)`` would collide."""
    return [column for name in names for column in (isnull(name), col(name))]


def compute_ingestion_backlog(lines: DataFrame, files_per_minute: int) -> DataFrame:
    """Return finished-file arrivals and the end-of-minute backlog (``waiting_files``) for each minute with new or queued files.

    The stream ingests at most ``files_per_minute``. The backlog is the maximum excess of arrivals over
    ingestion capacity across all intervals ending at the current minute.
    """
    arrivals = (
        lines.filter(col("file_name").endswith(FINISHED_SUFFIX))
        .groupBy("file_name")
        .agg(
            floor_time(F.min("landed_at"), MINUTE).alias("minute_start"),
            count("*").alias("lines"),
            F.sum(octet_length("line") + 1).alias("bytes"),
        )
        .groupBy("minute_start")
        .agg(count("*").alias("files"), *sums("lines", "bytes"))
    )
    cumulative_capacity = (unix_seconds("minute_start") / MINUTE).cast(
        "long"
    ) * files_per_minute
    spare_capacity = cumulative_capacity - col("landed_before")
    cumulative_arrivals = with_preceding_sum(
        arrivals, ["minute_start"], col("files"), "landed_before"
    )
    starting_backlog = greatest("most_slack", spare_capacity) - spare_capacity
    ending_backlog = greatest(
        starting_backlog + col("files") - files_per_minute, lit(0)
    )
    backlog_df = with_preceding_max(
        cumulative_arrivals, ["minute_start"], spare_capacity, "most_slack"
    ).withColumn("waiting", ending_backlog)

    epoch_seconds = unix_seconds("minute_start")
    minute_offset = col("idle")
    backlog_df = with_preceding_max(
        backlog_df, [desc("minute_start")], -epoch_seconds, "negated_next"
    )
    gap_minutes = ((-col("negated_next") - epoch_seconds) / MINUTE).cast("long") - 1
    drain_minutes = least(ceil(col("waiting") / files_per_minute), gap_minutes)
    return backlog_df.withColumn(
        "idle", explode(sequence(lit(0), drain_minutes))
    ).select(
        timestamp_seconds(epoch_seconds + minute_offset * MINUTE).alias("minute_start"),
        *[
            when(minute_offset == 0, col(name)).otherwise(0).alias(name)
            for name in ("files", "lines", "bytes")
        ],
        greatest(col("waiting") - minute_offset * files_per_minute, lit(0)).alias(
            "waiting_files"
        ),
    )


def audit_log_files(lines: DataFrame) -> DataFrame:
    """Assign each log file a ``status``, with ``copy_of`` naming the file that makes it redundant, if any.

    A finished file is ``ok``, or ``resent`` if a finished file whose name sorts earlier has the same lines.
    A staging file is ``staged`` if the corresponding finished file exists. Any other file is an ``orphan``:
    its lines were never ingested.
    """
    files = _summarize_file_contents(lines)
    file_name = col("file_name")
    is_finished = file_name.endswith(FINISHED_SUFFIX)
    finished_files = files.filter(is_finished)

    originals = finished_files.groupBy("digest").agg(F.min(file_name).alias("original"))
    is_resent = file_name != col("original")
    finished_status = join_null_safe(finished_files, originals, ["digest"]).select(
        file_name,
        "line_count",
        when(is_resent, "resent").otherwise("ok").alias("status"),
        when(is_resent, col("original")).alias("copy_of"),
    )

    staging_name = regexp_replace(
        file_name, rf"{re.escape(FINISHED_SUFFIX)}\z", STAGING_SUFFIX
    )
    staging_to_finished = finished_files.select(
        staging_name.alias("file_name"), file_name.alias("copy_of")
    )
    status = when(col("copy_of").isNull(), "orphan").otherwise("staged")
    other_status = (
        files.filter(~is_finished)
        .join(staging_to_finished, "file_name", "left")
        .withColumn("status", status)
    )
    return finished_status.unionByName(other_status.drop("digest"))


def _summarize_file_contents(lines: DataFrame) -> DataFrame:
    """Return ``line_count`` and a content ``digest`` per file. Only the relative order of line numbers matters."""
    files = checkpointed(_compute_file_digests(lines))
    columns = ["file_name", "line_count", "digest"]
    files_with_gaps = files.filter(~col("consecutive"))
    if files_with_gaps.isEmpty():
        return files.select(*columns)
    ranked = with_row_number(
        lines.join(files_with_gaps, "file_name", "left_semi"),
        ["line_no"],
        per=["file_name"],
    )
    renumbered = ranked.withColumn("line_no", col("position"))
    return (
        files.filter("consecutive")
        .unionByName(_compute_file_digests(renumbered))
        .select(*columns)
    )


def _compute_file_digests(lines: DataFrame) -> DataFrame:
    """Compute a 128-bit digest of each file's numbered lines.

    The XOR aggregation is order-independent, so a large file is hashed in parallel by the tasks that read it.
    """
    digest_parts = [bit_xor(xxhash64(lit(seed), "line_no", "line")) for seed in (1, 2)]
    return lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        array(*digest_parts).alias("digest"),
        ((F.min("line_no") == 1) & (F.max("line_no") == count("*"))).alias(
            "consecutive"
        ),
    )
