"""Retention: roll up the event table's expired partitions into a daily summary per service and host.

The summary tracks its source files, so each event is counted exactly once whether or not those files have
been purged. Late-arriving events for an expired date are added by the next run.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from spikewatch.functions.measures import (
    event_counts,
    latency_totals,
    mean_latency_from_totals,
    sums,
)
from spikewatch.scratch import checkpointed
from spikewatch.sources.batches import (
    stage_batch,
    read_batches,
    require_store_outside_source,
)
from spikewatch.sources.event_table import (
    STORED_SCHEMA,
    mark_expired,
    relative_file_path,
    read_raw_events,
)
from spikewatch.sources.file_swap import FileSwap
from spikewatch.sources.files import FileSystemClient
from spikewatch.sources.tables import create_empty_df, require_non_file_sink_table

_KEY = ["date", "service_name", "host"]
_COUNTS = ["events", "errors", "timed_events"]
_TOTALS_SCHEMA = "date date, service_name string, host string, events bigint, errors bigint, timed_events bigint, latency_sum double"
_FILES_SCHEMA = "file string"


def summarize_expired(
    spark: SparkSession, table: str, summary: str, first_kept: date
) -> DataFrame:
    """Aggregate events dated before ``first_kept`` into ``summary`` and return the ``uri`` of each deletable file.

    The summary's counts are reconciled with the table before it is published. Nothing is deleted: the table's
    owner is responsible for purging the returned files. Events without a timestamp never expire. Compaction
    must not run concurrently, and skips the expired dates afterwards.
    """
    require_non_file_sink_table(spark, table)
    require_store_outside_source(spark, summary, table)
    FileSwap(FileSystemClient(spark), table).settle()
    expired_events = _read_with_source_file(
        spark, table, first_kept - timedelta(days=1)
    )
    file_totals = checkpointed(_totals_per_file(expired_events))
    new_totals = _filter_unsummarized(file_totals, summary)
    if not new_totals.isEmpty():
        mark_expired(spark, table, first_kept)
        with stage_batch(spark, summary) as batch_dir:
            new_totals.groupBy(*_KEY).agg(*sums(*_COUNTS, "latency_sum")).write.parquet(
                f"{batch_dir}/totals"
            )
            new_totals.select("file").distinct().write.parquet(f"{batch_dir}/files")
            _validate_summary_counts(expired_events, batch_dir)
    return file_totals.select("uri").distinct()


def read_history(spark: SparkSession, table: str, summary: str) -> DataFrame:
    """Return counts and mean latency per date, service and host. ``expired`` flags rows that use summary data."""
    unsummarized = _filter_unsummarized(
        _totals_per_file(_read_with_source_file(spark, table)), summary
    ).drop("file", "uri")
    summarized = read_batches(spark, summary, "totals", _TOTALS_SCHEMA)
    return (
        unsummarized.withColumn("expired", lit(False))
        .unionByName(summarized.withColumn("expired", lit(True)))
        .groupBy(*_KEY)
        .agg(F.max("expired").alias("expired"), *sums(*_COUNTS, "latency_sum"))
        .select(
            *_KEY, "expired", *_COUNTS, mean_latency_from_totals().alias("avg_resp_ms")
        )
    )


def _read_with_source_file(
    spark: SparkSession, table: str, last_date: date | None = None
) -> DataFrame:
    """Read committed events with their source ``file`` and its ``uri``, even during an incomplete compaction."""
    paths = filter(None, [table, FileSwap(FileSystemClient(spark), table).displaced()])
    raw_dfs = (
        read_raw_events(spark, path, last_date=last_date, part_of=table)
        for path in paths
    )
    dfs_with_uri = (
        df.withColumn("uri", col("_metadata.file_path"))
        for df in raw_dfs
        if not df.isEmpty()
    )
    events = reduce(
        DataFrame.unionByName,
        dfs_with_uri,
        create_empty_df(spark, f"{STORED_SCHEMA}, uri string"),
    )
    original_service_name = coalesce("other_service_name", "service_name")
    return events.withColumns(
        {"service_name": original_service_name, "file": relative_file_path("uri")}
    )


def _totals_per_file(events: DataFrame) -> DataFrame:
    return events.groupBy("file", "uri", *_KEY).agg(*event_counts(), *latency_totals())


def _filter_unsummarized(totals: DataFrame, summary: str) -> DataFrame:
    return totals.join(
        read_batches(totals.sparkSession, summary, "files", _FILES_SCHEMA),
        "file",
        "left_anti",
    )


def _validate_summary_counts(events: DataFrame, batch_dir: str) -> None:
    """Raise if the staged event counts differ from those of the source files for any date and service."""
    spark = events.sparkSession
    partition_cols = ["date", "service_name"]
    source_files = spark.read.schema(_FILES_SCHEMA).parquet(f"{batch_dir}/files")
    source_counts = (
        events.groupBy("file", *partition_cols)
        .count()
        .join(source_files, "file")
        .select(*partition_cols, "count")
    )
    negated_counts = (
        spark.read.schema(_TOTALS_SCHEMA)
        .parquet(f"{batch_dir}/totals")
        .select(*partition_cols, -col("events"))
    )
    count_diffs = (
        source_counts.union(negated_counts)
        .groupBy(*partition_cols)
        .agg(F.sum("count").alias("missing"))
    )
    if mismatch := count_diffs.filter("missing != 0").first():
        raise RuntimeError(
            f"The summary does not match the events, and is not published: {mismatch}"
        )
