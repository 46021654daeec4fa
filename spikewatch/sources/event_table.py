"""The event table: plain Parquet, partitioned by ``date`` and ``service_name``.

The table has no file manifest, so the monitor, merges and compaction can all write to it, and any
engine can read it. Streamed files become visible once their micro-batch commits; see :mod:`.intakes`.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, substring_index, when

from spikewatch.operators.enrich import with_derived_columns
from spikewatch.schemas import (
    BINARY_FILE_SCHEMA,
    EVENT_COLUMNS,
    EVENT_PARTITIONS,
    EVENT_SCHEMA,
)
from spikewatch.session import override_settings
from spikewatch.sources.file_swap import FileSwap
from spikewatch.sources.files import FileSystemClient
from spikewatch.sources.intakes import CommitLog
from spikewatch.sources.tables import (
    append_rows,
    is_file_sink_table,
    read_partitions,
    read_table,
)

# A service name that is not a valid partition value would fail every write or be read back as null. Its
# events go to this partition, with the original name in a column that is null for all other services.
OTHER_SERVICES = "__OTHER__"
STORED_SCHEMA = f"{EVENT_SCHEMA}, other_service_name string"

# Escaping can triple a value's length, and file systems limit names to 255 bytes.
_MAX_PARTITION_VALUE_LENGTH = 80
_DATE_PARTITION_PREFIX = "date="
_EXPIRY_MARKER = "_expired_before"

WRITE_SETTINGS = {
    # Unlike the legacy INT96 encoding, this one has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid the sort in tasks that write only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Timestamps are nearly unique, so dictionary encoding is wasted work.
    "parquet.enable.dictionary#timestamp": "false",
    "parquet.enable.dictionary#event_time": "false",
}


def read_events(
    spark: SparkSession,
    path: str,
    services: Sequence[str] | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Read events, pruning partitions to the given services and UTC date range.

    ``path`` may also be an unpartitioned export without ``date`` and ``is_error``; the same filters
    then skip row groups. Return an empty DataFrame if the path does not exist.
    """
    fs_client = FileSystemClient(spark)
    if _is_partitioned(fs_client, path):
        raw_df = read_raw_events(spark, path, first_date, last_date)
        if displaced_path := FileSwap(fs_client, path).displaced():
            raw_df = raw_df.unionByName(
                read_raw_events(
                    spark, displaced_path, first_date, last_date, part_of=path
                )
            )
        events = _restore_service_names(raw_df)
    else:
        events = _read_export(spark, path, first_date, last_date)
    if services is not None:
        events = events.filter(col("service_name").isin(*services))
    return events.select(*EVENT_COLUMNS)


def read_service_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the table's service names, including duplicates. Only files in ``__OTHER__`` partitions are opened."""
    fs_client = FileSystemClient(spark)
    if (
        not fs_client.exists(path)
        or not _is_partitioned(fs_client, path)
        or FileSwap(fs_client, path).displaced()
    ):
        return read_events(spark, path).select("service_name").dropna()
    service = col("service_name")
    files_df = (
        CommitLog(fs_client, path)
        .committed(lambda: list_files(spark, path))
        .filter(service != OTHER_SERVICES)
    )
    other_services_df = read_raw_events(spark, path).filter(service == OTHER_SERVICES)
    return files_df.select(service).union(
        other_services_df.select("other_service_name")
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per data file, with its partition values and Spark's ``_metadata``, without opening any."""
    return spark.read.load(
        path, "binaryFile", f"{BINARY_FILE_SCHEMA}, date date, service_name string"
    )


def relative_file_path(uri_col: str) -> Column:
    """Extract the partition directories and file name from a URI. These stay the same if the table moves."""
    return substring_index(uri_col, "/", -len(EVENT_PARTITIONS) - 1)


def mark_expired(spark: SparkSession, path: str, cutoff: date) -> None:
    """Mark dates before ``cutoff`` as expired. A summary tracks their files by name, so they must not be rewritten."""
    FileSystemClient(spark).touch(f"{path}/{_EXPIRY_MARKER}/{cutoff}")


def not_expired(spark: SparkSession, path: str) -> Column:
    """Return a predicate that excludes the dates marked by :func:`mark_expired`."""
    cutoff = max(
        FileSystemClient(spark).names(f"{path}/{_EXPIRY_MARKER}"), default=None
    )
    return (
        col("date").isNull() | (col("date") >= date.fromisoformat(cutoff))
        if cutoff
        else lit(True)
    )


def read_raw_events(
    spark: SparkSession,
    path: str,
    first_date: date | None = None,
    last_date: date | None = None,
    part_of: str | None = None,
) -> DataFrame:
    """Read committed rows in the storage schema, without listing files outside the date range."""
    if not (first_date or last_date):
        return read_table(spark, path, STORED_SCHEMA, part_of)
    min_date = first_date or date.min
    max_date = last_date or date.max
    if is_file_sink_table(spark, path):
        return read_table(spark, path, STORED_SCHEMA).filter(
            col("date").between(min_date, max_date)
        )
    partition_dates = (
        name.removeprefix(_DATE_PARTITION_PREFIX)
        for name in FileSystemClient(spark).names(path)
    )
    selected_dates = [
        day for day in partition_dates if f"{min_date}" <= day <= f"{max_date}"
    ]
    return read_partitions(spark, path, STORED_SCHEMA, "date", selected_dates, part_of)


def _is_partitioned(fs_client: FileSystemClient, path: str) -> bool:
    return next(fs_client.names(path), _DATE_PARTITION_PREFIX).startswith(
        _DATE_PARTITION_PREFIX
    )


def _read_export(
    spark: SparkSession, path: str, first_date: date | None, last_date: date | None
) -> DataFrame:
    """Read an unpartitioned export, filtering on ``event_time`` because a derived date prevents pushdown."""
    export_df = read_table(spark, path, EVENT_SCHEMA)
    if first_date:
        export_df = export_df.filter(
            col("event_time") >= datetime.combine(first_date, time.min, timezone.utc)
        )
    if last_date:
        export_df = export_df.filter(
            col("event_time") <= datetime.combine(last_date, time.max, timezone.utc)
        )
    return with_derived_columns(export_df)


def _restore_service_names(df: DataFrame) -> DataFrame:
    """Restore the original service names of ``__OTHER__`` rows. Filters on the name still prune partitions."""
    is_other = col("service_name").eqNullSafe(OTHER_SERVICES)
    return df.filter(~is_other).union(
        df.filter(is_other).withColumn("service_name", col("other_service_name"))
    )


def _is_unsafe_partition_value(name: Column) -> Column:
    """Flag unsafe partition values. The trailing underscore check covers names reserved by Spark, Hadoop and us."""
    return (
        ~octet_length(name).between(1, _MAX_PARTITION_VALUE_LENGTH)
        | name.contains("\0")
        | name.endswith("_")
    )


def repartition_for_write(events: DataFrame) -> DataFrame:
    """Convert to the storage schema and repartition, so small services get one file and large ones many tasks."""
    name = col("service_name")
    unsafe = _is_unsafe_partition_value(name)
    cols = {
        "service_name": when(unsafe, OTHER_SERVICES).otherwise(name),
        "other_service_name": when(unsafe, name),
    }
    output_df = events.select(*EVENT_COLUMNS).withColumns(cols)
    if events.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return output_df.hint("rebalance", *EVENT_PARTITIONS)
    # Spark ignores the rebalance hint when adaptive query execution is disabled.
    return output_df.repartitionByRange(*EVENT_PARTITIONS, "event_time")


def append_events(events: DataFrame, path: str) -> None:
    """Append enriched events to the table, creating it if needed. Existing files are not modified."""
    with override_settings(events.sparkSession, WRITE_SETTINGS):
        append_rows(repartition_for_write(events), path, *EVENT_PARTITIONS)
