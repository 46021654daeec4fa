"""Compact the small files that streaming writes to the event table into fewer, larger files."""

from collections.abc import Iterator
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    floor,
    lit,
    pmod,
    substring_index,
    unix_date,
)

from spikewatch.operators.joins import join_lookup
from spikewatch.schemas import EVENT_PARTITIONS, get_column_names
from spikewatch.scratch import checkpointed
from spikewatch.session import override_settings
from spikewatch.sources.event_table import (
    STORED_SCHEMA,
    WRITE_SETTINGS,
    list_files,
    relative_file_path,
    not_expired,
    read_raw_events,
)
from spikewatch.sources.file_swap import FileSwap
from spikewatch.sources.files import FileSystemClient
from spikewatch.sources.tables import require_non_file_sink_table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_event_table(
    spark: SparkSession,
    table: str,
    target_bytes: int = TARGET_FILE_BYTES,
    first_date: date | None = None,
    last_date: date | None = None,
) -> int:
    """Merge each partition's small files into files of about ``target_bytes``. Return the number of files replaced.

    Expired dates and files of at least half the target size are skipped. The monitor may keep running, but only one
    compaction may run on a table at a time. See :class:`FileSwap` for the state left by an interrupted run.
    """
    require_non_file_sink_table(spark, table)
    swap = FileSwap(FileSystemClient(spark), table)
    swap.settle()
    events_df = read_raw_events(spark, table, first_date, last_date).filter(
        not_expired(spark, table)
    )
    if events_df.isEmpty():
        return 0

    metadata_cols = [
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    ]
    small_file_rows_df = events_df.select("*", *metadata_cols).filter(
        col("file_size") < target_bytes // 2
    )
    plan_df = checkpointed(_plan_file_groups(small_file_rows_df, target_bytes))
    file_count = plan_df.count()
    if not file_count:
        return 0

    with override_settings(spark, WRITE_SETTINGS):
        _repartition_by_file_group(small_file_rows_df, plan_df).write.partitionBy(
            *EVENT_PARTITIONS
        ).parquet(swap.incoming)
    _validate_row_counts(plan_df, read_raw_events(spark, swap.incoming))

    def list_retained_files(directory: str) -> Iterator[str]:
        existing_files_df = list_files(spark, directory).select(
            relative_file_path("_metadata.file_path")
        )
        return _iter_decoded_names(
            existing_files_df.subtract(plan_df.select(relative_file_path("file_path")))
        )

    partitions_df = plan_df.select(
        substring_index(relative_file_path("file_path"), "/", len(EVENT_PARTITIONS))
    ).distinct()
    swap.commit(_iter_decoded_names(partitions_df), list_retained_files)
    return file_count


def _iter_decoded_names(names_df: DataFrame) -> Iterator[str]:
    return (unquote(name) for (name,) in names_df.toLocalIterator())


def _plan_file_groups(small_file_rows_df: DataFrame, target_bytes: int) -> DataFrame:
    """Return one row per file to compact, with its file group in ``bundle``.

    Files are grouped within each partition in order of modification time.
    """
    mtime_window = Window.partitionBy(*EVENT_PARTITIONS).orderBy(
        "file_modification_time", "file_path"
    )
    preceding_bytes = F.sum("file_size").over(mtime_window) - col("file_size")
    group_window = Window.partitionBy(*EVENT_PARTITIONS, "bundle")
    return (
        small_file_rows_df.groupBy(
            *EVENT_PARTITIONS, "file_path", "file_size", "file_modification_time"
        )
        .agg(count("*").alias("rows"))
        .withColumn("bundle", floor(preceding_bytes / target_bytes))
        .withColumns(
            {
                "bundled_files": count("*").over(group_window),
                "opens_bundle": col("file_path")
                == F.min("file_path").over(group_window),
            }
        )
        .filter(col("bundled_files") > 1)
    )


def _repartition_by_file_group(
    small_file_rows_df: DataFrame, plan_df: DataFrame
) -> DataFrame:
    """Repartition the planned files' rows by file group and sort by event time within each task.

    File groups in the same table partition get consecutive task ids, so each is written to its own file.
    """
    epoch_day = unix_date("date")
    group_count, planned_days = plan_df.agg(
        count_if("opens_bundle"), collect_set(epoch_day)
    ).first()
    task_id = pmod(F.hash(*EVENT_PARTITIONS) + col("bundle"), lit(group_count)).cast(
        "int"
    )
    pruned_df = small_file_rows_df.filter(
        epoch_day.isin(planned_days) | epoch_day.isNull()
    )
    return (
        join_lookup(
            pruned_df, plan_df.select("file_path", task_id.alias("task")), ["file_path"]
        )
        .repartitionById(group_count, "task")
        .select(*get_column_names(STORED_SCHEMA))
        .sortWithinPartitions("event_time")
    )


def _validate_row_counts(plan_df: DataFrame, compacted_df: DataFrame) -> None:
    """Raise if any partition's compacted files have a different row count from the files they replace."""
    deltas_df = plan_df.select(*EVENT_PARTITIONS, "rows").union(
        compacted_df.select(*EVENT_PARTITIONS, lit(-1))
    )
    mismatch = (
        deltas_df.groupBy(*EVENT_PARTITIONS)
        .agg(F.sum("rows").alias("missing"))
        .filter("missing != 0")
        .first()
    )
    if mismatch:
        raise RuntimeError(
            f"Compaction would change the table, which is left as it was: {mismatch}"
        )
