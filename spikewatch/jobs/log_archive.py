"""Losslessly archive old log files from the input directory into a few large Parquet files.

Tasks stream each file line by line, so no file has to fit in memory. Lines are neither parsed nor decoded.
"""

import hashlib
import io
import sys
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spikewatch.operators.json_lines import FINISHED_SUFFIX
from spikewatch.scratch import checkpointed
from spikewatch.session import get_shuffle_partitions
from spikewatch.sources.batches import (
    stage_batch,
    read_batches,
    require_store_outside_source,
)
from spikewatch.sources.files import FileSystemClient
from spikewatch.sources.tables import create_empty_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A file name can be reused with different content, so the key includes the checksum.
_IDENTITY = ["file_name", "content_sha256"]
_FILES_SCHEMA = (
    "file_name string, content_sha256 string, line_count bigint, byte_count bigint"
)
_LINES_SCHEMA = (
    "file_name string, content_sha256 string, line_no bigint, content binary"
)
_BATCH_ROWS = 1000


def archive_logs(
    spark: SparkSession,
    folder: str,
    archive: str,
    cutoff: datetime,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Archive completed files that arrived before ``cutoff`` and return each ``file_name`` that is safe to delete.

    The staged batch is read back and verified against the source checksums before it is published. Files
    that are already archived are not added again. Nothing is deleted: the directory's owner is responsible
    for purging the returned files, and must choose a ``cutoff`` that every monitor output has processed past.

    Arrival time defaults to the file's modification time. If those timestamps were lost in a copy, pass
    ``arrivals`` (file_name, landed_at) with one row per file. Empty files are ignored.
    """
    require_store_outside_source(spark, archive, folder)
    source_files = _list_files(spark, folder)
    if arrivals is not None:
        source_files = arrivals.join(source_files, "file_name", "left_semi")
    eligible_files = source_files.where(
        col("file_name").endswith(FINISHED_SUFFIX) & (col("landed_at") < cutoff)
    )
    source_stats = checkpointed(_checksum_files(eligible_files, folder))
    new_files = checkpointed(
        source_stats.join(
            read_batches(spark, archive, "files", _FILES_SCHEMA), _IDENTITY, "left_anti"
        )
    )
    if not new_files.isEmpty():
        with stage_batch(spark, archive) as batch_dir:
            lines = _numbered_lines(new_files, folder).hint("rebalance", "file_name")
            lines.sortWithinPartitions("file_name", "line_no").write.parquet(
                f"{batch_dir}/lines", compression="zstd"
            )
            new_files.hint("rebalance").write.parquet(f"{batch_dir}/files")
            staged_stats = _checksum_archived_lines(
                spark.read.schema(_LINES_SCHEMA).parquet(f"{batch_dir}/lines")
            )
            if mismatch := new_files.subtract(staged_stats).first():
                raise RuntimeError(
                    f"The archive differs from {mismatch.file_name}, and is not published"
                )
    return source_stats.select("file_name")


def read_archived_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Read all archived lines.

    ``content`` includes line endings, so concatenating it in ``line_no`` order reconstructs a file.
    """
    return read_batches(spark, archive, "lines", _LINES_SCHEMA)


def build_file_inventory(spark: SparkSession, folder: str, archive: str) -> DataFrame:
    """Return each file's ``location``, with its size and SHA-256 computed from its contents.

    An archived file appears twice until the source file is purged.
    """
    source_stats = _checksum_files(_list_files(spark, folder), folder).withColumn(
        "location", lit("folder")
    )
    archive_stats = _checksum_archived_lines(
        read_archived_lines(spark, archive)
    ).withColumn("location", lit("archive"))
    return source_stats.union(archive_stats).select(
        "file_name", "location", "line_count", "byte_count", "content_sha256"
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    if not FileSystemClient(spark).exists(folder):
        return create_empty_df(spark, "file_name string, landed_at timestamp")
    file_name = substring_index("path", "/", -1).alias("file_name")
    return spark.read.load(folder, "binaryFile").select(
        file_name, col("modificationTime").alias("landed_at")
    )


def _checksum_files(files: DataFrame, folder: str) -> DataFrame:
    filesystem, base_path = FileSystemClient(files.sparkSession).for_tasks(folder)

    def compute_stats(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            _compute_file_stats(name, _read_lines(filesystem, f"{base_path}/{name}"))
            for (name,) in rows
        )

    return _map_rows(
        _repartition_files(files.select("file_name")), compute_stats, _FILES_SCHEMA
    )


def _checksum_archived_lines(lines: DataFrame) -> DataFrame:
    def compute_stats(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            _compute_file_stats(name, map(itemgetter(-1), group))
            for (name, _), group in groupby(rows, itemgetter(0, 1))
        )

    return _map_rows(
        lines.repartition(*_IDENTITY).sortWithinPartitions(*_IDENTITY, "line_no"),
        compute_stats,
        _FILES_SCHEMA,
    )


def _numbered_lines(files: DataFrame, folder: str) -> DataFrame:
    filesystem, base_path = FileSystemClient(files.sparkSession).for_tasks(folder)

    def split_into_lines(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, digest in rows:
            yield from (
                (name, digest, *line)
                for line in enumerate(_read_lines(filesystem, f"{base_path}/{name}"), 1)
            )

    return _map_rows(
        _repartition_files(files.select(*_IDENTITY)), split_into_lines, _LINES_SCHEMA
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition by file name with an explicit partition count.

    The rows are small regardless of file size, so Spark would otherwise assign them all to a few tasks.
    """
    return files.repartition(get_shuffle_partitions(files.sparkSession), "file_name")


def _read_lines(filesystem: fs.FileSystem, path: str) -> Iterator[bytes]:
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), 1 << 16
    ) as file:
        yield from file


def _compute_file_stats(name: str, lines: Iterable[bytes]) -> tuple[str, str, int, int]:
    digest = hashlib.sha256()
    line_count = 0
    byte_count = 0
    for line in lines:
        digest.update(line)
        line_count = line_count + 1
        byte_count = byte_count + len(line)
    return name, digest.hexdigest(), line_count, byte_count


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform``, using Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return df.mapInArrow(transform_batches, schema)
