"""Helpers to read, append to and overwrite Parquet tables that may not exist yet."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from spikewatch.operators.joins import join_null_safe
from spikewatch.schemas import ALERT_SCHEMA
from spikewatch.sources.files import STAGING_DIR, FileSystemClient
from spikewatch.sources.intakes import CommitLog

Schema = StructType | str


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(
    spark: SparkSession, path: str, schema: Schema, part_of: str | None = None
) -> DataFrame:
    """Read a table's committed rows. A missing table is treated as empty; any other read error is raised.

    ``part_of`` is the table's root path when ``path`` holds only a subset of its files.
    """
    fs_client = FileSystemClient(spark)
    if not fs_client.exists(path):
        return create_empty_df(spark, schema)
    return CommitLog(fs_client, part_of or path).committed(
        lambda: spark.read.schema(schema).parquet(path)
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the alert table, which does not exist until the first alert is written."""
    return read_table(spark, path, ALERT_SCHEMA)


def is_file_sink_table(spark: SparkSession, path: str) -> bool:
    """Return whether Spark's streaming file sink writes the table. If so, only files in its metadata log are read."""
    return FileSystemClient(spark).exists(f"{path}/_spark_metadata")


def require_non_file_sink_table(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` for a file sink table, whose readers would not see external changes."""
    if is_file_sink_table(spark, path):
        raise ValueError(
            f"{path} belongs to a streaming file sink. Copy it to a plain Parquet table first."
        )


def append_rows(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Append to a table, creating it if needed.

    Concurrent Spark jobs writing to the same directory delete each other's temporary files, so if a stream
    also writes to the table, the rows go through a separate staging directory.
    """
    spark = df.sparkSession
    require_non_file_sink_table(spark, path)
    fs_client = FileSystemClient(spark)
    writer = df.write.mode("append").partitionBy(*partition_cols)
    if not CommitLog(fs_client, path).in_use():
        writer.parquet(path)
        return
    staging_path = f"{path}/{STAGING_DIR}/{uuid.uuid4().hex}"
    writer.parquet(staging_path)
    fs_client.move_data(staging_path, path)
    fs_client.discard(staging_path)


def append_missing(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append only the rows whose ``keys`` are not already in the table, so reruns are idempotent."""
    existing_keys_df = (
        read_table(df.sparkSession, path, df.schema).select(*keys).distinct()
    )
    append_rows(
        join_null_safe(df, existing_keys_df, keys, "left_anti").hint("rebalance"), path
    )


def overwrite_table(df: DataFrame, path: str) -> None:
    """Overwrite a result table of any size."""
    df.write.mode("overwrite").parquet(path)


def overwrite_as_single_file(
    df: DataFrame, path: str, sort_cols: Sequence[Column | str]
) -> None:
    """Overwrite a summary table as one sorted file. Only the final sort and write run in a single task."""
    overwrite_table(df.repartition(1).sortWithinPartitions(*sort_cols), path)


def replace_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_cols
    ).parquet(path)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: Schema,
    partition_col: str,
    values: Sequence,
    part_of: str | None = None,
) -> DataFrame:
    """Like :func:`read_table`, but list and read only the top-level partitions with these path-safe ``values``."""
    fs_client = FileSystemClient(spark)
    partition_paths = [
        folder
        for value in values
        if fs_client.exists(folder := f"{path}/{partition_col}={value}")
    ]
    if not partition_paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return CommitLog(fs_client, part_of or path).committed(
        lambda: reader.parquet(*partition_paths)
    )
