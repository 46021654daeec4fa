"""An append-only store of batches, each a set of Parquet tables that is published atomically."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spikewatch.sources.files import STAGING_DIR, FileSystemClient
from spikewatch.sources.tables import create_empty_df


@contextmanager
def stage_batch(spark: SparkSession, store: str) -> Iterator[str]:
    """Yield a hidden staging directory for writing and validating tables. On success, publish it with one rename."""
    fs_client = FileSystemClient(spark)
    batch_name = f"batch-{uuid.uuid4().hex}"
    staging_path = fs_client.make_new_folder(f"{store}/{STAGING_DIR}/{batch_name}")
    try:
        yield staging_path
    except Exception:
        fs_client.discard(staging_path)
        raise
    fs_client.rename(staging_path, f"{store}/{batch_name}")


def read_batches(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """Read ``table`` across all published batches. Return an empty DataFrame if the store does not exist."""
    table_paths = [
        f"{store}/{batch_name}/{table}"
        for batch_name in FileSystemClient(spark).names(store)
    ]
    return (
        spark.read.schema(schema).parquet(*table_paths)
        if table_paths
        else create_empty_df(spark, schema)
    )


def require_store_outside_source(spark: SparkSession, store: str, source: str) -> None:
    """Raise ``ValueError`` if ``store`` is at or under ``source``, where its files would be read as source data."""
    fs_client = FileSystemClient(spark)
    if f"{fs_client.uri(store)}/".startswith(f"{fs_client.uri(source)}/"):
        raise ValueError(f"{store} must lie outside {source}")
