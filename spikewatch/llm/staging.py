"""Staging tables on shared storage, used to truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spikewatch.scratch import new_workspace_path
from spikewatch.session import override_settings
from spikewatch.sources.files import FileSystemClient

_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Some tables have multi-megabyte values. Row groups must still be small enough to split and buffer.
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_staging_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory shared by all executors and return its full URI. It is deleted on process exit."""
    return FileSystemClient(spark).make_folder_until_exit(
        new_workspace_path(spark, purpose)
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``rows`` to a staging table and read it back. The table is deleted on process exit."""
    return _write_and_reload(
        rows, f"{create_staging_dir(rows.sparkSession, purpose)}/rows"
    )


@contextmanager
def materialize_scoped(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Eagerly write ``rows`` to a staging table and read it back. The table is deleted when the context exits."""
    path = new_workspace_path(rows.sparkSession, purpose)
    try:
        yield _write_and_reload(rows, path)
    finally:
        FileSystemClient(rows.sparkSession).discard(path)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with override_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
