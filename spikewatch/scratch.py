"""Scratch paths, checkpointing and caching for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spikewatch.session import override_settings

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which is then also Spark's checkpoint folder.

    Without the setting, a single machine gets a temporary folder that lasts until the process
    ends. A cluster gets an error, because its executors could not see such a folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = (
            spark.conf.get(SHARED_DIR_SETTING, None)
            or checkpoint_dir
            or _create_temp_dir(sc.master)
        )
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="spikewatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    # Let AQE coalesce a small cached aggregate into a few partitions instead of one per shuffle partition.
    with override_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
