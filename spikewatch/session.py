"""SparkSession configuration. The CLI builds a tuned session, but the library works with any session."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark import SparkConf, SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Keep hash aggregation for a day of one service's per-minute groups; the fallback sorts every event.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The monitor reruns the same plans every few seconds, so cache their generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle later.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SINGLE_MACHINE_DEFAULTS = {
    # Local files are cheap to open and list: split even small ones, and list them on the driver without a Spark job.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # The default checkpoint file manager spawns a shell process for every rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Artifact isolation gives each stream its own class loader, forcing it to recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Lower bound on file listing parallelism, since a cluster that is still starting reports too few cores.
_MIN_LISTING_TASKS = 24


def build_session(
    app_name: str = "spikewatch", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession. Both ``settings`` and ``spark-submit --conf`` override the defaults above."""
    overrides = list((settings or {}).items())
    # SparkConf only picks up spark-submit options once the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAppName(app_name).setAll(overrides)
    is_local = _is_single_machine(conf.get("spark.master", "local"))
    for key, value in (
        DEFAULTS | (SINGLE_MACHINE_DEFAULTS if is_local else CLUSTER_DEFAULTS)
    ).items():
        conf.setIfMissing(key, value)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS_SETTING, get_shuffle_partitions(spark))
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, defaulting to one per core in local mode."""
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None and _is_single_machine(
        spark.sparkContext.master
    ):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that pack many small files into each task. Values set on the session take precedence.

    By default, a micro-batch runs one listing task per file, up to 10,000, and reads 32 files per task.
    """
    listing_tasks = max(_MIN_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": "64k",
    }
    return {key: spark.conf.get(key, value) for key, value in settings.items()}


def _is_single_machine(master: str) -> bool:
    return master.split("[")[0] == "local"


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of a ``with`` block, then restore the original values."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return the result of ``read_fn`` as a DataFrame in ``spark``, using ``settings`` to list and split its files.

    A file source always reads its config from the session that created it, even in a running stream. It is
    therefore created in a separate session, leaving the config of ``spark`` unchanged.
    """
    source_session = spark.newSession()
    view_name = f"source_{uuid.uuid4().hex}"
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - source_session.conf.getAll.items():
        # A second builder can leave SparkContext configs in a session. Setting them fails, and no source needs them.
        with suppress(AnalysisException):
            source_session.conf.set(key, value)
    read_fn(source_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
