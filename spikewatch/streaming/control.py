"""Helpers to start and supervise streaming queries.

Every ``start_*`` function in this package takes ``every``: the trigger interval in seconds for a
query that runs until stopped, or ``None`` to process the available data and then terminate.
"""

import threading
import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from spikewatch.functions.time import add_seconds
from spikewatch.operators.lateness import ALLOWED_LATENESS_SECONDS
from spikewatch.scratch import cached
from spikewatch.session import (
    SHUFFLE_PARTITIONS_SETTING,
    override_settings,
    get_shuffle_partitions,
)
from spikewatch.sources.event_table import WRITE_SETTINGS

BatchHandler = Callable[[DataFrame, int], None]

# Session setting for the number of state partitions in windowed queries. Each writes files in every batch.
# Defaults to the number of shuffle partitions. An existing checkpoint keeps its original partition count.
STATE_PARTITIONS_SETTING = "spark.spikewatch.statePartitions"

_STREAM_SETTINGS = WRITE_SETTINGS | {
    # A batch is cached only briefly, and compressing it would cost as much as parsing it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # A backlog spans many one-minute groups. Keep hash aggregation instead of falling back to sorting every event.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Otherwise late events are filtered by the previous batch's watermark, so results depend on batch timing.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
_POLL_SECONDS = 0.05

_start_lock = threading.Lock()


def apply_watermark(
    events: DataFrame,
    delay_seconds: int = ALLOWED_LATENESS_SECONDS,
    max_ahead_seconds: int | None = None,
) -> DataFrame:
    """Add a watermark that closes each window once an event ``delay_seconds`` past its end is seen.

    A single far-future event would make all others late. If ``max_ahead_seconds`` is set, events
    matching :func:`is_future_dated` are dropped. The intake ledger counts both late and future-dated events.
    """
    return events.filter(~is_future_dated(max_ahead_seconds)).withWatermark(
        "event_time", f"{delay_seconds} seconds"
    )


def is_future_dated(
    max_ahead_seconds: int | None, arrival: str = "landed_at"
) -> Column:
    """Flag events dated more than ``max_ahead_seconds`` after the ``arrival`` column. Always false without a limit."""
    return (
        lit(False)
        if max_ahead_seconds is None
        else col("event_time") > add_seconds(arrival, max_ahead_seconds)
    )


def start_stateless(
    df: DataFrame,
    query_name: str,
    sink: str | BatchHandler,
    checkpoint: str,
    every: float | None,
) -> StreamingQuery:
    """Stream ``df`` to ``sink``, either a micro-batch handler or a Parquet table with no other writers."""
    return _start(df, query_name, sink, checkpoint, every, "append", _STREAM_SETTINGS)


def start_windowed(
    df: DataFrame,
    query_name: str,
    sink: str | BatchHandler,
    checkpoint: str,
    every: float | None,
    mode: str = "append",
) -> StreamingQuery:
    """Stream a windowed aggregate to ``sink``, emitting rows on window close, or on each change in ``update`` mode."""
    spark = df.sparkSession
    num_partitions = spark.conf.get(
        STATE_PARTITIONS_SETTING, None
    ) or get_shuffle_partitions(spark)
    settings = _STREAM_SETTINGS | {SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}
    return _start(df, query_name, sink, checkpoint, every, mode, settings)


def _start(
    df: DataFrame,
    query_name: str,
    sink: str | BatchHandler,
    checkpoint: str,
    every: float | None,
    mode: str,
    settings: Mapping[str, str],
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    writer = df.writeStream.queryName(query_name).outputMode(mode).trigger(**trigger)
    writer = (
        writer.foreachBatch(sink)
        if callable(sink)
        else writer.format("parquet").option("path", sink)
    )
    # A query snapshots the session's settings at startup and keeps them for its lifetime.
    with _start_lock, override_settings(df.sparkSession, settings):
        return writer.start(checkpointLocation=checkpoint)


def wrap_with_batch_cache(handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to cache and fully materialize each batch, skipping empty ones.

    The handler can then safely read the batch twice or only in part. This matters because Spark
    commits streaming state only for partitions that are fully consumed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if batch_df.count():
                handler(batch_df, batch_id)

    return process_batch


def supervise(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. On a failure or interrupt, stop them all and propagate the exception."""
    try:
        running = list(queries)
        while running:
            # Poll, because interrupts are handled cleanly during sleep but not during a blocking JVM call.
            time.sleep(_POLL_SECONDS)
            for terminated_query in [query for query in running if not query.isActive]:
                terminated_query.awaitTermination()
                running.remove(terminated_query)
    finally:
        for query in queries:
            query.stop()
