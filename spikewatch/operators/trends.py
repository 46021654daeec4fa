"""Time series over events: windowed metrics, trends and gaps in logging."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from spikewatch.functions.measures import (
    approximate_p99,
    error_rate,
    event_counts,
    mean_latency,
    mean_latency_from_totals,
)
from spikewatch.functions.numeric import round_half_up
from spikewatch.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    hour_label,
    seconds_between,
)
from spikewatch.operators.ordering import with_preceding_sum
from spikewatch.operators.totals import totals_by
from spikewatch.scratch import checkpointed


def _window_metric_columns(start_col: str, seconds: int) -> list[Column | str]:
    return [
        col(start_col).alias("window_start"),
        add_seconds(start_col, seconds).alias("window_end"),
        "service_name",
        "events",
        "errors",
        error_rate().alias("error_rate"),
        "avg_resp_ms",
    ]


def compute_window_metrics(events: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Compute the monitor's metrics per service and tumbling window, for a batch or a watermarked stream."""
    # Streaming needs a window column to track the watermark; in batch, a plain timestamp is a faster grouping key.
    if events.isStreaming:
        window = F.window("event_time", f"{seconds} seconds")
        start_col = "window.start"
    else:
        window = floor_time("event_time", seconds).alias("start")
        start_col = "start"
    return (
        events.filter(col("event_time").isNotNull())
        .groupBy(window, "service_name")
        .agg(*event_counts(), mean_latency(), approximate_p99())
        .select(*_window_metric_columns(start_col, seconds), "p99_resp_ms")
    )


def compute_rolling_metrics(
    events: DataFrame, seconds: int = 5 * MINUTE, slide_seconds: int = MINUTE
) -> DataFrame:
    """Compute error rate and mean latency per service and sliding window, for a batch or a stream."""
    return (
        events.groupBy(
            F.window("event_time", f"{seconds} seconds", f"{slide_seconds} seconds"),
            "service_name",
        )
        .agg(*event_counts(), mean_latency())
        .select(*_window_metric_columns("window.start", seconds))
    )


def count_by_minute(events: DataFrame) -> DataFrame:
    """Count ``events`` and ``errors`` per minute (``window_start``) and service.

    Each service has at most one row per minute regardless of traffic, so it is safe to run
    window functions partitioned by service over the result.
    """
    return (
        events.filter(col("event_time").isNotNull())
        .groupBy(floor_time("event_time", MINUTE).alias("window_start"), "service_name")
        .agg(*event_counts())
    )


def hourly_trend(events: DataFrame) -> DataFrame:
    """Compute hourly traffic, errors and mean latency from events or pre-aggregated totals.

    Rows without an event time are grouped under a null hour.
    """
    avg_latency = round_half_up(mean_latency_from_totals(), 2).alias("avg_resp_ms")
    hourly_totals = totals_by(events, floor_time("event_time", HOUR).alias("hour"))
    return hourly_totals.select(
        hour_label("hour").alias("hour"), "events", "errors", avg_latency
    ).orderBy("hour")


def compute_minute_trend(events: DataFrame) -> DataFrame:
    """Compute per-minute traffic, errors and mean latency from events or pre-aggregated totals, filling gaps."""
    minute_totals = totals_by(
        events.dropna(subset=["event_time"]),
        floor_time("event_time", MINUTE).alias("minute_start"),
    )
    active_minutes = checkpointed(
        minute_totals.select(
            "minute_start",
            "events",
            "errors",
            mean_latency_from_totals().alias("avg_resp_ms"),
        )
    )
    return (
        _build_minute_spine(active_minutes)
        .join(active_minutes, "minute_start", "left")
        .fillna(0, ["events", "errors"])
        .orderBy("minute_start")
    )


def _build_minute_spine(active_minutes: DataFrame) -> DataFrame:
    """Generate every minute from the first to the last of ``active_minutes``.

    The range is expanded one day at a time, because a single bad clock can extend it by decades.
    """
    epoch_seconds = unix_seconds("minute_start")
    day_end = least(col("day") + (DAY - MINUTE), col("last"))
    return (
        active_minutes.agg(
            F.min(epoch_seconds).alias("first"), F.max(epoch_seconds).alias("last")
        )
        .select(explode(sequence("first", "last", lit(DAY))).alias("day"), "last")
        .repartition(active_minutes.sparkSession.sparkContext.defaultParallelism, "day")
        .select(explode(sequence("day", day_end, lit(MINUTE))).alias("second"))
        .select(timestamp_seconds("second").alias("minute_start"))
    )


def service_silences(events: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Find gaps of at least ``min_minutes`` empty minutes between two active minutes of a service.

    ``other_events`` counts the events that other services logged during the gap, which distinguishes
    a single-service outage from a log collection outage.
    """
    active_minutes = checkpointed(
        count_by_minute(events.filter(col("service_name").isNotNull())).drop("errors")
    )
    previous_start = lag("window_start").over(
        Window.partitionBy("service_name").orderBy("window_start")
    )
    gaps = active_minutes.select(
        "service_name",
        add_seconds(previous_start, MINUTE).alias("silence_start"),
        col("window_start").alias("silence_end"),
    ).withColumn(
        "silent_minutes",
        (seconds_between("silence_start", "silence_end") / MINUTE).cast("long"),
    )

    # Subtract the running totals at the two ends of each gap to avoid a range join.
    minute_totals = active_minutes.groupBy("window_start").agg(
        F.sum("events").alias("events")
    )
    running_totals = with_preceding_sum(
        minute_totals, ["window_start"], col("events"), "before"
    )
    start_totals = running_totals.select(
        add_seconds("window_start", MINUTE).alias("silence_start"),
        (col("before") + col("events")).alias("at_start"),
    )
    end_totals = running_totals.select(
        col("window_start").alias("silence_end"), col("before").alias("at_end")
    )
    return (
        gaps.filter(col("silent_minutes") >= min_minutes)
        .join(start_totals, "silence_start")
        .join(end_totals, "silence_end")
        .select(*gaps.columns, (col("at_end") - col("at_start")).alias("other_events"))
    )
