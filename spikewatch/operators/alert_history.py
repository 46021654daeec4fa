"""Queries over the alert history, which may contain multiple records for the same service and minute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    session_window,
    shiftright,
    struct,
    unix_micros,
    unix_seconds,
)

from spikewatch.functions.time import MICROS, MINUTE, seconds_between
from spikewatch.operators.joins import join_null_safe
from spikewatch.operators.ordering import with_preceding_sum
from spikewatch.operators.percentiles import describe_groups, interpolated
from spikewatch.operators.tally import count_by
from spikewatch.schemas import ALERT_COLUMNS, METRICS_KEY
from spikewatch.scratch import checkpointed

_BLOCK_SPLITS = 8


def newest_first() -> list[Column]:
    """Return the sort order for displaying alerts, most recent first."""
    return [desc("detected_at"), desc("window_start"), asc("service_name")]


def alert_feed(alerts: DataFrame) -> DataFrame:
    """Return all alerts ranked in :func:`newest_first` order; tied alerts share a position."""
    keys = ["detected_at", *METRICS_KEY]
    ranks = with_preceding_sum(
        count_by(alerts, *keys), newest_first(), col("copies"), "earlier"
    )
    return (
        join_null_safe(alerts, ranks, keys)
        .select((col("earlier") + 1).alias("position"), *ALERT_COLUMNS)
        .orderBy("position")
    )


def group_into_incidents(alerts: DataFrame) -> DataFrame:
    """Merge each service's alerts in consecutive minutes into incidents, using the latest record per minute."""
    latest = F.max(struct("detected_at", "events", "errors", "error_rate")).alias(
        "latest"
    )
    return (
        alerts.groupBy(*METRICS_KEY)
        .agg(latest)
        .groupBy("service_name", session_window("window_start", "1 minute"))
        .agg(
            count("*").alias("windows"),
            F.sum("latest.events").alias("events"),
            F.sum("latest.errors").alias("errors"),
            F.max("latest.error_rate").alias("peak_error_rate"),
        )
        .select(
            "service_name",
            col("session_window.start").alias("started_at"),
            col("session_window.end").alias("ended_at"),
            "windows",
            "events",
            "errors",
            "peak_error_rate",
        )
    )


def co_alerting_services(alerts: DataFrame) -> DataFrame:
    """Return pairs of services that alert in the same minutes, with the Jaccard similarity of their alert minutes.

    To avoid a self-join on individual alerts, each service's minutes are packed into 64-bit masks. The popcount
    of a bitwise AND gives the shared minutes, so a long outage costs little more than a short one.
    """
    masks = checkpointed(_build_minute_bitmasks(alerts))
    join_keys = ["block", "offset", "salt"]
    # Salt the join to spread skewed blocks, in which many services alert, across several tasks.
    left = masks.withColumn(
        "salt", pmod(F.hash("service_name"), lit(_BLOCK_SPLITS))
    ).alias("a")
    right = masks.withColumn("salt", explode(lit(list(range(_BLOCK_SPLITS))))).alias(
        "b"
    )
    intersection_size = bit_count(col("a.mask").bitwiseAND(col("b.mask")))
    pair_counts = (
        left.join(right, join_keys)
        .filter(
            (col("a.service_name") < col("b.service_name")) & (intersection_size > 0)
        )
        .groupBy(
            col("a.service_name").alias("service_a"),
            col("b.service_name").alias("service_b"),
        )
        .agg(F.sum(intersection_size).alias("shared_windows"))
    )
    service_counts = masks.groupBy("service_name").agg(F.sum(bit_count("mask")))
    union_size = col("windows_a") + col("windows_b") - col("shared_windows")
    return (
        pair_counts.join(service_counts.toDF("service_a", "windows_a"), "service_a")
        .join(service_counts.toDF("service_b", "windows_b"), "service_b")
        .select("service_a", "service_b", "windows_a", "windows_b", "shared_windows")
        .withColumn("overlap", col("shared_windows") / union_size)
    )


def _build_minute_bitmasks(alerts: DataFrame) -> DataFrame:
    """Build a bitmask of alert minutes per service and 64-minute ``block``. Unaligned windows get an ``offset``."""
    epoch_minute = floor(unix_seconds("window_start") / MINUTE)
    return (
        alerts.filter(col("service_name").isNotNull())
        .select(
            "service_name",
            shiftright(epoch_minute, 6).alias("block"),
            pmod(unix_micros("window_start"), lit(MINUTE * MICROS)).alias("offset"),
            pmod(epoch_minute, lit(64)).cast("int").alias("bit"),
        )
        .groupBy("service_name", "block", "offset")
        .agg(bit_or(expr("shiftleft(1L, bit)")).alias("mask"))
    )


def detection_delay(alerts: DataFrame) -> DataFrame:
    """Summarize the delay from window end to first alert, and the number of repeat alerts, per service."""
    window_delays = alerts.groupBy(*METRICS_KEY).agg(
        F.min(seconds_between("window_end", "detected_at")).alias("delay"),
        (count("*") - 1).alias("again"),
    )
    counts = {"windows": lit(1), "repeats": col("again")}
    return describe_groups(
        window_delays, ["service_name"], col("delay"), interpolated(99), counts
    ).select(
        "service_name",
        *counts,
        col("mean").alias("avg_delay_s"),
        col("percentile").alias("p99_delay_s"),
        col("maximum").alias("max_delay_s"),
    )
