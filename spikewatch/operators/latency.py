"""Latency distributions: mergeable histograms, outliers and binned counts for the scatter plot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from spikewatch.functions.numeric import (
    is_finite,
    log_bucket_midpoint,
    null_if_constant,
)
from spikewatch.functions.time import DAY, HOUR, floor_time
from spikewatch.operators.joins import join_lookup
from spikewatch.operators.tally import ensure_weights, weighted_count, count_by
from spikewatch.scratch import checkpointed

SUMMARY_SCHEMA = "service_name string, hour_start timestamp, bands array<struct<band_ms: double, copies: bigint>>"
PERCENTILES = (50, 95, 99)

# Buckets for the scatter plot's latency axis. The last bucket also holds all higher latencies.
BUCKET_MS = 50
LAST_BUCKET_MS = 10_000

# Relative histogram bucket width. Keeps every latency within 0.81% of its bucket's midpoint.
_SUMMARY_BAND = 0.016


def _filter_finite_latency(events: DataFrame) -> DataFrame:
    return events.filter(is_finite(col("response_time_ms")))


def build_hourly_histograms(events: DataFrame) -> DataFrame:
    """Build a log-scale latency histogram for each service and hour.

    This is the DDSketch of Masson, Rim and Lee (VLDB 2019): fewer than 1,400 buckets cover a
    microsecond to an hour, and histograms merge without additional error by summing their counts.
    """
    bucket_counts = count_by(
        _filter_finite_latency(events).dropna(subset=["event_time", "service_name"]),
        "service_name",
        floor_time("event_time", HOUR).alias("hour_start"),
        log_bucket_midpoint(col("response_time_ms"), _SUMMARY_BAND).alias("band_ms"),
    )
    return bucket_counts.groupBy("service_name", "hour_start").agg(
        sort_array(collect_list(struct("band_ms", "copies"))).alias("bands")
    )


def rollup_percentiles(histograms: DataFrame) -> DataFrame:
    """Roll up hourly histograms into hourly, daily and overall latency percentiles per service."""
    period_starts = {
        "hour": col("hour_start"),
        "day": floor_time("hour_start", DAY),
        "all": lit(None),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.cast("timestamp").alias("period_start"))
        for grain, start in period_starts.items()
    ]
    group_keys = ["service_name", "grain", "period_start"]
    bucket_counts = histograms.select("*", inline(array(*periods))).select(
        *group_keys, inline("bands")
    )
    window = Window.partitionBy(*group_keys)
    cumulative = col("through")
    total = col("total")
    return (
        count_by(bucket_counts, *group_keys, "band_ms")
        .withColumns(
            {
                "through": F.sum("copies").over(window.orderBy("band_ms")),
                "total": F.sum("copies").over(window),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("timed_events"),
            *[
                F.min(when(cumulative * 100 >= total * percent, col("band_ms"))).alias(
                    f"p{percent}_resp_ms"
                )
                for percent in PERCENTILES
            ],
        )
    )


def find_zscore_outliers(events: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Return events with latency more than ``deviations`` sample standard deviations above their service's mean."""
    valid_events = _filter_finite_latency(events).filter(
        col("service_name").isNotNull()
    )
    latency = col("response_time_ms")
    service_stats = checkpointed(
        valid_events.groupBy("service_name")
        .agg(
            avg(latency).alias("mean"),
            null_if_constant(latency, stddev_samp(latency)).alias("deviation"),
        )
        .filter(col("deviation") > 0)
    )
    return (
        join_lookup(valid_events, service_stats, ["service_name"])
        .withColumn("z_latency", (latency - col("mean")) / col("deviation"))
        .filter(is_finite(col("z_latency")) & (col("z_latency") > deviations))
        .select(
            "event_time",
            "service_name",
            "host",
            "log_level",
            "status_code",
            latency,
            "z_latency",
        )
    )


def compute_status_density(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Count events and errors by service, ``extra_keys``, status code and latency bucket. Accepts weighted rows."""
    clamped = least(greatest("response_time_ms", lit(0)), lit(LAST_BUCKET_MS))
    bucket = (floor(clamped / BUCKET_MS) * BUCKET_MS).cast("int").alias("bucket_ms")
    return (
        ensure_weights(
            _filter_finite_latency(events).filter(col("status_code").isNotNull())
        )
        .groupBy("service_name", *extra_keys, "status_code", bucket)
        .agg(
            weighted_count().alias("events"),
            weighted_count(col("is_error") == 1).alias("errors"),
        )
    )
