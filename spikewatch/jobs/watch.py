"""Additional streaming queries that run alongside the monitor on the same log directory."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from spikewatch.operators.enrich import filter_valid_events
from spikewatch.operators.json_lines import (
    decode_lines,
    events_from_lines,
    screen_lines,
)
from spikewatch.operators.lateness import ALLOWED_LATENESS_SECONDS
from spikewatch.operators.spikes import ERROR_THRESHOLD
from spikewatch.schemas import PROFILE_SCHEMA
from spikewatch.sources.files import FileSystemClient
from spikewatch.sources.log_files import holds_only_small_files, stream_lines
from spikewatch.streaming import alerts, hosts, ingest, metrics, scoring
from spikewatch.streaming.control import apply_watermark

OUTPUTS = (
    "closed-windows",
    "rolling-metrics",
    "alert-transitions",
    "latency-alerts",
    "noisy-hosts",
    "silent-hosts",
    "distinct-events",
    "late-events",
    "anomaly-scores",
)


@dataclass(frozen=True)
class WatchSettings:
    """Settings for a streaming query that writes one of :data:`OUTPUTS`.

    Latency alerts require the service ``profiles`` table, and anomaly scores require a saved model in
    ``model_dir``. If the trigger interval ``every`` is unset, the query processes the available files and stops.
    """

    output: str
    input_dir: str
    table: str
    checkpoint: str
    profiles: str | None = None
    model_dir: str | None = None
    threshold: float = ERROR_THRESHOLD
    allowance_seconds: int = ALLOWED_LATENESS_SECONDS
    max_ahead_seconds: int | None = None
    files_per_intake: int | None = None
    every: float | None = None


def start_watch(spark: SparkSession, settings: WatchSettings) -> StreamingQuery:
    """Start the streaming query for the configured output, resuming from its checkpoint if one exists."""
    FileSystemClient(spark).make_folder(settings.input_dir)
    only_small_files = settings.every is None and holds_only_small_files(
        spark, settings.input_dir
    )
    lines = stream_lines(
        spark, settings.input_dir, settings.files_per_intake, only_small_files
    )
    events = events_from_lines(lines)
    watermarked = apply_watermark(
        filter_valid_events(screen_lines(lines)),
        settings.allowance_seconds,
        settings.max_ahead_seconds,
    )
    sink_args = {
        "table": settings.table,
        "checkpoint": settings.checkpoint,
        "every": settings.every,
    }
    match settings.output:
        case "closed-windows":
            return metrics.start_closed_windows(watermarked, **sink_args)
        case "rolling-metrics":
            return metrics.start_rolling_metrics(watermarked, **sink_args)
        case "alert-transitions":
            return alerts.start_alert_transitions(
                watermarked, threshold=settings.threshold, **sink_args
            )
        case "latency-alerts":
            profiles = spark.read.schema(PROFILE_SCHEMA).parquet(
                _get_required_setting(settings, "profiles")
            )
            return alerts.start_latency_alerts(watermarked, profiles, **sink_args)
        case "noisy-hosts":
            return hosts.start_noisy_hosts(watermarked, **sink_args)
        case "silent-hosts":
            return hosts.start_silent_hosts(
                decode_lines(lines).withColumnRenamed("landed_at", "received_at"),
                **sink_args,
            )
        case "distinct-events":
            return ingest.start_distinct_ingest(events, **sink_args)
        case "late-events":
            return ingest.start_late_events(
                events, allowance_seconds=settings.allowance_seconds, **sink_args
            )
        case "anomaly-scores":
            return scoring.start_anomaly_scoring(
                events, _get_required_setting(settings, "model_dir"), **sink_args
            )
    raise ValueError(
        f"Unknown output {settings.output!r}; choose one of {', '.join(OUTPUTS)}"
    )


def _get_required_setting(settings: WatchSettings, name: str) -> str:
    if value := getattr(settings, name):
        return value
    raise ValueError(f"The output {settings.output} needs the setting {name}")
