"""Individual streaming queries over incoming records. Each returns its output table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spikewatch.operators.enrich import events_from_records, validate_records
from spikewatch.plans import sql_parts as sql
from spikewatch.schemas import EVENT_KEY
from spikewatch.scratch import new_workspace_path
from spikewatch.sources.archive import Archive
from spikewatch.sources.event_table import read_events
from spikewatch.sources.tables import read_alerts, read_table
from spikewatch.streaming import alerts, hosts, ingest, ledger, metrics
from spikewatch.streaming.control import supervise, apply_watermark
from spikewatch.streaming.replay import replay_record_deliveries

# A start_* function, called with the input stream, output table path and checkpoint location.
QueryStarter = Callable[..., StreamingQuery]
Transform = Callable[[DataFrame], DataFrame]

# Replay copies the records, so dropping the columns that metrics don't use speeds it up.
_NOT_IN_METRICS = ("batch_id", "message", "status_code", "host")


def _to_watermarked_events(records: DataFrame) -> DataFrame:
    return apply_watermark(events_from_records(records))


def _run_single_batch(
    archive: Archive, start: QueryStarter, transform: Transform = _to_watermarked_events
) -> str:
    """Stream all records in one micro-batch, so none are late, and return the output table path."""
    workspace = new_workspace_path(archive.spark, "stream")
    supervise(
        start(
            transform(archive.record_stream()),
            f"{workspace}/table",
            f"{workspace}/checkpoint",
        )
    )
    return f"{workspace}/table"


def _run_hourly_batches(
    archive: Archive,
    start: QueryStarter,
    transform: Transform = _to_watermarked_events,
    unused: Sequence[str] = _NOT_IN_METRICS,
) -> str:
    """Replay the records in one micro-batch per arrival hour and return the output table path."""
    workspace = new_workspace_path(archive.spark, "stream")
    replay_record_deliveries(
        archive.records().drop(*unused),
        lambda records: start(
            transform(records), f"{workspace}/table", f"{workspace}/checkpoint", every=0
        ),
    )
    return f"{workspace}/table"


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's final metrics for every closed one-minute window."""
    return metrics.read_metrics(
        spark, _run_single_batch(Archive(spark, data_dir), metrics.start_closed_windows)
    )


STREAM_CLOSED_WINDOWS_SQL = f"""
SELECT window_start, {sql.WINDOW_END}, service_name, {sql.MINUTE_METRICS}
FROM {sql.RECORD_EVENTS} WHERE {sql.is_window_closed(sql.RECORD_EVENTS)} GROUP BY window_start, service_name
"""


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live per-minute metrics after the last micro-batch, including open windows."""
    table_path = _run_hourly_batches(
        Archive(spark, data_dir), metrics.start_live_metrics
    )
    return metrics.read_metrics(spark, table_path).drop("window_end")


STREAM_LIVE_METRICS_SQL = f"""
SELECT window_start, service_name, {sql.MINUTE_METRICS}
FROM {sql.DELIVERED_EVENTS} WHERE NOT late GROUP BY window_start, service_name
"""


def stream_rolling_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's error rate and mean latency over a five-minute window that slides every minute."""
    table_path = _run_single_batch(
        Archive(spark, data_dir), metrics.start_rolling_metrics
    )
    return metrics.read_metrics(spark, table_path).drop("p99_resp_ms")


STREAM_ROLLING_ERROR_RATE_SQL = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, service_name, {sql.COUNTS},
       {sql.ERROR_RATE} AS error_rate, {sql.MEAN_LATENCY} AS avg_resp_ms
FROM (SELECT * REPLACE (window_start - to_minutes(unnest(range(5))) AS window_start) FROM {sql.RECORD_EVENTS})
WHERE {sql.is_window_closed(sql.RECORD_EVENTS, 5)} GROUP BY window_start, service_name
"""


def stream_error_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one final alert per closed one-minute window with an error rate of 30% or more, excluding late events."""
    table_path = _run_hourly_batches(
        Archive(spark, data_dir), alerts.start_spike_alerts
    )
    return read_alerts(spark, table_path).drop(
        "avg_resp_ms", "p99_resp_ms", "detected_at"
    )


STREAM_ERROR_SPIKE_ALERTS_SQL = f"""
SELECT 'error_spike' AS alert_type, window_start, {sql.WINDOW_END}, service_name, {sql.COUNTS},
       {sql.ERROR_RATE} AS error_rate
FROM {sql.DELIVERED_EVENTS} WHERE NOT late AND {sql.is_window_closed(sql.RECORD_EVENTS)}
GROUP BY window_start, service_name HAVING error_rate >= 0.30
"""


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one state transition when a service's error spike alert fires and one when it resolves."""
    table_path = _run_single_batch(
        Archive(spark, data_dir), alerts.start_alert_transitions
    )
    return read_table(spark, table_path, alerts.TRANSITION_SCHEMA)


STREAM_ALERT_TRANSITIONS_SQL = f"""
SELECT service_name, window_start, if(error_rate >= 0.30, 'firing', 'resolved') AS transition, events, errors,
       error_rate
FROM ({STREAM_CLOSED_WINDOWS_SQL})
QUALIFY (error_rate >= 0.30) <> (lag(error_rate, 1, 0) OVER (PARTITION BY service_name ORDER BY window_start) >= 0.30)
"""


def stream_latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on closed one-minute windows with mean latency at least 3x the service profile's, regardless of errors."""
    archive = Archive(spark, data_dir)
    table_path = _run_single_batch(
        archive,
        lambda events, *paths: alerts.start_latency_alerts(
            events, archive.profiles(), *paths
        ),
    )
    return read_table(spark, table_path, alerts.LATENCY_ALERT_SCHEMA)


STREAM_LATENCY_ALERTS_SQL = f"""
SELECT window_start, service_name, count(latency) AS timed_events, avg(latency) AS avg_resp_ms, mean_ms,
       avg(latency) / mean_ms AS slowdown
FROM {sql.RECORD_EVENTS} JOIN service_profiles USING (service_name)
WHERE isfinite(mean_ms) AND mean_ms > 0 AND {sql.is_window_closed(sql.RECORD_EVENTS)}
GROUP BY window_start, service_name, mean_ms
HAVING sum(latency::DECIMAL(30, 6)) >= 3 * count(latency) * mean_ms::DECIMAL(18, 6)
"""


def stream_noisy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten hosts by error count in each ten-minute window."""
    table_path = _run_single_batch(Archive(spark, data_dir), hosts.start_noisy_hosts)
    return read_table(spark, table_path, hosts.RANKING_SCHEMA)


STREAM_NOISY_HOSTS_SQL = f"""
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY {sql.NOISY_HOSTS_ORDER}) AS INTEGER) AS position,
       host, service_name, events, errors
FROM (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, host, service_name, {sql.COUNTS}
    FROM {sql.RECORD_EVENTS} GROUP BY 1, 2, 3)
WHERE {sql.is_window_closed(sql.RECORD_EVENTS, 10)} QUALIFY position <= 10
"""


def stream_silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hosts whose logs stopped arriving for more than ten minutes, which error rates cannot reveal."""
    table_path = _run_single_batch(
        Archive(spark, data_dir), hosts.start_silent_hosts, lambda records: records
    )
    return hosts.read_silences(spark, table_path)


STREAM_SILENT_HOSTS_SQL = f"""
WITH arrivals AS (SELECT DISTINCT host, {sql.utc("received_at")} FROM log_records)
SELECT host, received_at AS last_seen, lead(received_at) OVER (PARTITION BY host ORDER BY received_at) AS resumed_at
FROM arrivals WHERE host <> ''
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM arrivals)) > last_seen + INTERVAL 600 SECOND
"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest records into an event table, deduplicating redelivered events."""
    table_path = _run_single_batch(
        Archive(spark, data_dir), ingest.start_distinct_ingest, events_from_records
    )
    return read_events(spark, table_path).select(*EVENT_KEY)


STREAM_DEDUP_EVENTS_SQL = (
    f"SELECT DISTINCT {', '.join(EVENT_KEY)} FROM {sql.RECORD_EVENTS}"
)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events dropped from the live metrics because they arrived after their window closed."""
    table_path = _run_hourly_batches(
        Archive(spark, data_dir),
        ingest.start_late_events,
        events_from_records,
        unused=(),
    )
    return ingest.read_late_events(spark, table_path)


STREAM_LATE_EVENTS_SQL = f"""
SELECT batch_id, service_name, log_level, host, event_time, {sql.WINDOW_END},
       date_trunc('millisecond', mark) - INTERVAL 1 MINUTE AS cutoff
FROM {sql.DELIVERED_EVENTS} WHERE late
"""


def stream_future_dated_events(
    spark: SparkSession, data_dir: str, max_ahead_seconds: int = 60
) -> DataFrame:
    """Count on-time, late and future-dated events per minute. Future-dated events do not advance the watermark."""
    workspace = new_workspace_path(spark, "stream")

    def start_query(records: DataFrame) -> StreamingQuery:
        paths = f"{workspace}/ledger", f"{workspace}/checkpoint"
        clock_skew_options = {
            "max_ahead_seconds": max_ahead_seconds,
            "arrival": "received_at",
        }
        return ledger.start_ledger(
            validate_records(records), *paths, every=0, **clock_skew_options
        )

    replay_record_deliveries(Archive(spark, data_dir).misdated_records(), start_query)
    return ledger.read_ledger_minutes(spark, f"{workspace}/ledger").drop(
        "late_errors", "avg_resp_ms"
    )


STREAM_FUTURE_DATED_EVENTS_SQL = f"""
WITH arrivals AS (
    SELECT *, date_trunc('hour', received_at) AS delivery, event_time > received_at + INTERVAL 60 SECOND AS future
    FROM {sql.MISDATED_RECORDS} WHERE event_time IS NOT NULL AND service_name <> ''),
deliveries AS (SELECT delivery, max(event_time) AS newest FROM arrivals WHERE NOT future GROUP BY delivery),
fates AS (
    SELECT *, CASE WHEN future THEN 'future' WHEN window_start + INTERVAL 2 MINUTE <= (
        SELECT max(newest) FROM deliveries WHERE deliveries.delivery < arrivals.delivery) THEN 'late'
        ELSE 'counted' END AS fate
    FROM arrivals)
SELECT window_start, service_name, count(*) FILTER (fate = 'counted') AS counted_events,
       count(*) FILTER (fate = 'counted' AND is_error = 1) AS counted_errors,
       count(*) FILTER (fate = 'late') AS late_events, count(*) FILTER (future) AS future_events
FROM fates GROUP BY window_start, service_name
"""
