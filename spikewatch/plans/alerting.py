"""Queries over recorded alerts and alerts recomputed from the stored events."""

from pyspark.sql import DataFrame, SparkSession

from spikewatch.jobs.repair import backfill_alerts
from spikewatch.operators import alert_history, spikes
from spikewatch.plans import sql_parts as sql
from spikewatch.plans.reports import WINDOW_METRICS_SQL
from spikewatch.scratch import new_workspace_path
from spikewatch.sources.archive import Archive

_MINUTES = f"""(
    SELECT window_start, service_name, {sql.COUNTS}, {sql.ERROR_RATE} AS error_rate
    FROM {sql.STORED_EVENTS} WHERE event_time IS NOT NULL GROUP BY window_start, service_name)"""


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recorded alerts, most recently detected first."""
    return alert_history.alert_feed(Archive(spark, data_dir).alerts())


ALERT_FEED_SQL = f"""
SELECT rank() OVER (ORDER BY detected_at DESC, window_start DESC, service_name NULLS FIRST) AS position,
       alert_type, window_start, window_end, service_name, events, errors, error_rate, avg_resp_ms, p99_resp_ms,
       detected_at
FROM {sql.ALERTS} ORDER BY position
"""


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each service's alerts in consecutive minutes into incidents."""
    return alert_history.group_into_incidents(Archive(spark, data_dir).alerts())


ALERT_INCIDENTS_SQL = f"""
WITH kept AS (
    SELECT * FROM {sql.ALERTS} QUALIFY row_number() OVER (
        PARTITION BY service_name, window_start
        ORDER BY detected_at DESC, events DESC, errors DESC, error_rate DESC) = 1),
marked AS (
    SELECT *, coalesce(window_start > INTERVAL 1 MINUTE + lag(window_start) OVER (
        PARTITION BY service_name ORDER BY window_start), true) AS opens
    FROM kept)
SELECT service_name, min(window_start) AS started_at, max(window_start) + INTERVAL 1 MINUTE AS ended_at,
       count(*) AS windows, CAST(sum(events) AS BIGINT) AS events, CAST(sum(errors) AS BIGINT) AS errors,
       max(error_rate) AS peak_error_rate
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY service_name ORDER BY window_start) AS incident FROM marked)
GROUP BY service_name, incident
"""


def co_alerting_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of services that alert in the same minutes, which may indicate a shared root cause."""
    return alert_history.co_alerting_services(Archive(spark, data_dir).alerts())


CO_ALERTING_SERVICES_SQL = """
WITH minutes AS (
    SELECT service_name, window_start, count(*) OVER (PARTITION BY service_name) AS windows
    FROM alert_history WHERE service_name IS NOT NULL GROUP BY service_name, window_start)
SELECT a.service_name AS service_a, b.service_name AS service_b, a.windows AS windows_a, b.windows AS windows_b,
       count(*) AS shared_windows, count(*) / (a.windows + b.windows - count(*)) AS overlap
FROM minutes a JOIN minutes b ON a.window_start = b.window_start AND a.service_name < b.service_name
GROUP BY a.service_name, b.service_name, a.windows, b.windows
"""


def alert_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert detection delay and the number of repeated alerts per service."""
    return alert_history.detection_delay(Archive(spark, data_dir).alerts())


ALERT_DETECTION_DELAY_SQL = """
SELECT service_name, count(*) AS windows, CAST(sum(records - 1) AS BIGINT) AS repeats, avg(delay) AS avg_delay_s,
       quantile_cont(delay, 0.99) AS p99_delay_s, max(delay) AS max_delay_s
FROM (
    SELECT service_name, count(*) AS records, min(epoch_us(detected_at) - epoch_us(window_end)) / 1e6 AS delay
    FROM alert_history GROUP BY service_name, window_start)
GROUP BY service_name
"""


def error_spike_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the spikes that the monitor missed into a copy of the alert table, and return them."""
    archive = Archive(spark, data_dir)
    alert_table_path = new_workspace_path(spark, "alerts")
    archive.alerts().write.parquet(alert_table_path)
    return backfill_alerts(archive.events(), alert_table_path).drop("detected_at")


ERROR_SPIKE_BACKFILL_SQL = f"""
SELECT 'error_spike' AS alert_type, * FROM ({WINDOW_METRICS_SQL}) spike
WHERE error_rate >= 0.30 AND NOT EXISTS (
    SELECT 1 FROM {sql.ALERTS} recorded
    WHERE recorded.window_start = spike.window_start
      AND recorded.service_name IS NOT DISTINCT FROM spike.service_name)
"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each threshold would have raised per service, and the errors they cover."""
    return spikes.threshold_sweep(Archive(spark, data_dir).events())


ALERT_THRESHOLD_SWEEP_SQL = f"""
SELECT service_name, threshold_pct, count(*) AS windows, CAST(sum(errors) AS BIGINT) AS errors,
       count(*) FILTER (error_rate >= threshold_pct / 100) AS alerts,
       CAST(coalesce(sum(errors) FILTER (error_rate >= threshold_pct / 100), 0) AS BIGINT) AS errors_covered
FROM (SELECT *, unnest([5, 10, 20, 30, 50]) AS threshold_pct FROM {_MINUTES})
GROUP BY service_name, threshold_pct
"""


def baseline_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes far above the service's trailing one-hour error rate, which a fixed threshold can miss."""
    return spikes.baseline_spikes(Archive(spark, data_dir).events())


BASELINE_ERROR_SPIKES_SQL = f"""
WITH minutes AS {_MINUTES}
SELECT now.window_start, now.service_name, now.events, now.errors,
       CAST(sum(past.events) AS BIGINT) AS baseline_events, CAST(sum(past.errors) AS BIGINT) AS baseline_errors
FROM minutes now JOIN minutes past
  ON past.service_name IS NOT DISTINCT FROM now.service_name
 AND past.window_start >= now.window_start - INTERVAL 60 MINUTE AND past.window_start < now.window_start
WHERE now.errors >= 3
GROUP BY now.window_start, now.service_name, now.events, now.errors
HAVING now.errors * baseline_events >= 3 * baseline_errors * now.events
"""


def spike_host_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host with the most errors and the number of failing hosts for each error spike."""
    return spikes.spike_hosts(Archive(spark, data_dir).events())


SPIKE_HOST_DRILLDOWN_SQL = f"""
SELECT window_start, service_name, {sql.COUNTS}, count(DISTINCT host) AS hosts,
       count(DISTINCT host) FILTER (is_error = 1) AS failing_hosts,
       first(host ORDER BY host_errors DESC, host_events DESC, host)
           FILTER (is_error = 1 AND host IS NOT NULL) AS top_host,
       CAST(coalesce(max(host_errors) FILTER (host IS NOT NULL), 0) AS BIGINT) AS top_host_errors
FROM (
    SELECT *, sum(is_error) OVER own AS host_errors, count(*) OVER own AS host_events
    FROM {sql.STORED_EVENTS} WHERE event_time IS NOT NULL WINDOW own AS (PARTITION BY window_start, service_name, host))
GROUP BY window_start, service_name HAVING {sql.ERROR_RATE} >= 0.30
"""
