"""Queries on late-arriving events and their impact on metrics and alerts."""

from pyspark.sql import DataFrame, SparkSession

from spikewatch.operators import lateness
from spikewatch.operators.enrich import events_from_records
from spikewatch.plans import sql_parts as sql
from spikewatch.sources.archive import Archive


def arrival_lag_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag per service and count events that exceed the one-minute allowed lateness."""
    return lateness.compute_arrival_lag(
        events_from_records(Archive(spark, data_dir).records())
    )


ARRIVAL_LAG_BY_SERVICE_SQL = f"""
SELECT service_name, count(*) AS events, count(*) FILTER (lag < 0) AS early_events,
       count(*) FILTER (lag > 60) AS slow_events, avg(lag) AS avg_lag_s, quantile_cont(lag, 0.99) AS p99_lag_s,
       max(lag) AS max_lag_s
FROM (SELECT service_name, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag FROM {sql.RECORD_EVENTS})
GROUP BY service_name
"""


def host_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minimum and median arrival lag per host to detect clock skew that causes late events."""
    return lateness.estimate_host_clock_skew(
        events_from_records(Archive(spark, data_dir).records())
    )


HOST_CLOCK_SKEW_SQL = f"""
SELECT host, count(*) AS events, count(*) FILTER (lag < 0) AS early_events, min(lag) AS min_lag_s,
       median(lag) AS median_lag_s
FROM (SELECT host, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag FROM {sql.RECORD_EVENTS})
WHERE host <> '' GROUP BY host
"""


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that the per-minute metrics would drop at each allowed lateness value."""
    return lateness.sweep_allowed_lateness(
        events_from_records(Archive(spark, data_dir).records())
    )


LATENESS_ALLOWANCE_SWEEP_SQL = f"WITH marked AS {sql.with_high_watermark(10)}" + " UNION ALL ".join(
    f"""
    SELECT {seconds} AS allowance_s, count(*) AS events, count(*) FILTER (late) AS late_events,
           count(*) FILTER (late AND is_error = 1) AS late_errors,
           count(DISTINCT (service_name, window_start)) FILTER (late) AS windows_hit
    FROM (SELECT *, window_start + INTERVAL {60 + seconds} SECOND <= mark AS late FROM marked)"""
    for seconds in (0, 30, 60, 120, 300, 900)
)


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify alerts as confirmed, missed or false alarms once late events are included, assuming hourly batches."""
    return lateness.reconcile_alerts(
        events_from_records(Archive(spark, data_dir).records())
    )


ALERT_RECONCILIATION_SQL = f"""
WITH minutes AS (
    SELECT window_start, service_name, {sql.COUNTS}, count(*) FILTER (NOT late) AS live_events,
           count(*) FILTER (NOT late AND is_error = 1) AS live_errors
    FROM {sql.DELIVERED_EVENTS} WHERE {sql.is_window_closed(sql.RECORD_EVENTS)} GROUP BY window_start, service_name)
SELECT * EXCLUDE (complete, live),
       CASE WHEN complete AND live THEN 'confirmed' WHEN complete THEN 'missed' ELSE 'false_alarm' END AS verdict
FROM (
    SELECT *, {sql.ratio("errors", "events", 4)} >= 0.30 AS complete,
           {sql.ratio("live_errors", "live_events", 4)} >= 0.30 AS live
    FROM minutes)
WHERE complete OR live
"""
