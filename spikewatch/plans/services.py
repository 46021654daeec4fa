"""Diagnostic queries for services and their hosts."""

from pyspark.sql import DataFrame, SparkSession

from spikewatch.jobs.hourly import read_latency_summaries, store_latency_summaries
from spikewatch.operators import hosts, latency, messages, summaries, trends
from spikewatch.operators.enrich import events_from_records
from spikewatch.plans import sql_parts as sql
from spikewatch.scratch import new_workspace_path
from spikewatch.sources.archive import Archive


def daily_service_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each service's daily traffic, error rate and exact p99 latency with the previous day."""
    return summaries.daily_service_change(Archive(spark, data_dir).events())


DAILY_SERVICE_CHANGE_SQL = f"""
WITH days AS (
    SELECT service_name, date, {sql.COUNTS}, avg(is_error) AS error_rate, quantile_cont(latency, 0.99) AS p99_resp_ms
    FROM {sql.STORED_EVENTS} WHERE event_time IS NOT NULL AND service_name IS NOT NULL GROUP BY service_name, date)
SELECT today.*, prior.events AS prev_events, prior.error_rate AS prev_error_rate,
       prior.p99_resp_ms AS prev_p99_resp_ms
FROM days today LEFT JOIN days prior ON prior.service_name = today.service_name AND prior.date = today.date - 1
"""


def status_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by service and status code, flagging whether the service profile expects each code."""
    archive = Archive(spark, data_dir)
    return summaries.status_code_breakdown(archive.events(), archive.profiles())


STATUS_CODE_BREAKDOWN_SQL = f"""
SELECT service_name, status_code, events, errors, events / sum(events) OVER (PARTITION BY service_name) AS share,
       list_contains(ok_codes, status_code) AS expected
FROM (SELECT service_name, status_code, {sql.COUNTS} FROM {sql.STORED_EVENTS} GROUP BY service_name, status_code)
LEFT JOIN service_profiles USING (service_name)
"""


def service_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of five or more minutes in which a service logged no events."""
    return trends.service_silences(Archive(spark, data_dir).events())


SERVICE_SILENCES_SQL = f"""
WITH active AS (
    SELECT service_name, window_start, count(*) AS events FROM {sql.STORED_EVENTS}
    WHERE event_time IS NOT NULL AND service_name IS NOT NULL GROUP BY service_name, window_start),
gaps AS (
    SELECT service_name, window_start + INTERVAL 1 MINUTE AS silence_start,
           lead(window_start) OVER (PARTITION BY service_name ORDER BY window_start) AS silence_end,
           date_diff('minute', silence_start, silence_end) AS silent_minutes
    FROM active)
SELECT gaps.*, CAST(coalesce(sum(events), 0) AS BIGINT) AS other_events
FROM gaps LEFT JOIN active ON window_start >= silence_start AND window_start < silence_end
WHERE silent_minutes >= 5 GROUP BY ALL
"""


def host_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each host with its peers in the same service to distinguish unhealthy hosts from high-traffic ones."""
    return hosts.host_peer_comparison(Archive(spark, data_dir).events())


HOST_PEER_COMPARISON_SQL = f"""
SELECT service_name, host,
       CAST(row_number() OVER (PARTITION BY service_name ORDER BY {sql.NOISY_HOSTS_ORDER}) AS INTEGER) AS position,
       events, errors, errors / events AS error_rate, latency_sum / nullif(timed, 0) AS avg_resp_ms,
       sum(errors) OVER peers / sum(events) OVER peers AS peer_error_rate,
       sum(latency_sum) OVER peers / nullif(sum(timed) OVER peers, 0) AS peer_avg_resp_ms
FROM (
    SELECT service_name, host, {sql.COUNTS}, sum(latency) AS latency_sum, count(latency) AS timed
    FROM {sql.STORED_EVENTS} WHERE service_name IS NOT NULL AND host IS NOT NULL GROUP BY service_name, host)
WINDOW peers AS (
    PARTITION BY service_name ORDER BY host
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""


def active_hosts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active hosts and hosts with errors per service and hour."""
    return hosts.active_hosts(Archive(spark, data_dir).events())


def latency_percentile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly latency summaries and roll them up into hourly, daily and overall percentiles."""
    table_path = new_workspace_path(spark, "latency")
    store_latency_summaries(Archive(spark, data_dir).events(), table_path)
    return latency.rollup_percentiles(read_latency_summaries(spark, table_path))


def latency_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with latency more than three standard deviations above their service's mean."""
    return latency.find_zscore_outliers(Archive(spark, data_dir).events())


LATENCY_ZSCORE_OUTLIERS_SQL = f"""
SELECT event_time, service_name, host, log_level, status_code, response_time_ms,
       (latency - avg(latency) OVER service) / nullif(stddev_samp(latency) OVER service, 0) AS z_latency
FROM {sql.STORED_EVENTS} WHERE service_name IS NOT NULL AND latency IS NOT NULL
WINDOW service AS (PARTITION BY service_name)
QUALIFY z_latency > 3 AND min(latency) OVER service < max(latency) OVER service
"""


def _error_patterns_sql(events: str) -> str:
    return f"""(
        SELECT service_name, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS pattern,
               count(*) AS errors, count(DISTINCT host) AS hosts,
               min(event_time) AS first_seen, max(event_time) AS last_seen
        FROM {events} WHERE is_error = 1 AND service_name IS NOT NULL AND message IS NOT NULL GROUP BY ALL)"""


def top_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's five most frequent error messages, ignoring numbers and stack traces."""
    return messages.find_top_error_messages(Archive(spark, data_dir).events())


TOP_ERROR_MESSAGES_SQL = f"""
SELECT service_name,
       CAST(row_number() OVER (PARTITION BY service_name ORDER BY errors DESC, pattern) AS INTEGER) AS position,
       pattern, errors, hosts, first_seen, last_seen
FROM {_error_patterns_sql(sql.STORED_EVENTS)} QUALIFY position <= 5
"""


def new_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find error message patterns in incoming records that are absent from the service's historical errors."""
    archive = Archive(spark, data_dir)
    return messages.find_new_error_messages(
        events_from_records(archive.records()), archive.events()
    )


NEW_ERROR_MESSAGES_SQL = f"""
SELECT service_name, pattern, errors, hosts, first_seen
FROM {_error_patterns_sql(sql.RECORD_EVENTS)} fresh
ANTI JOIN {_error_patterns_sql(sql.STORED_EVENTS)} known USING (service_name, pattern)
"""
