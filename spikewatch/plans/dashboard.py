"""Queries for the dashboard's metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from spikewatch.jobs.dashboard import refresh_dashboard
from spikewatch.operators import latency, summaries, trends
from spikewatch.plans import sql_parts as sql
from spikewatch.plans.reports import union_result_tables
from spikewatch.scratch import new_workspace_path
from spikewatch.sources.archive import Archive
from spikewatch.sources.event_table import read_events

# Default values for the dashboard's filters.
PICKED_SERVICES = ("edge-router", "ledger-core", "mail-spooler")
PICKED_DATE = date(2025, 3, 10)

_KPI_FIGURES = f"""
    count(*) AS total_events, {sql.ERRORS} AS errors, coalesce(avg(is_error), 0) AS error_rate,
    avg(latency) AS avg_resp_ms, quantile_cont(latency, 0.99) AS p99_resp_ms"""


def service_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the services in the history in sorted order, as options for the service filter."""
    return summaries.service_list(Archive(spark, data_dir).events())


SERVICE_LIST_SQL = """
SELECT service_name, CAST(row_number() OVER (ORDER BY service_name) AS INTEGER) AS position
FROM stored_events WHERE service_name IS NOT NULL GROUP BY service_name ORDER BY service_name
"""


def global_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, error count, error rate, and mean and exact p99 latency over all events."""
    return summaries.kpis(Archive(spark, data_dir).events())


GLOBAL_KPIS_SQL = f"SELECT {_KPI_FIGURES} FROM {sql.STORED_EVENTS}"


def selected_service_kpis(
    spark: SparkSession,
    data_dir: str,
    services: Sequence[str] = PICKED_SERVICES,
    first_date: date = PICKED_DATE,
    last_date: date = PICKED_DATE,
) -> DataFrame:
    """Compute KPIs for the selected services and date range, reading only the matching data."""
    events_path = Archive(spark, data_dir).path("stored_events")
    return summaries.kpis(
        read_events(spark, events_path, services, first_date, last_date)
    )


SELECTED_SERVICE_KPIS_SQL = f"""
SELECT {_KPI_FIGURES} FROM {sql.STORED_EVENTS} WHERE service_name IN {PICKED_SERVICES} AND date = DATE '{PICKED_DATE}'
"""


def service_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each non-null service, using the exact, interpolated p99 latency."""
    return summaries.exact_service_summary(Archive(spark, data_dir).events())


SERVICE_SUMMARY_EXACT_SQL = f"""
SELECT service_name, count(*) AS total_events, {sql.ERRORS} AS errors, {sql.MEAN_LATENCY} AS avg_resp_ms,
       {sql.ratio("CAST(round(quantile_cont(latency, 0.99) * 1e6) AS BIGINT)", "1000000", 2)} AS p99_resp_ms,
       {sql.ERROR_RATE} AS error_rate
FROM {sql.STORED_EVENTS} WHERE service_name IS NOT NULL GROUP BY service_name ORDER BY error_rate DESC, service_name
"""


def minute_trend_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, errors and mean latency per minute, filling in minutes with no events."""
    return trends.compute_minute_trend(Archive(spark, data_dir).events())


def _minute_trend_sql(events: str) -> str:
    return f"""
    SELECT minute_start, count(event_time) AS events, {sql.ERRORS} AS errors, avg(latency) AS avg_resp_ms
    FROM (
        SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS minute_start
        FROM {events})
    LEFT JOIN {events} ON minute_start = window_start
    GROUP BY minute_start ORDER BY minute_start"""


MINUTE_TREND_FILLED_SQL = _minute_trend_sql(sql.STORED_EVENTS)


def latency_status_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by service, status code and 50 ms latency bucket, so the scatter plot scales to any data size."""
    return latency.compute_status_density(Archive(spark, data_dir).events())


LATENCY_STATUS_DENSITY_SQL = f"""
SELECT service_name, status_code,
       CAST(least(greatest(floor(latency / 50) * 50, 0), 10000) AS INTEGER) AS bucket_ms, {sql.COUNTS}
FROM {sql.STORED_EVENTS} WHERE latency IS NOT NULL AND status_code IS NOT NULL GROUP BY ALL
"""


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, services: Sequence[str] = PICKED_SERVICES
) -> DataFrame:
    """Write every dashboard table for the selected services, and return the union of the five main panels."""
    archive = Archive(spark, data_dir)
    output_dir = new_workspace_path(spark, "dashboard")
    refresh_dashboard(
        spark,
        archive.path("stored_events"),
        archive.path("alert_history"),
        output_dir,
        services,
    )
    return union_result_tables(
        spark,
        output_dir,
        "panel",
        ["kpis", "services", "hosts", "minutes", "alerts"],
        "service_name string, host string, minute_start timestamp, window_start timestamp, events bigint, "
        "total_events bigint, errors bigint, avg_resp_ms double",
    ).select(
        "panel",
        "service_name",
        "host",
        coalesce("minute_start", "window_start").alias("minute_start"),
        coalesce("events", "total_events").alias("events"),
        "errors",
        "avg_resp_ms",
    )


DASHBOARD_REFRESH_JOB_SQL = f"""
WITH picked AS (SELECT * FROM {sql.STORED_EVENTS} WHERE service_name IN {PICKED_SERVICES})
SELECT 'kpis' AS panel, NULL::VARCHAR AS service_name, NULL::VARCHAR AS host, NULL::TIMESTAMP AS minute_start,
       {sql.COUNTS}, avg(latency) AS avg_resp_ms
FROM picked
UNION ALL BY NAME
SELECT 'services' AS panel, service_name, {sql.COUNTS}, {sql.MEAN_LATENCY} AS avg_resp_ms FROM picked GROUP BY service_name
UNION ALL BY NAME (
    SELECT 'hosts' AS panel, service_name, host, {sql.COUNTS} FROM picked WHERE host IS NOT NULL
    GROUP BY service_name, host ORDER BY {sql.NOISY_HOSTS_ORDER} LIMIT 10)
UNION ALL BY NAME SELECT 'minutes' AS panel, * FROM ({_minute_trend_sql("picked")})
UNION ALL BY NAME
SELECT 'alerts' AS panel, service_name, window_start AS minute_start, events, errors, avg_resp_ms FROM {sql.ALERTS}
"""
