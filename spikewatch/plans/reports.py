"""Standard reports over historical events."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from spikewatch.jobs import report
from spikewatch.jobs.hourly import HourlyReport
from spikewatch.operators import hosts, summaries, trends
from spikewatch.operators.enrich import events_from_records
from spikewatch.plans import sql_parts as sql
from spikewatch.scratch import new_workspace_path
from spikewatch.sources.archive import Archive
from spikewatch.sources.event_table import append_events
from spikewatch.sources.tables import read_table


def service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and error counts and mean and p99 latency per service, highest error rate first."""
    return summaries.service_summary(Archive(spark, data_dir).events())


SERVICE_SUMMARY_SQL = f"""
SELECT service_name, count(*) AS total_events, {sql.ERRORS} AS errors, {sql.MEAN_LATENCY} AS avg_resp_ms,
       {sql.OBSERVED_P99} AS p99_resp_ms, {sql.ERROR_RATE} AS error_rate
FROM {sql.STORED_EVENTS} GROUP BY service_name ORDER BY error_rate DESC, service_name NULLS FIRST
"""


def noisy_hosts_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (host, service) pairs by error count."""
    return hosts.noisy_hosts(Archive(spark, data_dir).events())


NOISY_HOSTS_TOP10_SQL = f"""
SELECT host, service_name, {sql.COUNTS}
FROM {sql.STORED_EVENTS} GROUP BY host, service_name ORDER BY {sql.NOISY_HOSTS_ORDER} LIMIT 10
"""


def hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, error count and mean latency per hour."""
    return trends.hourly_trend(Archive(spark, data_dir).events())


HOURLY_TREND_SQL = f"""
SELECT hour, {sql.COUNTS}, {sql.MEAN_LATENCY} AS avg_resp_ms FROM {sql.STORED_EVENTS} GROUP BY hour ORDER BY hour NULLS FIRST
"""


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the monitor's per-minute service metrics, including late events."""
    return trends.compute_window_metrics(Archive(spark, data_dir).events())


WINDOW_METRICS_SQL = f"""
SELECT window_start, {sql.WINDOW_END}, service_name, {sql.MINUTE_METRICS}
FROM {sql.STORED_EVENTS} WHERE event_time IS NOT NULL GROUP BY window_start, service_name
"""


def union_result_tables(
    spark: SparkSession, folder: str, label: str, tables: list[str], schema: str
) -> DataFrame:
    """Union the result tables, with each table's name in the ``label`` column. Missing columns are null."""
    dfs = [
        read_table(spark, f"{folder}/{name}", schema).select(
            lit(name).alias(label), "*"
        )
        for name in tables
    ]
    return reduce(DataFrame.union, dfs)


def batch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical events into an event table, run the report job and union its three reports."""
    workspace = new_workspace_path(spark, "report")
    append_events(Archive(spark, data_dir).events(), f"{workspace}/processed")
    report.run_report(spark, f"{workspace}/processed", f"{workspace}/reports")
    combined_reports = union_result_tables(
        spark,
        f"{workspace}/reports",
        "report",
        [report.SERVICE_SUMMARY, report.NOISY_HOSTS, report.HOURLY_TREND],
        "service_name string, host string, hour string, events bigint, total_events bigint, errors bigint, "
        "avg_resp_ms double, error_rate double",
    )
    return combined_reports.withColumn(
        "events", coalesce("events", "total_events")
    ).drop("total_events")


BATCH_REPORT_JOB_SQL = f"""
SELECT 'q1_service_summary' AS report, service_name, NULL::VARCHAR AS host, NULL::VARCHAR AS hour,
       total_events AS events, errors, avg_resp_ms, error_rate
FROM ({SERVICE_SUMMARY_SQL})
UNION ALL BY NAME SELECT 'q2_noisy_hosts' AS report, * FROM ({NOISY_HOSTS_TOP10_SQL})
UNION ALL BY NAME SELECT 'q3_hourly_trend' AS report, * FROM ({HOURLY_TREND_SQL})
"""


def incremental_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly report from historical events, upsert incoming records and return each row's outcome."""
    archive = Archive(spark, data_dir)
    hourly_report = HourlyReport(spark, new_workspace_path(spark, "hourly"))
    hourly_report.apply(archive.events(), "history")
    hourly_report.apply(events_from_records(archive.records()), "fresh")
    return hourly_report.outcome_of("fresh")


INCREMENTAL_HOURLY_REPORT_SQL = f"""
SELECT hour, service_name, {sql.COUNTS}, {sql.MEAN_LATENCY} AS avg_resp_ms,
       CASE WHEN NOT bool_or(fresh) THEN 'kept' WHEN bool_and(fresh) THEN 'inserted' ELSE 'updated' END AS outcome
FROM (
    SELECT hour, service_name, is_error, latency, false AS fresh FROM {sql.STORED_EVENTS}
    UNION ALL SELECT hour, service_name, is_error, latency, true FROM {sql.RECORDS})
WHERE hour IS NOT NULL AND service_name <> '' GROUP BY hour, service_name
"""
