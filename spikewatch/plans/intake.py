"""Ingestion queries that parse, validate, publish and merge incoming logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from spikewatch.functions.time import MINUTE
from spikewatch.jobs.monitor import LIVE_FILES_PER_INTAKE, METRICS_SECONDS
from spikewatch.jobs.repair import merge_records, quarantine_lines
from spikewatch.operators import audits
from spikewatch.operators.enrich import enrich
from spikewatch.operators.joins import join_null_safe
from spikewatch.operators.json_lines import decode_lines
from spikewatch.plans import sql_parts as sql
from spikewatch.schemas import (
    EVENT_COLUMNS,
    EVENT_PARTITIONS,
    LOG_FIELDS,
    QUARANTINE_SCHEMA,
)
from spikewatch.scratch import new_workspace_path
from spikewatch.sources.archive import Archive
from spikewatch.sources.event_table import append_events, read_events
from spikewatch.sources.log_files import publish_records, read_records
from spikewatch.sources.tables import read_table

# Maximum ingestion rate of the live monitor's metrics and alert queries with default settings.
LIVE_FILES_PER_MINUTE = LIVE_FILES_PER_INTAKE * MINUTE // METRICS_SECONDS


def decode_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank line of the completed log files, keeping any readable fields."""
    return decode_lines(Archive(spark, data_dir).lines()).select(
        "file_name", "line_no", *LOG_FIELDS, "intact"
    )


DECODE_LOG_LINES_SQL = (
    f"SELECT file_name, line_no, {sql.LOG_FIELDS}, intact FROM {sql.DECODED_LINES}"
)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid log lines to a quarantine table and return that table."""
    quarantine_path = new_workspace_path(spark, "quarantine")
    quarantine_lines(Archive(spark, data_dir).lines(), quarantine_path)
    return read_table(spark, quarantine_path, QUARANTINE_SCHEMA)


QUARANTINE_BAD_LINES_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN NOT is_object THEN 'not_json' WHEN NOT intact THEN 'wrong_type'
            WHEN event_time IS NULL THEN 'bad_timestamp' WHEN coalesce(service_name, '') = '' THEN 'no_service'
       END AS reason,
       line
FROM {sql.DECODED_LINES} WHERE reason IS NOT NULL
"""


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the event time, date and error flag to each incoming record."""
    return enrich(Archive(spark, data_dir).records()).select("batch_id", *EVENT_COLUMNS)


ENRICH_EVENTS_SQL = (
    f"SELECT batch_id, {sql.LOG_FIELDS}, event_time, date, is_error FROM {sql.RECORDS}"
)


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate log files and orphaned staging files that were never ingested."""
    return audits.audit_log_files(Archive(spark, data_dir).lines())


LOG_FILE_AUDIT_SQL = r"""
WITH files AS (
    SELECT file_name, count(*) AS line_count, list(line ORDER BY line_no) AS content,
           ends_with(file_name, '.jsonl') AS finished
    FROM log_lines GROUP BY file_name),
copies AS (
    SELECT *, CASE WHEN finished THEN nullif(min(file_name) OVER (PARTITION BY finished, content), file_name)
                   ELSE (SELECT twin.file_name FROM files twin
                         WHERE twin.finished AND twin.file_name = regexp_replace(files.file_name, '\.tmp$', '.jsonl'))
              END AS copy_of
    FROM files)
SELECT file_name, line_count,
       CASE WHEN finished THEN if(copy_of IS NULL, 'ok', 'resent') ELSE if(copy_of IS NULL, 'orphan', 'staged')
       END AS status,
       copy_of
FROM copies
"""


def log_intake_backlog(
    spark: SparkSession, data_dir: str, files_per_minute: int = LIVE_FILES_PER_MINUTE
) -> DataFrame:
    """Compute per-minute file arrivals and backlog to show when the ingestion rate limit delays alerts."""
    return audits.compute_ingestion_backlog(
        Archive(spark, data_dir).lines(), files_per_minute
    )


LOG_INTAKE_BACKLOG_SQL = f"""
WITH files AS (
    SELECT date_trunc('minute', make_timestamp(epoch_us(min(landed_at)))) AS minute_start, count(*) AS lines,
           sum(strlen(line) + 1) AS bytes
    FROM log_lines WHERE ends_with(file_name, '.jsonl') GROUP BY file_name),
spine AS (
    SELECT DISTINCT minute_start + to_minutes(unnest(range(longest_drain + 1))) AS minute_start
    FROM (SELECT minute_start, count(*) OVER () // {LIVE_FILES_PER_MINUTE} AS longest_drain FROM files)),
minutes AS (
    SELECT minute_start, count(lines) AS files, CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines,
           CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
    FROM spine LEFT JOIN files USING (minute_start) GROUP BY minute_start),
stretches AS (
    SELECT now.*, sum(past.files) OVER (PARTITION BY now.minute_start ORDER BY past.minute_start DESC)
           - {LIVE_FILES_PER_MINUTE} * (date_diff('minute', past.minute_start, now.minute_start) + 1) AS excess
    FROM minutes now JOIN minutes past ON past.minute_start <= now.minute_start),
backlog AS (
    SELECT minute_start, files, lines, bytes, CAST(greatest(max(excess), 0) AS BIGINT) AS waiting_files
    FROM stretches GROUP BY ALL)
SELECT * FROM backlog QUALIFY files > 0 OR lag(waiting_files) OVER (ORDER BY minute_start) > 0
"""


def required_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with missing or invalid required fields for each service."""
    return audits.audit_required_fields(Archive(spark, data_dir).records())


REQUIRED_FIELD_AUDIT_SQL = f"""
SELECT service_name, count(*) AS records, count(*) - count(event_time) AS bad_timestamp,
       count(*) - count(*) FILTER (known_level) AS bad_level, count(*) - count(latency) AS bad_latency,
       count(*) - count(status_code) AS bad_status, count(*) - count(nullif(host, '')) AS bad_host,
       count(*) FILTER (event_time IS NOT NULL AND known_level AND latency IS NOT NULL AND status_code IS NOT NULL
                        AND host <> '' AND service_name <> '') AS clean_records
FROM (SELECT *, log_level IN ('INFO', 'WARN', 'ERROR', 'CRITICAL') AS known_level FROM {sql.RECORDS})
GROUP BY service_name
"""


def publish_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incoming records as JSON Lines files and read them back."""
    log_dir = new_workspace_path(spark, "raw_logs")
    publish_records(Archive(spark, data_dir).records(), log_dir)
    return read_records(spark, log_dir)


PUBLISH_LOG_FILES_SQL = f"SELECT {sql.LOG_FIELDS} FROM log_records"


def merge_replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming records into a table of historical events and count rows per partition before and after."""
    archive = Archive(spark, data_dir)
    workspace = new_workspace_path(spark, "merge")
    table_path = f"{workspace}/processed"
    append_events(archive.events(), table_path)
    merge_records(archive.records(), table_path, f"{workspace}/quarantine")
    counts_before = (
        archive.events().groupBy(*EVENT_PARTITIONS).agg(count("*").alias("rows_before"))
    )
    counts_after = (
        read_events(spark, table_path)
        .groupBy(*EVENT_PARTITIONS)
        .agg(count("*").alias("rows_after"))
    )
    return (
        join_null_safe(counts_after, counts_before, EVENT_PARTITIONS, "left")
        .fillna(0, ["rows_before"])
        .withColumn("rows_added", col("rows_after") - col("rows_before"))
        .select(*EVENT_PARTITIONS, "rows_before", "rows_added", "rows_after")
    )


_IDENTITY = "date, event_time, service_name, log_level, message, response_time_ms, status_code, host"
MERGE_REPLAYED_EVENTS_SQL = f"""
SELECT date, service_name, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after
FROM (
    SELECT date, service_name, false AS added FROM {sql.STORED_EVENTS}
    UNION ALL
    SELECT date, service_name, true
    FROM (SELECT {_IDENTITY} FROM {sql.RECORD_EVENTS} EXCEPT SELECT {_IDENTITY} FROM {sql.STORED_EVENTS}))
GROUP BY date, service_name
"""


def repeated_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events inflate each service's daily event and error counts."""
    return audits.audit_duplicates(Archive(spark, data_dir).events())


REPEATED_EVENT_AUDIT_SQL = f"""
SELECT date, service_name, count(*) AS events, count(*) FILTER (copy > 1) AS repeated_events, {sql.ERRORS} AS errors,
       count(*) FILTER (copy > 1 AND is_error = 1) AS repeated_errors, max(copy) AS most_copies
FROM (SELECT *, row_number() OVER (PARTITION BY {_IDENTITY}) AS copy FROM {sql.STORED_EVENTS})
GROUP BY date, service_name
"""
