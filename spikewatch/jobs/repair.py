"""Idempotent backfill jobs for data that the monitor missed."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spikewatch.operators.enrich import filter_valid_events, rejected, validate_records
from spikewatch.operators.json_lines import rejected_lines
from spikewatch.operators.spikes import ERROR_THRESHOLD, error_spikes, events_in_spikes
from spikewatch.operators.trends import compute_window_metrics
from spikewatch.schemas import METRICS_KEY
from spikewatch.sources.event_table import append_events
from spikewatch.sources.known_events import find_new_events
from spikewatch.sources.tables import append_missing, read_alerts


def quarantine_lines(lines: DataFrame, quarantine_table: str) -> None:
    """Append the numbered ``lines`` that are not valid events to the quarantine table."""
    append_missing(rejected_lines(lines), quarantine_table, ["file_name", "line_no"])


def merge_records(records: DataFrame, event_table: str, quarantine_table: str) -> None:
    """Deduplicate a replayed feed and append the events missing from the event table, regardless of lateness.

    Invalid records are written unchanged to ``quarantine_table``, with the rejection reason.
    """
    validated = validate_records(records)
    append_events(
        find_new_events(filter_valid_events(validated), event_table), event_table
    )
    append_missing(
        rejected(validated).select(*records.columns, "reason"),
        quarantine_table,
        records.columns,
    )


def backfill_alerts(
    events: DataFrame,
    alert_table: str,
    threshold: float = ERROR_THRESHOLD,
    until: datetime | None = None,
) -> DataFrame:
    """Append and return alerts for the error spikes in ``events`` whose one-minute window has no alert yet.

    If the monitor is running, set ``until`` earlier than any window it still has open.
    """
    now = datetime.now(timezone.utc)
    metrics = compute_window_metrics(events_in_spikes(events, threshold))
    spikes = error_spikes(metrics, threshold).withColumn("detected_at", lit(now))
    if until:
        spikes = spikes.filter(col("window_end") <= until)
    append_missing(spikes, alert_table, METRICS_KEY)
    return read_alerts(events.sparkSession, alert_table).filter(
        col("detected_at") == now
    )
