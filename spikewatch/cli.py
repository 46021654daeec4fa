"""Command-line interface. Run with ``python -m spikewatch COMMAND`` or through ``spark-submit``."""

import argparse
import signal
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from spikewatch.anomaly.kmeans import CLUSTERS
from spikewatch.anomaly.model import cluster_table
from spikewatch.anomaly.reports import cluster_profile
from spikewatch.jobs.chain import run_chain
from spikewatch.jobs.compaction import TARGET_FILE_BYTES, compact_event_table
from spikewatch.jobs.dashboard import CANDIDATE_K_VALUES, refresh_dashboard
from spikewatch.jobs.hourly import (
    HourlyReport,
    read_latency_summaries,
    store_latency_summaries,
)
from spikewatch.jobs.log_archive import archive_logs
from spikewatch.jobs.monitor import (
    INGEST_SECONDS,
    METRICS_SECONDS,
    MonitorSettings,
    run_monitor,
)
from spikewatch.jobs.repair import backfill_alerts, merge_records, quarantine_lines
from spikewatch.jobs.report import run_report
from spikewatch.jobs.retention import read_history, summarize_expired
from spikewatch.jobs.training import retrain_model, train_model
from spikewatch.jobs.watch import OUTPUTS, WatchSettings, start_watch
from spikewatch.operators import (
    alert_history,
    hosts,
    latency,
    messages,
    spikes,
    summaries,
    trends,
)
from spikewatch.operators.audits import audit_log_files
from spikewatch.operators.enrich import events_from_records
from spikewatch.operators.lateness import ALLOWED_LATENESS_SECONDS
from spikewatch.plans.catalogue import named_queries
from spikewatch.schemas import RECORD_SCHEMA
from spikewatch.session import build_session
from spikewatch.sources.event_table import append_events, read_events
from spikewatch.sources.log_files import publish_records, read_lines
from spikewatch.sources.tables import read_alerts, overwrite_table
from spikewatch.streaming.control import supervise

# Analyses that can be run against a deployment's event and alert tables.
EVENT_ANALYSES = {
    "services": summaries.service_summary,
    "kpis": summaries.kpis,
    "daily-change": summaries.daily_service_change,
    "hourly-trend": trends.hourly_trend,
    "minute-trend": trends.compute_minute_trend,
    "minute-metrics": trends.compute_window_metrics,
    "silences": trends.service_silences,
    "noisy-hosts": hosts.noisy_hosts,
    "host-peers": hosts.host_peer_comparison,
    "active-hosts": hosts.active_hosts,
    "error-messages": messages.find_top_error_messages,
    "latency-outliers": latency.find_zscore_outliers,
    "baseline-spikes": spikes.baseline_spikes,
    "spike-hosts": spikes.spike_hosts,
    "thresholds": spikes.threshold_sweep,
}
ALERT_ANALYSES = {
    "feed": alert_history.alert_feed,
    "incidents": alert_history.group_into_incidents,
    "co-alerting": alert_history.co_alerting_services,
    "detection-delay": alert_history.detection_delay,
}

_MEGABYTE = 1024 * 1024

Option = tuple[tuple[str, ...], dict]
Handler = Callable[[SparkSession, argparse.Namespace], None]

_COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}


def _option(*flags: str, **kwargs) -> Option:
    return flags, kwargs


def _register_command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_INPUT = _option("--input-dir", required=True, help="folder of JSON-lines log files")
_EVENTS = _option(
    "--events", "--parquet-dir", "--parquet-out", required=True, help="event table"
)
_ALERTS = _option("--alerts", "--alerts-out", required=True, help="alert table")
_RECORDS = _option("--records", required=True, help="Parquet table of log records")
_OUT = _option("--out", required=True, help="folder to write")
_RESULT = _option(
    "--out",
    help="write the result to this new folder instead of printing its first rows",
)
_SUMMARY = _option(
    "--summary", required=True, help="daily summary of the expired events"
)
_PURGE_LIST = _option(
    "--purge-list",
    required=True,
    help="new folder for the list of files that may be deleted",
)
_ALLOWANCE = _option(
    "--allowance-seconds",
    type=int,
    default=ALLOWED_LATENESS_SECONDS,
    help="how long a minute stays open",
)
_AHEAD = _option(
    "--max-ahead-seconds",
    type=int,
    help="keep events dated further after their file out of the windows",
)
_REPEAT = _option(
    "--repeat-seconds", type=float, help="run again after this pause, until interrupted"
)
_ONCE = _option(
    "--once", action="store_true", help="take the files that have arrived, then end"
)
_THRESHOLD = _option(
    "--error-threshold",
    type=float,
    default=spikes.ERROR_THRESHOLD,
    help="error rate that alerts",
)
_K = _option("--k", type=int, default=CLUSTERS, help="number of clusters")
_SERVICES = _option("--services", nargs="+", help="default: all")
_DATES = [
    _option("--first-date", type=date.fromisoformat, help="first UTC date to read"),
    _option("--last-date", type=date.fromisoformat, help="last UTC date to read"),
]


def _load_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_events(
        spark, args.events, first_date=args.first_date, last_date=args.last_date
    )


def _load_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(args.records)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(truncate=False)


@_register_command(
    "monitor",
    _INPUT,
    _EVENTS,
    _ALERTS,
    _option(
        "--checkpoint", required=True, help="folder for the checkpoints of all outputs"
    ),
    _option(
        "--quarantine", help="table of rejected lines (default: beside the event table)"
    ),
    _option("--metrics", help="also keep the live metrics in this table"),
    _option(
        "--ledger",
        help="also count each intake's rejected, counted, late and future-dated lines in this folder",
    ),
    _THRESHOLD,
    _ALLOWANCE,
    _AHEAD,
    _option(
        "--trigger-seconds",
        type=float,
        default=INGEST_SECONDS,
        help="between intakes of the event table",
    ),
    _option(
        "--metrics-seconds",
        type=float,
        default=METRICS_SECONDS,
        help="between intakes of metrics and alerts",
    ),
    _option("--files-per-intake", type=int, help="default: 20, or all with --once"),
    _option(
        "--spool",
        action="store_true",
        help="read each file once for all outputs; needs a new checkpoint",
    ),
    _ONCE,
)
def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream log files into the event table, live metrics and error-spike alerts."""
    settings = MonitorSettings(
        args.input_dir,
        args.events,
        args.alerts,
        args.checkpoint,
        quarantine=args.quarantine,
        metrics_table=args.metrics,
        ledger=args.ledger,
        threshold=args.error_threshold,
        allowance_seconds=args.allowance_seconds,
        max_ahead_seconds=args.max_ahead_seconds,
        trigger_seconds=args.trigger_seconds,
        metrics_seconds=args.metrics_seconds,
        files_per_intake=args.files_per_intake,
        once=args.once,
        spool=args.spool,
    )
    print(settings)
    run_monitor(spark, settings)


@_register_command(
    "watch",
    _option("output", choices=OUTPUTS),
    _INPUT,
    _OUT,
    _option("--checkpoint", required=True, help="checkpoint folder of this output"),
    _option("--profiles", help="table of service profiles, for latency-alerts"),
    _option("--model-dir", help="folder of the saved model, for anomaly-scores"),
    _THRESHOLD,
    _ALLOWANCE,
    _AHEAD,
    _option(
        "--trigger-seconds", type=float, default=METRICS_SECONDS, help="between intakes"
    ),
    _option("--files-per-intake", type=int, help="default: all that have arrived"),
    _ONCE,
)
def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream log files into an additional table, alongside the monitor."""
    settings = WatchSettings(
        args.output,
        args.input_dir,
        args.out,
        args.checkpoint,
        profiles=args.profiles,
        model_dir=args.model_dir,
        threshold=args.error_threshold,
        allowance_seconds=args.allowance_seconds,
        max_ahead_seconds=args.max_ahead_seconds,
        files_per_intake=args.files_per_intake,
        every=None if args.once else args.trigger_seconds,
    )
    supervise(start_watch(spark, settings))


@_register_command(
    "report",
    _EVENTS,
    _option("--report-out", required=True, help="folder, or 'none' to only print"),
    _K,
    *_DATES,
    _REPEAT,
)
def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print and write the service summary, noisy hosts, hourly trend and anomalies."""
    run_report(
        spark, args.events, args.report_out, args.k, args.first_date, args.last_date
    )


@_register_command(
    "dashboard",
    _EVENTS,
    _ALERTS,
    _OUT,
    _SERVICES,
    _option(
        "--k",
        type=int,
        default=CLUSTERS,
        choices=CANDIDATE_K_VALUES,
        help="number of clusters",
    ),
    *_DATES,
    _REPEAT,
)
def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard tables."""
    refresh_dashboard(
        spark,
        args.events,
        args.alerts,
        args.out,
        args.services,
        args.k,
        args.first_date,
        args.last_date,
    )


@_register_command("publish", _RECORDS, _INPUT)
def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish log records as JSON-lines files for the monitor."""
    publish_records(_load_records(spark, args), args.input_dir)


@_register_command(
    "chain",
    _option(
        "--base-dir",
        required=True,
        help="holds raw_logs, processed, alerts, checkpoints and reports",
    ),
    _option("--records", help="Parquet table of log records to publish first"),
    _K,
)
def _run_chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish records, ingest all new log files, and refresh the reports."""
    run_chain(
        spark,
        args.base_dir,
        _load_records(spark, args) if args.records else None,
        args.k,
    )


@_register_command(
    "import",
    _option("--source", required=True, help="Parquet events, in any layout"),
    _EVENTS,
)
def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append an export, or a table written by Spark's streaming file sink, to the event table."""
    append_events(read_events(spark, args.source), args.events)


@_register_command(
    "compact",
    _EVENTS,
    _option("--target-mb", type=int, default=TARGET_FILE_BYTES // _MEGABYTE),
    *_DATES,
)
def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the event table's small files."""
    merged_count = compact_event_table(
        spark, args.events, args.target_mb * _MEGABYTE, args.first_date, args.last_date
    )
    print(f"{merged_count} files merged")


@_register_command(
    "expire",
    _EVENTS,
    _SUMMARY,
    _option(
        "--first-kept",
        required=True,
        type=date.fromisoformat,
        help="earlier UTC dates expire",
    ),
    _PURGE_LIST,
)
def _run_expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Summarize expired dates in the event table and list the URIs of the files the summary replaces."""
    summarize_expired(spark, args.events, args.summary, args.first_kept).write.text(
        args.purge_list
    )


@_register_command("history", _EVENTS, _SUMMARY, _RESULT)
def _run_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report daily metrics per service and host across both expired and retained dates."""
    _write_or_show(read_history(spark, args.events, args.summary), args)


@_register_command(
    "archive-logs",
    _INPUT,
    _option(
        "--archive",
        required=True,
        help="folder of the archive, outside the watched one",
    ),
    _option(
        "--before",
        required=True,
        type=_parse_datetime,
        help="archive the files that landed earlier",
    ),
    _PURGE_LIST,
)
def _run_archive_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive old log files, verify the archive, and list the archived file names."""
    archive_logs(spark, args.input_dir, args.archive, args.before).write.text(
        args.purge_list
    )


@_register_command(
    "merge",
    _RECORDS,
    _EVENTS,
    _option("--quarantine", required=True, help="table of rejected records"),
)
def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert events from a replayed feed that are missing from the event table."""
    merge_records(_load_records(spark, args), args.events, args.quarantine)


@_register_command(
    "backfill",
    _EVENTS,
    _ALERTS,
    _THRESHOLD,
    *_DATES,
    _option("--until", type=_parse_datetime, help="skip later minutes"),
)
def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill alerts for error spikes that the monitor missed."""
    new_alerts_df = backfill_alerts(
        _load_events(spark, args), args.alerts, args.error_threshold, args.until
    )
    print(f"{new_alerts_df.count()} alerts added")


@_register_command("audit", _INPUT, _OUT)
def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the status of each log file to OUT/files and its invalid lines to OUT/quarantine."""
    lines_df = read_lines(spark, args.input_dir)
    overwrite_table(audit_log_files(lines_df), f"{args.out}/files")
    quarantine_lines(lines_df, f"{args.out}/quarantine")


@_register_command(
    "hourly",
    _option("--events", help="event table to take the increment from"),
    _option("--records", help="or: Parquet table of log records"),
    _option(
        "--increment", required=True, help="name under which the input counts once"
    ),
    _OUT,
    *_DATES,
)
def _run_hourly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert an incremental batch into the stored hourly report."""
    if bool(args.events) == bool(args.records):
        raise SystemExit("Give either --events or --records.")
    events_df = (
        _load_events(spark, args)
        if args.events
        else events_from_records(_load_records(spark, args))
    )
    HourlyReport(spark, args.out).apply(events_df, args.increment)


@_register_command("summarize-latency", _EVENTS, _OUT, *_DATES)
def _run_summarize_latency(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a mergeable latency summary per service and hour."""
    store_latency_summaries(_load_events(spark, args), args.out)


@_register_command(
    "percentiles",
    _option("--summaries", required=True, help="table written by summarize-latency"),
    _RESULT,
)
def _run_percentiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute hourly, daily and overall latency percentiles using only the stored summaries."""
    _write_or_show(
        latency.rollup_percentiles(read_latency_summaries(spark, args.summaries)), args
    )


@_register_command(
    "train",
    _EVENTS,
    _OUT,
    _K,
    *_DATES,
    _option("--warm", action="store_true", help="refit the saved centres"),
)
def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the anomaly model and save it."""
    events_df = _load_events(spark, args)
    model = (
        retrain_model(events_df, args.out)
        if args.warm
        else train_model(events_df, args.out, args.k)
    )
    cluster_profile(cluster_table(spark, [model])).show(truncate=False)


@_register_command(
    "events",
    _option("analysis", choices=EVENT_ANALYSES),
    _EVENTS,
    _SERVICES,
    *_DATES,
    _RESULT,
)
def _run_analyze_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Analyze the event table, reading only the selected services and dates."""
    events_df = read_events(
        spark, args.events, args.services, args.first_date, args.last_date
    )
    _write_or_show(EVENT_ANALYSES[args.analysis](events_df), args)


@_register_command(
    "alerts", _option("analysis", choices=ALERT_ANALYSES), _ALERTS, _RESULT
)
def _run_analyze_alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Analyze the alert table."""
    _write_or_show(ALERT_ANALYSES[args.analysis](read_alerts(spark, args.alerts)), args)


@_register_command(
    "query",
    _option(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    ),
    _option("--data-dir", required=True, help="archive of recorded tables"),
    _RESULT,
)
def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on an archive."""
    _write_or_show(named_queries()[args.name](spark, args.data_dir), args)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. The result's ``handler`` is the function that runs the selected command."""
    parser = argparse.ArgumentParser(
        prog="spikewatch", description="Service log monitoring on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, repeat_seconds=None)
        for flags, kwargs in options:
            subparser.add_argument(*flags, **kwargs)
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in its own Spark session."""
    args = parse_arguments(argv)
    with build_session(f"spikewatch {args.command}") as spark:
        spark.sparkContext.setLogLevel("WARN")
        # PySpark's SIGINT handler makes reentrant JVM calls. Stopping the session cancels its jobs anyway.
        signal.signal(signal.SIGINT, signal.default_int_handler)
        try:
            args.handler(spark, args)
            while args.repeat_seconds is not None:
                time.sleep(args.repeat_seconds)
                args.handler(spark, args)
        except KeyboardInterrupt:
            raise SystemExit(
                "Interrupted. Run the same command again to resume."
            ) from None
