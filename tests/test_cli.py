"""Test that each CLI command invokes its job with the correct paths and options."""

import shlex
import signal
import subprocess
import sys
import time
from pathlib import Path

import pytest

from spikewatch import cli
from spikewatch.sources.event_table import read_events
from spikewatch.sources.tables import read_alerts
from tests.samples import at, make_event, make_minute_events, make_record, write_archive


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run_command(command: str) -> str:
        args = cli.parse_arguments(shlex.split(command))
        args.handler(spark, args)
        return capsys.readouterr().out

    return run_command


def test_commands_end_to_end(spark, run, tmp_path):
    new_events = [
        *make_minute_events(0, 2, 10),
        make_event(at(5), ms=900.0, status=500),
        make_event(None),
    ]
    historical_events = make_minute_events(-100, 5, 10, service="search")
    archive = write_archive(
        tmp_path / "archive",
        log_records=list(map(make_record, new_events)),
        stored_events=historical_events,
    )
    records_arg = f"--records {archive}/log_records.parquet"
    logs_arg = f"--input-dir {tmp_path}/logs"
    events_arg = f"--events {tmp_path}/events"
    alerts_arg = f"--alerts {tmp_path}/alerts"

    run(f"publish {records_arg} {logs_arg}")
    run(
        f"monitor {logs_arg} {events_arg} {alerts_arg} --checkpoint {tmp_path}/monitor --error-threshold 0.2 --once"
    )
    assert read_alerts(spark, f"{tmp_path}/alerts").count() == 1
    run(f"import --source {archive}/stored_events.parquet {events_arg}")
    run(f"merge {records_arg} {events_arg} --quarantine {tmp_path}/rejected")
    assert "0 files merged" in run(f"compact {events_arg} --target-mb 64")
    assert read_events(spark, f"{tmp_path}/events").count() == 21

    assert "1 alerts added" in run(
        f"backfill {events_arg} {alerts_arg} --last-date 2025-03-09 --until 2025-03-10T00:00"
    )
    assert "|search " in run(f"alerts incidents {alerts_arg}")
    assert "|shop " not in run(f"events noisy-hosts {events_arg} --services search")
    assert "21 events" in run(
        f"report --parquet-dir {tmp_path}/events --report-out none --k 2"
    )
    run(
        f"dashboard {events_arg} {alerts_arg} --out {tmp_path}/dashboard --services shop --k 2"
    )
    assert spark.read.parquet(f"{tmp_path}/dashboard/kpis").first().total_events == 11

    assert "|20 " in run(f"train {events_arg} --out {tmp_path}/model --k 2")
    scoring_args = f"--out {tmp_path}/scores --checkpoint {tmp_path}/scoring --model-dir {tmp_path}/model"
    run(f"watch anomaly-scores {logs_arg} {scoring_args} --once")
    assert spark.read.parquet(f"{tmp_path}/scores").filter("is_anomaly").count() == 1

    run(f"audit {logs_arg} --out {tmp_path}/audit")
    assert spark.read.parquet(f"{tmp_path}/audit/quarantine").count() == 1
    run(f"hourly {records_arg} --increment first --out {tmp_path}/hourly")
    assert spark.read.parquet(f"{tmp_path}/hourly").first().events == 11
    run(
        f"summarize-latency {events_arg} --out {tmp_path}/latency --first-date 2025-03-10"
    )
    run(f"percentiles --summaries {tmp_path}/latency --out {tmp_path}/percentiles")
    assert spark.read.parquet(f"{tmp_path}/percentiles").count() == 3
    assert "2025-03-09 22:00" in run(f"query hourly_trend --data-dir {archive}")


def test_chain_handles_empty_directory(run, tmp_path):
    assert "nothing to report" in run(f"chain --base-dir {tmp_path}")


def test_monitor_uses_documented_defaults():
    args = cli.parse_arguments(
        shlex.split(
            "monitor --input-dir a --parquet-out b --alerts-out c --checkpoint d"
        )
    )
    assert (
        args.error_threshold,
        args.trigger_seconds,
        args.metrics_seconds,
        args.once,
    ) == (0.30, 2, 10, False)


@pytest.mark.parametrize(
    "command",
    ["", "query unknown --data-dir a", "dashboard --events a --alerts b --out c --k 9"],
)
def test_invalid_arguments_are_rejected_before_spark_starts(command):
    with pytest.raises(SystemExit):
        cli.parse_arguments(shlex.split(command))


def test_repeating_command_exits_cleanly_on_sigint(tmp_path):
    command = f"-u -m spikewatch report --events {tmp_path} --report-out none --repeat-seconds 3"
    popen_kwargs = {
        "stdout": subprocess.PIPE,
        "stderr": subprocess.STDOUT,
        "text": True,
    }
    with subprocess.Popen(
        [sys.executable, *shlex.split(command)],
        cwd=Path(__file__).parents[1],
        **popen_kwargs,
    ) as process:
        try:
            report_lines = (
                line for line in process.stdout if "nothing to report" in line
            )
            assert next(report_lines) and next(report_lines)
            time.sleep(1)
            process.send_signal(signal.SIGINT)
            assert "Run the same command again" in process.communicate(timeout=120)[0]
        finally:
            process.kill()
