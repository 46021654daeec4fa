"""Test the additional streaming outputs, restarting each query between synthetic log file deliveries."""

from dataclasses import replace
from pathlib import Path

import pytest

from spikewatch.jobs.training import train_model
from spikewatch.jobs.watch import WatchSettings, start_watch
from spikewatch.session import CLUSTER_DEFAULTS, override_settings
from spikewatch.sources.event_table import read_events
from spikewatch.streaming.control import STATE_PARTITIONS_SETTING, supervise
from spikewatch.streaming.hosts import read_silences
from tests.samples import (
    at,
    deliver_log_file,
    make_event,
    make_events_df,
    make_log_line,
    make_minute_events,
    write_archive,
)
from tests.support import delete_last_commit, collect_rows


@pytest.fixture
def settings(tmp_path) -> WatchSettings:
    return WatchSettings(
        "", f"{tmp_path}/raw_logs", f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    )


@pytest.fixture
def watch(spark, settings):
    """Provide a function that delivers a log file, runs a streaming query over all available input, and stops it."""

    def run_stream(output: str, records: list, landed_at=None, **overrides) -> None:
        if records:
            deliver_log_file(settings.input_dir, records, landed_at=landed_at)
        supervise(start_watch(spark, replace(settings, output=output, **overrides)))

    return run_stream


@pytest.fixture
def written(spark, settings):
    return lambda *columns: sorted(
        collect_rows(spark.read.parquet(settings.table), *columns)
    )


def test_window_is_emitted_once_when_watermark_reaches_window_end(watch, written):
    watch("closed-windows", [make_event(at(0), ms=10.0), make_event(at(1, 59.999))])
    watch("closed-windows", [make_event(at(0, 59.999999), ms=20.0), make_event(at(2))])
    watch("closed-windows", [make_event(at(0), ms=1000.0)])
    assert written("window_start", "window_end", "events", "avg_resp_ms") == [
        (at(0), at(1), 2, 15.0)
    ]


def test_restart_resumes_from_cluster_default_state_store(
    spark, watch, written, settings
):
    with override_settings(spark, CLUSTER_DEFAULTS | {STATE_PARTITIONS_SETTING: "2"}):
        watch("closed-windows", [make_event(at(0), ms=10.0)])
        watch("closed-windows", [make_event(at(0), ms=20.0), make_event(at(2))])
    assert written("window_start", "events", "avg_resp_ms") == [(at(0), 2, 15.0)]
    assert any(Path(settings.checkpoint).rglob("*.changelog"))


def test_event_is_counted_in_five_sliding_windows(watch, written):
    watch("rolling-metrics", [make_event(at(0, 30), level="ERROR"), make_event(at(20))])
    assert written("window_start", "window_end") == [
        (at(minute), at(minute + 5)) for minute in range(-4, 1)
    ]


@pytest.mark.parametrize(
    "setting, partitions",
    [("spark.sql.shuffle.partitions", 33), (STATE_PARTITIONS_SETTING, 3)],
)
def test_state_partition_count_follows_config_without_modifying_session(
    spark, settings, setting, partitions
):
    session = spark.newSession()
    session.conf.set(setting, partitions)
    original_conf = session.conf.getAll
    deliver_log_file(settings.input_dir, [make_event()])
    query = start_watch(session, replace(settings, output="closed-windows"))
    supervise(query)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == partitions
    assert session.conf.getAll == original_conf


def test_latency_alert_fires_at_exactly_three_times_profile_mean(
    watch, written, tmp_path
):
    archive = write_archive(
        tmp_path,
        service_profiles=[{"service_name": "shop", "mean_ms": 0.1, "ok_codes": []}],
    )
    events = [
        make_event(at(0), ms=0.3),
        make_event(at(1), ms=0.29),
        make_event(at(2), ms=None),
        make_event(at(9), "unprofiled", ms=9e9),
    ]
    watch("latency-alerts", events, profiles=f"{archive}/service_profiles.parquet")
    assert written("window_start", "timed_events") == [(at(0), 1)]


def test_hosts_are_ranked_per_window_across_micro_batches(watch, written):
    watch(
        "noisy-hosts",
        make_minute_events(1, 2, 2, host="a") + make_minute_events(1, 1, 1, host="b"),
    )
    watch(
        "noisy-hosts",
        make_minute_events(9, 2, 2, host="b") + make_minute_events(11, 0, 1),
    )
    assert written("window_start", "position", "host", "errors") == [
        (at(0), 1, "b", 3),
        (at(0), 2, "a", 2),
    ]


def test_silence_is_reported_on_detection_and_closed_when_host_resumes(
    spark, watch, settings
):
    def ingest_and_read_silences(arrival_time, *hosts) -> list[tuple]:
        watch(
            "silent-hosts",
            [
                make_log_line(make_event(host=host), timestamp="unreadable")
                for host in hosts
            ],
            landed_at=arrival_time,
        )
        return sorted(collect_rows(read_silences(spark, settings.table)))

    assert ingest_and_read_silences(at(0), "gone", "steady", "", None) == []
    assert ingest_and_read_silences(at(10), "steady") == []
    assert ingest_and_read_silences(at(10, 1), None) == [("gone", at(0), None)]
    assert ingest_and_read_silences(at(15), "steady") == [("gone", at(0), None)]
    assert ingest_and_read_silences(at(20), "gone") == [("gone", at(0), at(20))]
    assert spark.read.parquet(settings.table).count() == 2


def test_deduplicates_across_restarts_without_dropping_late_events(
    spark, watch, settings
):
    late_event = make_event(at(-1e6), host=None)
    duplicate_line = make_log_line(
        make_event(at(0)), timestamp="2025-03-10T05:30:00+05:30"
    )
    watch("distinct-events", [make_event(at(0))] * 3 + [make_event(at(1e6))])
    watch("distinct-events", [duplicate_line, late_event, late_event])
    delete_last_commit(settings.checkpoint)
    watch("distinct-events", [])
    watch("distinct-events", [late_event])
    assert sorted(collect_rows(read_events(spark, settings.table), "event_time")) == [
        (at(-1e6),),
        (at(0),),
        (at(1e6),),
    ]


def test_only_events_in_closed_windows_are_reported_as_late(watch, written, settings):
    watch("late-events", ["no event yet"])
    watch("late-events", [make_event(at(3, 30.0009)), make_event(at(-60))])
    watch("late-events", [make_event(at(2, 10)), make_event(at(1, 59))])
    watch("late-events", [make_event(at(0)), make_event(at(2, 20)), make_event(at(30))])
    delete_last_commit(settings.checkpoint)
    watch("late-events", [])
    assert written("event_time", "window_end", "cutoff") == [
        (at(0), at(1), at(2, 30)),
        (at(1, 59), at(2), at(2, 30)),
    ]


def test_scoring_requires_saved_model_and_resumes_after_restart(
    spark, watch, written, tmp_path
):
    model_dir = f"{tmp_path}/model"
    with pytest.raises(FileNotFoundError):
        watch("anomaly-scores", [make_event(ms=55.0)], model_dir=model_dir)
    train_model(
        make_events_df(
            spark, [make_event(ms=50.0)] * 95 + [make_event(ms=1500.0, status=500)] * 5
        ),
        model_dir,
        k=2,
    )
    watch("anomaly-scores", [make_event(ms=None)], model_dir=model_dir)
    watch("anomaly-scores", [make_event(ms=1400.0, status=503)], model_dir=model_dir)
    assert written("response_time_ms", "is_anomaly") == [(55.0, False), (1400.0, True)]


def test_missing_settings_and_unknown_outputs_raise_descriptive_errors(watch):
    with pytest.raises(ValueError, match="needs the setting profiles"):
        watch("latency-alerts", [])
    with pytest.raises(ValueError, match="closed-windows"):
        watch("everything", [])
