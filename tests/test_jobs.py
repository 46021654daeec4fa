"""Test batch job outputs and idempotency."""

import math
from datetime import timezone

import pytest
from py4j.protocol import Py4JJavaError

from spikewatch.jobs import hourly
from spikewatch.jobs.compaction import compact_event_table
from spikewatch.jobs.dashboard import refresh_dashboard
from spikewatch.jobs.hourly import HourlyReport
from spikewatch.jobs.repair import backfill_alerts, merge_records, quarantine_lines
from spikewatch.schemas import ALERT_COLUMNS
from spikewatch.sources.event_table import append_events, read_events
from spikewatch.sources.tables import read_alerts
from tests.samples import (
    make_alert,
    at,
    make_event,
    make_events_df,
    make_log_line,
    make_log_file_rows,
    make_record,
    table,
)
from tests.support import (
    collect_row_counts,
    data_files,
    inject_failure,
    collect_rows,
    capture_scans,
)

MINUTES_PER_DAY = 24 * 60

TRAFFIC = (
    [
        make_event(at(minute), ms=40.0 + minute % 20, host=f"h{minute % 12}")
        for minute in range(80)
    ]
    + [make_event(at(minute), "search", ms=30.0, status=404) for minute in range(30)]
    + [make_event(at(5), level="ERROR", ms=1500.0 + i, status=500) for i in range(20)]
)


@pytest.fixture(scope="module")
def event_table(spark, tmp_path_factory) -> str:
    events_path = str(tmp_path_factory.mktemp("events"))
    append_events(make_events_df(spark, TRAFFIC), events_path)
    return events_path


def list_entry_names(directory) -> set[str]:
    return {path.name for path in directory.iterdir()}


def test_dashboard_refresh_prunes_date_partitions_but_lists_all_services(
    spark, tmp_path
):
    events_path = tmp_path / "two-days"
    append_events(
        make_events_df(spark, [*TRAFFIC, make_event(at(MINUTES_PER_DAY), "tomorrow")]),
        str(events_path),
    )
    for path in (events_path / "date=2025-03-11").rglob("*.parquet"):
        path.write_bytes(b"made-up damage that fails any read")
    with capture_scans(spark, f"{events_path}/date=2025-03-10") as scans:
        refresh_dashboard(
            spark,
            str(events_path),
            f"{tmp_path}/alerts",
            f"{tmp_path}/out",
            last_date=at().date(),
        )
    assert len(set(scans)) == 3
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/service_list")) == [
        ("search", 1),
        ("shop", 2),
        ("tomorrow", 3),
    ]


def test_storing_latency_summary_preserves_earlier_hours(spark, tmp_path):
    for start_minute, event_count in ((0, 90), (60, 5), (60, 10)):
        hourly.store_latency_summaries(
            make_events_df(spark, [make_event(at(start_minute))] * event_count),
            str(tmp_path),
        )
    summaries_df = hourly.read_latency_summaries(spark, str(tmp_path))
    assert sorted(collect_rows(summaries_df, "hour_start", "bands.copies")) == [
        (at(0), [90]),
        (at(60), [10]),
    ]


def test_dashboard_refresh_overwrites_all_tables(spark, event_table, tmp_path):
    def read_panel(name: str, *columns: str) -> list[tuple]:
        return collect_rows(spark.read.parquet(f"{tmp_path}/out/{name}"), *columns)

    table(
        spark,
        "alert_history",
        [make_alert(0, "search"), make_alert(7, None), make_alert(3)],
    ).write.parquet(f"{tmp_path}/alerts")
    refresh_dashboard(
        spark, event_table, f"{tmp_path}/alerts", f"{tmp_path}/out", ["shop"], k=2
    )
    assert read_panel("kpis") == [pytest.approx((100, 20, 0.2, 341.5, 1518.01))]
    assert read_panel("services") == [("shop", 100, 20, 341.5, 1518.01, 0.2)]
    assert read_panel("service_list") == [("search", 1), ("shop", 2)]
    assert read_panel("clusters", "row_count", "is_outlier") == [
        (20, True),
        (80, False),
    ]
    assert read_panel("anomalies", "response_time_ms") == [
        (1519.0 - i,) for i in range(15)
    ]
    assert sorted(read_panel("density", "cluster", "bucket_ms", "events")) == [
        (0, 0, 40),
        (0, 50, 40),
        (1, 1500, 20),
    ]
    assert read_panel("alerts", "window_start") == [(at(7),), (at(3),), (at(0),)]
    assert (
        len(read_panel("alerts")[0]) == len(ALERT_COLUMNS)
        and len(read_panel("minutes")) == 80
    )

    refresh_dashboard(
        spark, f"{tmp_path}/missing", f"{tmp_path}/missing", f"{tmp_path}/out"
    )
    panels = {name: read_panel(name) for name in list_entry_names(tmp_path / "out")}
    assert panels.pop("kpis") == [(0, 0, 0.0, None, None)]
    assert len(panels) == 8 and not any(panels.values())


def test_dashboard_fails_on_out_of_range_k_or_corrupt_table(spark, tmp_path):
    with pytest.raises(ValueError, match="from 2 to 6"):
        refresh_dashboard(spark, "events", "alerts", "out", k=7)
    (tmp_path / "alerts.parquet").write_text("made-up damage")
    with pytest.raises(Py4JJavaError):
        refresh_dashboard(
            spark,
            f"{tmp_path}/missing",
            f"{tmp_path}/alerts.parquet",
            f"{tmp_path}/out",
        )


def test_increment_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    report = HourlyReport(spark, str(tmp_path))
    report.apply(
        make_events_df(
            spark,
            [
                make_event(at(-MINUTES_PER_DAY)),
                make_event(ms=0.004),
                make_event(ms=0.004),
            ],
        ),
        "history",
    )
    previous_day_files = data_files(tmp_path / "date=2025-03-09")
    increment_df = make_events_df(
        spark,
        [
            make_event(ms=0.007),
            make_event(at(60), ms=None),
            make_event(service=""),
            make_event(None),
        ],
    )
    with inject_failure(hourly, "replace_partitions", after_calls=1):
        report.apply(increment_df, "fresh")
    for _ in range(2):
        report.apply(increment_df, "fresh")
        assert sorted(
            collect_rows(
                report.outcome_of("fresh"), "hour", "events", "avg_resp_ms", "outcome"
            )
        ) == [
            ("2025-03-09 00:00", 1, 10.0, "kept"),
            ("2025-03-10 00:00", 3, 0.01, "updated"),
            ("2025-03-10 01:00", 1, None, "inserted"),
        ]
    assert data_files(tmp_path / "date=2025-03-09") == previous_day_files


def test_merge_inserts_only_new_events_and_is_idempotent(spark, tmp_path):
    events_path = tmp_path / "events"
    quarantine_path = tmp_path / "quarantine"
    append_events(
        make_events_df(
            spark, [make_event(), make_event(), make_event(service="other")]
        ),
        str(events_path),
    )
    files_before = data_files(events_path)
    replayed_records = [
        make_record(make_event(), timestamp="2025-03-10 00:00:00"),
        *[make_record(make_event(at(1)))] * 2,
        *[make_record(make_event(None))] * 2,
    ]
    merge_records(
        table(spark, "log_records", replayed_records),
        str(events_path),
        str(quarantine_path),
    )
    files_after = data_files(events_path)
    assert files_before < files_after and [
        path.parts[1] for path in files_after - files_before
    ] == ["service_name=shop"]

    merge_records(
        table(spark, "log_records", replayed_records),
        str(events_path),
        str(quarantine_path),
    )
    assert (
        data_files(events_path) == files_after
        and read_events(spark, str(events_path)).count() == 4
    )
    assert (
        collect_rows(spark.read.parquet(str(quarantine_path)), "reason")
        == [("bad_timestamp",)] * 2
    )


def test_backfill_preserves_existing_alerts_and_inserts_missing_alerts_once(
    spark, tmp_path
):
    alerts_path = f"{tmp_path}/alerts"
    existing_df = table(
        spark, "alert_history", [make_alert(0), make_alert(0), make_alert(0, None)]
    )
    existing_df.write.parquet(alerts_path)
    events_df = make_events_df(
        spark,
        [
            make_event(at(minute), service, "ERROR")
            for minute in range(3)
            for service in ("shop", None)
        ],
    )

    inserted_df = backfill_alerts(
        events_df, alerts_path, until=at(2).replace(tzinfo=timezone.utc)
    )
    assert set(collect_rows(inserted_df, "window_start", "service_name")) == {
        (at(1), "shop"),
        (at(1), None),
    }
    assert backfill_alerts(events_df, alerts_path).count() == 2
    assert backfill_alerts(events_df, alerts_path).isEmpty()
    stored_counts = collect_row_counts(read_alerts(spark, alerts_path))
    assert (
        stored_counts.total() == 7 and collect_row_counts(existing_df) < stored_counts
    )


def test_duplicate_malformed_lines_are_each_quarantined_once(spark, tmp_path):
    lines_df = table(
        spark,
        "log_lines",
        make_log_file_rows("a.jsonl", ["junk", make_log_line(make_event()), "junk"]),
    )
    for _ in range(2):
        quarantine_lines(lines_df, str(tmp_path))
    assert sorted(
        collect_rows(spark.read.parquet(str(tmp_path)), "line_no", "line")
    ) == [(1, "junk"), (3, "junk")]
