"""Test that retention and log archiving never lose, duplicate or delete data. All test data is synthetic."""

import os
from datetime import date, timezone
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from spikewatch import cli
from spikewatch.jobs import log_archive, retention
from spikewatch.jobs.compaction import compact_event_table
from spikewatch.sources.event_table import append_events, read_events
from spikewatch.sources.files import FileSystemClient
from tests.samples import at, make_event, make_events_df
from tests.support import data_files, inject_failure, collect_rows

OLD_DAY = date(2025, 3, 9)
FIRST_KEPT = date(2025, 3, 10)
HISTORY = {
    (OLD_DAY, "a b+c%", "h1", True, 3, 1, 2, 20.0),
    (OLD_DAY, "", None, True, 1, 0, 1, 10.0),
    (FIRST_KEPT, "shop", "h1", False, 1, 0, 1, 10.0),
    (None, None, "h1", False, 1, 0, 0, None),
}
CUTOFF = at(0).replace(tzinfo=timezone.utc)
OLD_LOGS = {
    "a b%.jsonl": b"\xef\xbb\xbf{}\r\n\n\xff torn",
    "b.jsonl": b"x\n" * 2500,
    "c.jsonl": b"x\n" * 2500,
}


@pytest.fixture
def tables(spark, tmp_path) -> tuple[str, str]:
    expired_events = [
        make_event(at(-1), "a b+c%", *row)
        for row in (("ERROR", 30.0), ("INFO", 10.0), ("INFO", float("nan")))
    ]
    rows = [
        *expired_events,
        make_event(at(-1), "", host=None),
        make_event(at(0)),
        make_event(None, None, ms=None),
    ]
    append_events(make_events_df(spark, rows), f"{tmp_path}/events")
    return f"{tmp_path}/events", f"{tmp_path}/summary"


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    for name, content in {**OLD_LOGS, "old.tmp": b"x\n"}.items():
        write_backdated_file(tmp_path / "logs" / name, content, seconds_early=1)
    write_backdated_file(tmp_path / "logs" / "new.jsonl", b"x\n", seconds_early=0)
    return f"{tmp_path}/logs", f"{tmp_path}/archive"


def write_backdated_file(path: Path, content: bytes, seconds_early: int) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (CUTOFF.timestamp() - seconds_early,) * 2)


def test_history_is_consistent_before_during_and_after_purge(spark, tables, tmp_path):
    with inject_failure(FileSystemClient, "rename"):
        retention.summarize_expired(spark, *tables, FIRST_KEPT)
    for expected_count in (2, 1, 0):
        purgeable_files = retention.summarize_expired(
            spark, *tables, FIRST_KEPT
        ).collect()
        assert (
            len(purgeable_files) == expected_count
            and set(collect_rows(retention.read_history(spark, *tables))) == HISTORY
        )
        for row in purgeable_files[:1]:
            Path(unquote(urlparse(row.uri).path)).unlink()
    assert len({path.parts[0] for path in data_files(tmp_path / "summary")}) == 1
    assert read_events(spark, tables[0]).count() == 2


def test_late_event_in_expired_partition_is_counted_once_after_compaction(
    spark, tables
):
    retention.summarize_expired(spark, *tables, FIRST_KEPT)
    append_events(
        make_events_df(spark, [make_event(at(-1), "", ms=30.0, host=None)]), tables[0]
    )
    assert compact_event_table(spark, tables[0]) == 0
    assert retention.summarize_expired(spark, *tables, FIRST_KEPT).count() == 3
    assert set(collect_rows(retention.read_history(spark, *tables))) - HISTORY == {
        (OLD_DAY, "", None, True, 2, 0, 2, 20.0)
    }


def test_summary_with_missing_events_is_not_published(
    spark, tables, tmp_path, monkeypatch
):
    original_totals_per_file = retention._totals_per_file
    monkeypatch.setattr(
        retention,
        "_totals_per_file",
        lambda df: original_totals_per_file(df.filter("is_error = 0")),
    )
    with pytest.raises(RuntimeError, match="not published"):
        retention.summarize_expired(spark, *tables, FIRST_KEPT)
    assert not data_files(tmp_path / "summary")


def test_archiving_old_completed_files_is_lossless_and_idempotent(
    spark, folders, tmp_path
):
    with inject_failure(FileSystemClient, "rename"):
        log_archive.archive_logs(spark, *folders, CUTOFF)
    for _ in range(2):
        assert sorted(
            collect_rows(log_archive.archive_logs(spark, *folders, CUTOFF))
        ) == [(name,) for name in OLD_LOGS]
    restored_logs = {}
    for row in sorted(log_archive.read_archived_lines(spark, folders[1]).collect()):
        restored_logs[row.file_name] = (
            restored_logs.get(row.file_name, b"") + row.content
        )
    assert restored_logs == OLD_LOGS and len(data_files(tmp_path / "logs")) == 5

    write_backdated_file(
        tmp_path / "logs" / "b.jsonl", b"the name again\n", seconds_early=1
    )
    log_archive.archive_logs(spark, *folders, CUTOFF)
    inventory_df = log_archive.build_file_inventory(spark, *folders).filter(
        "file_name = 'b.jsonl'"
    )
    assert sorted(collect_rows(inventory_df, "location", "line_count")) == [
        ("archive", 1),
        ("archive", 2500),
        ("folder", 1),
    ]


def test_archive_with_missing_line_is_not_published(
    spark, folders, tmp_path, monkeypatch
):
    original_numbered_lines = log_archive._numbered_lines
    monkeypatch.setattr(
        log_archive,
        "_numbered_lines",
        lambda *args: original_numbered_lines(*args).filter("line_no != 2"),
    )
    with pytest.raises(RuntimeError, match="not published"):
        log_archive.archive_logs(spark, *folders, CUTOFF)
    assert not data_files(tmp_path / "archive")


def test_archive_path_inside_input_directory_is_rejected(spark, folders):
    with pytest.raises(ValueError, match="outside"):
        log_archive.archive_logs(spark, folders[0], f"{folders[0]}/archive", CUTOFF)


def test_commands_write_purge_lists(spark, tables, folders, tmp_path):
    table_args = f"--events {tables[0]} --summary {tables[1]}"
    for command in (
        f"expire {table_args} --first-kept {FIRST_KEPT} --purge-list {tmp_path}/expired",
        f"history {table_args} --out {tmp_path}/history",
        f"archive-logs --input-dir {folders[0]} --archive {folders[1]} --before 2025-03-10 --purge-list {tmp_path}/old",
    ):
        args = cli.parse_arguments(command.split())
        args.handler(spark, args)
    assert spark.read.text(f"{tmp_path}/expired").count() == 2
    assert set(collect_rows(spark.read.parquet(f"{tmp_path}/history"))) == HISTORY
    assert {name for (name,) in spark.read.text(f"{tmp_path}/old").collect()} == set(
        OLD_LOGS
    )
