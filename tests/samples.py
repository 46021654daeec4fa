"""Builders for small test tables. All log records and malformed lines are synthetic."""

import json
import math
import os
import random
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spikewatch.operators.enrich import restore_events
from spikewatch.schemas import (
    ALERT_SCHEMA,
    LINE_SCHEMA,
    LOG_FIELDS,
    PROFILE_SCHEMA,
    RECORD_SCHEMA,
)

START = datetime(2025, 3, 10)

SCHEMAS = {
    "stored_events": (
        "event_time timestamp, service_name string, log_level string, message string, "
        "response_time_ms double, status_code int, host string"
    ),
    "log_records": RECORD_SCHEMA,
    "misdated_records": RECORD_SCHEMA,
    "log_lines": LINE_SCHEMA,
    "alert_history": ALERT_SCHEMA,
    "service_profiles": PROFILE_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return a naive UTC datetime at the given offset from :data:`START`."""
    return START + timedelta(minutes=minutes, seconds=seconds)


def make_event(
    event_time: datetime | None = START,
    service="shop",
    level="INFO",
    ms=10.0,
    status=200,
    host="h1",
    message="ok",
):
    return {
        "event_time": event_time,
        "service_name": service,
        "log_level": level,
        "message": message,
        "response_time_ms": ms,
        "status_code": status,
        "host": host,
    }


def make_minute_events(
    minute: int, error_count: int, event_count: int, **fields
) -> list[dict]:
    """Build ``event_count`` events in one minute, of which the first ``error_count`` are errors."""
    levels = ["ERROR"] * error_count + ["INFO"] * (event_count - error_count)
    return [
        make_event(at(minute, index / 1000), level=level, **fields)
        for index, level in enumerate(levels)
    ]


def make_record(source: dict, received_at: datetime | None = None, **changes) -> dict:
    """Build the raw record that a producer sends for the event ``source``."""
    event_time = source["event_time"]
    ingest_metadata = {"batch_id": 1, "received_at": received_at or event_time or START}
    return (
        source
        | ingest_metadata
        | {"timestamp": event_time and f"{event_time.isoformat()}+00:00"}
        | changes
    )


def make_log_line(source: dict, **changes) -> str:
    """Serialize the event ``source`` as a JSON log line."""
    fields = make_record(source)
    return json.dumps({name: fields[name] for name in LOG_FIELDS} | changes)


def make_log_file_rows(
    file_name: str, lines: list[str], landed_at: datetime = START
) -> list[dict]:
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "landed_at": landed_at,
            "line": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def deliver_log_file(
    input_dir: str,
    content: list[dict | str],
    suffix: str = ".jsonl",
    landed_at: datetime | None = None,
) -> str:
    """Atomically add a file of events and raw lines to a watched directory, like a producer, and return its name."""
    file_name = f"log_{uuid.uuid4().hex}{suffix}"
    temp_path = Path(input_dir, f".{file_name}")
    temp_path.parent.mkdir(exist_ok=True)
    temp_path.write_text(
        "".join(
            f"{item if isinstance(item, str) else make_log_line(item)}\n"
            for item in content
        )
    )
    if landed_at:
        os.utime(temp_path, (landed_at.replace(tzinfo=timezone.utc).timestamp(),) * 2)
    temp_path.rename(Path(input_dir, file_name))
    return file_name


def make_alert(
    minute: int, service="shop", event_count=10, error_count=5, delay_seconds=70.0
) -> dict:
    return {
        "alert_type": "error_spike",
        "window_start": at(minute),
        "window_end": at(minute + 1),
        "service_name": service,
        "events": event_count,
        "errors": error_count,
        "error_rate": round(error_count / event_count, 4),
        "detected_at": at(minute + 1, delay_seconds),
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of the archive table ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of events with the full event table schema."""
    return restore_events(table(spark, "stored_events", rows))


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write an archive with a directory of two Parquet files per table. Omitted tables are written empty."""
    for name in SCHEMAS:
        (archive_dir / f"{name}.parquet").mkdir(parents=True)
        for part in (0, 1):
            arrow_table = make_arrow_table(name, tables.get(name, [])[part::2])
            pq.write_table(
                arrow_table, archive_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(archive_dir)


_SERVICES = [
    *["edge-router"] * 8,
    *[
        "ledger-core",
        "mail-spooler",
        "Ledger-Core",
        "ledger-core ",
        "007",
        "a/b=c%20",
        "ゲート",
        "\U0001f600",
        "～",
    ],
    *[None, "", "__HIVE_DEFAULT_PARTITION__", "__OTHER__", "long" * 80],
]
_LEVELS = [
    "INFO",
    "INFO",
    "INFO",
    "WARN",
    "ERROR",
    "ERROR",
    "CRITICAL",
    "critical",
    "ERROR ",
    None,
]
_MESSAGES = [
    "ok",
    "lane 12 of 345 shut",
    "lane 7 of 8 shut\n\tat Gate.java:41",
    'say "hi"\t\\',
    "٣ ü {}",
    "",
    None,
]
_STATUSES = [200, 200, 200, 204, 404, 500, 503, 0, None]
_HOSTS = ["h1", "h1", "h1", "h2", "H2", "pool-1", "", None]
_DAMAGED_LINES = [
    "",
    " \t",
    "plain text",
    '{"timestamp": "2025-03-',
    "[1]",
    "42",
    "null",
    "{}",
    '{"a": 1} {"a": 2}',
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, ties, unusual names and timestamps on minute boundaries."""
    rng = random.Random(seed)

    def random_timestamp(start_minute: int, minutes: int) -> datetime:
        return at(
            start_minute + rng.randrange(minutes),
            rng.choice([0, 59.999999, rng.randrange(60_000) / 1000]),
        )

    def random_event(event_time: datetime | None) -> dict:
        valid_latencies = [rng.randrange(20_000) / 100] * 20 + [
            rng.randrange(2_000_000) / 100
        ]
        ms = rng.choice(
            [*valid_latencies, 0.0, -1.0, 3000.0, None, math.nan, math.inf, -math.inf]
        )
        service, level, status, host, message = map(
            rng.choice, (_SERVICES, _LEVELS, _STATUSES, _HOSTS, _MESSAGES)
        )
        return make_event(event_time, service, level, ms, status, host, message)

    def random_record(received_at: datetime) -> dict:
        event_time = received_at - timedelta(
            seconds=rng.choice([0, 0, 0, 1.5, 30, 60, 61, 150, 4000, 100_000, -40])
        )
        local_time = event_time.replace(tzinfo=timezone.utc).astimezone(
            timezone(timedelta(hours=5, minutes=30))
        )
        valid_timestamps = [
            f"{event_time.isoformat()}+00:00",
            f"{event_time.isoformat()}Z",
            event_time.isoformat(" "),
            local_time.isoformat(),
        ]
        raw_timestamp = rng.choice(
            [
                *valid_timestamps * 8,
                None,
                "",
                "soon",
                "2025-02-30T10:00:00Z",
                "11/03/2025 23:04:37",
                "2025",
            ]
        )
        return make_record(
            random_event(event_time),
            received_at,
            batch_id=rng.randrange(50),
            timestamp=raw_timestamp,
        )

    def random_line(landed_at: datetime) -> str:
        record = random_record(landed_at)
        fields = {
            name: record[name]
            for name in rng.sample(LOG_FIELDS, rng.choice([7, 7, 7, 6]))
        }
        if not math.isfinite(fields.get("response_time_ms") or 0):
            fields["response_time_ms"] = rng.choice(["slow", "12.5", [1], 7])
        fields |= rng.choice(
            [{}] * 12
            + [{"status_code": 200.0}, {"extra": {"host": "inner"}}, {"message": [1]}]
        )
        return rng.choice(
            [json.dumps(fields, ensure_ascii=rng.random() < 0.5)] * 60 + _DAMAGED_LINES
        )

    base_minute = 2 * 24 * 60 - 20
    records = [random_record(random_timestamp(base_minute, 40)) for _ in range(700)]
    records += [
        random_record(random_timestamp(base_minute, 40)) | {"host": f"rare-{i % 8}"}
        for i in range(24)
    ]
    stored_events = [
        random_event(random_timestamp(start_minute, 25))
        for start_minute in (-3000, -10, 70, 1430)
        for _ in range(300)
    ]
    stored_events += (
        [random_event(None) for _ in range(20)]
        + [dict.fromkeys(make_event())] * 2
        + records[:30]
    )

    line_rows = []
    for i in range(40):
        landed_at = random_timestamp(base_minute, 40)
        lines = [random_line(landed_at) for _ in range(rng.randrange(1, 30))]
        suffixes = rng.choice(
            [[".jsonl"]] * 4
            + [[".tmp"], [".jsonl", ".tmp"], [".jsonl", "b.jsonl"], [".gz"]]
        )
        line_rows += [
            row
            for suffix in suffixes
            for row in make_log_file_rows(f"log_{i}{suffix}", lines, landed_at)
        ]
    for i in range(400):
        line_rows += make_log_file_rows(
            f"burst_{i}.jsonl",
            [random_line(at(base_minute + 5))],
            at(base_minute + 5 + i // 300),
        )

    alerts = [
        make_alert(
            rng.randrange(-10, 15),
            rng.choice(_SERVICES),
            10,
            rng.randrange(3, 11),
            rng.choice([70, 130, -5]),
        )
        for _ in range(150)
    ]
    profiles = [
        {"service_name": "edge-router", "mean_ms": 40.0, "ok_codes": [200, 200, None]},
        {"service_name": "ledger-core", "mean_ms": 0.0, "ok_codes": []},
        {"service_name": "mail-spooler", "mean_ms": math.nan, "ok_codes": [404]},
        {"service_name": "retired", "mean_ms": 5.0, "ok_codes": [200]},
    ]
    future_records = [
        make_record(make_event(at(base_minute, seconds)), at(base_minute))
        for seconds in (60, 60.000001, 4000, 1e9)
    ]
    tables = {
        "stored_events": stored_events + stored_events[:40],
        "log_records": records + records[:40],
        "log_lines": line_rows,
        "alert_history": alerts + alerts[:5],
        "service_profiles": profiles,
        "misdated_records": records + future_records,
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
