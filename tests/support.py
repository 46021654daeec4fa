"""Test helpers for creating a SparkSession and comparing Spark results with DuckDB."""

import io
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from spikewatch.session import build_session

TABLES = (
    "stored_events",
    "log_records",
    "misdated_records",
    "log_lines",
    "alert_history",
    "service_profiles",
)

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start the test SparkSession.

    The session time zone is far from UTC and has a DST transition within the sample data,
    to verify that results do not depend on it.
    """
    spark = build_session(
        "spikewatch-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "4g",
            # Each test compiles new code and runs it on few rows, so the optimizing JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def inject_failure(owner: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a function to raise after ``after_calls`` calls, and assert that the block fails with that error."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise InjectedFailure("planned outage")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, call_or_fail):
        with pytest.raises(
            (InjectedFailure, StreamingQueryException), match="planned outage"
        ):
            yield


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete a checkpoint's latest commit to simulate a crash just before the last batch was committed."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def capture_scans(spark: SparkSession, folder: str) -> Iterator[list[str]]:
    """Capture the read schema of each query in the block that scans ``folder``, directly or through a cache.

    The yielded list is populated when the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    read_schemas = []

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    first_execution_id = (
        max((execution.executionId() for execution in list_executions()), default=-1)
        + 1
    )
    yield read_schemas
    scan_pattern = rf"Scan parquet \n(?:.+\n)*?Location: .*{re.escape(Path(folder).name)}.*\n(?:.+\n)*?ReadSchema: (.*)"
    for execution in list_executions():
        if execution.executionId() >= first_execution_id and (
            match := re.search(scan_pattern, execution.physicalPlanDescription())
        ):
            read_schemas.append(match[1])


def tasks_per_stage(spark: SparkSession, job_group: str) -> list[int]:
    """Return the task count of each stage in a job group. A streaming query's job group is its run ID."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return [info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info]


def data_files(folder: Path) -> set[Path]:
    """Return the relative paths of files under ``folder``, excluding hidden and metadata paths that readers skip."""
    files = (path.relative_to(folder) for path in folder.rglob("*") if path.is_file())
    return {
        path
        for path in files
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    return [
        tuple(
            (
                value.astimezone(timezone.utc).replace(tzinfo=None)
                if isinstance(value, datetime)
                else value
            )
            for value in row
        )
        for row in (df.select(*columns) if columns else df).collect()
    ]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, treating NaN values as equal."""
    return Counter(
        tuple(_normalize_nan(value) for value in row)
        for row in collect_rows(df, *columns)
    )


def _normalize_nan(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(row: tuple) -> tuple:
    """Order by non-float values first, so that floating-point error cannot reorder distinct rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return _normalize_nan(left) == _normalize_nan(right) or math.isclose(
            left, right, rel_tol=1e-9, abs_tol=1e-9
        )
    return left == right


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, comparing floats within a tolerance and all other values exactly."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def open_archive(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the archive tables registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: Path | str, ordered: bool = False
) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as DuckDB returns for ``sql``."""
    with open_archive(data_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result_df.dtypes
        ]
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_same_rows(collect_rows(result_df), expected.fetchall(), ordered)
