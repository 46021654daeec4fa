"""Test that sketch-based estimates stay within their documented error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from spikewatch.jobs.hourly import read_latency_summaries, store_latency_summaries
from spikewatch.operators.latency import rollup_percentiles
from spikewatch.operators.trends import compute_window_metrics
from spikewatch.plans.services import active_hosts_approx, latency_percentile_rollup
from spikewatch.sources.archive import Archive
from tests.samples import at, make_event, make_events_df
from tests.support import collect_rows

ARCHIVES = pytest.mark.parametrize("archive", ["sample_archive", "hostile_archive"])


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def make_busy_minute_df(spark, event_count: int):
    columns = {
        "event_time": timestamp_seconds(lit(0)),
        "service_name": lit("shop"),
        "is_error": col("id") % 2,
    }
    return spark.range(event_count).withColumns(columns)


@ARCHIVES
def test_approx_host_counts_are_within_tolerance_with_no_false_zeros(
    spark, request, archive
):
    data_dir = request.getfixturevalue(archive)
    groups = defaultdict(list)
    events_df = (
        Archive(spark, data_dir)
        .events()
        .select("service_name", "event_time", "host", "is_error")
        .dropna()
    )
    for service, event_time, host, is_error in collect_rows(events_df):
        groups[service, truncate_to_hour(event_time)].append((host, is_error))

    estimates = collect_rows(active_hosts_approx(spark, data_dir))
    assert len(estimates) == len(groups)
    for service, hour, event_count, *approx_counts in estimates:
        group = groups[service, hour]
        exact_counts = len({host for host, _ in group}), len(
            {host for host, is_error in group if is_error}
        )
        assert event_count == len(group)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


@ARCHIVES
def test_rolled_up_percentiles_are_within_one_percent(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    groups = defaultdict(list)
    events_df = (
        Archive(spark, data_dir)
        .events()
        .select("service_name", "event_time", "response_time_ms")
        .dropna()
    )
    for service, event_time, ms in collect_rows(events_df):
        periods = [
            ("hour", truncate_to_hour(event_time)),
            ("day", truncate_to_hour(event_time).replace(hour=0)),
            ("all", None),
        ]
        for period in periods if math.isfinite(ms) else []:
            groups[(service, *period)].append(ms)

    rollup = collect_rows(latency_percentile_rollup(spark, data_dir))
    assert len(rollup) == len(groups)
    for service, grain, period_start, timed_events, *estimates in rollup:
        latencies = groups[service, grain, period_start]
        assert timed_events == len(latencies)
        assert estimates == pytest.approx(
            np.percentile(latencies, [50, 95, 99], method="inverted_cdf"), rel=0.01
        )


def test_daily_summaries_are_stored_idempotently_and_merged_in_rollup(spark, tmp_path):
    monday_df = make_events_df(spark, [make_event(at(5), ms=10.0)] * 90)
    tuesday_df = make_events_df(spark, [make_event(at(24 * 60), ms=500.0)] * 10)
    for day_df in (monday_df, tuesday_df, tuesday_df):
        store_latency_summaries(day_df, str(tmp_path))
    overall = (
        rollup_percentiles(read_latency_summaries(spark, str(tmp_path)))
        .filter("grain = 'all'")
        .first()
    )
    assert overall[3:] == pytest.approx((100, 10, 500, 500), rel=0.01)


def test_p99_of_high_volume_window_is_within_rank_error(spark):
    events_df = make_busy_minute_df(spark, 300_000).withColumn(
        "response_time_ms", (col("id") * 7 % 300_000 + 1).cast("double")
    )
    assert compute_window_metrics(events_df).first().p99_resp_ms == pytest.approx(
        297_000, abs=300_000 / 5000
    )
