"""Persist hourly aggregates per service so that reports do not rescan the full history."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, pmod, unix_seconds, when

from spikewatch.functions.measures import (
    event_counts,
    latency_totals,
    mean_latency_from_totals,
    sums,
)
from spikewatch.functions.numeric import round_half_up
from spikewatch.functions.time import DAY, HOUR, floor_time, hour_label, utc_date
from spikewatch.operators.latency import SUMMARY_SCHEMA, build_hourly_histograms
from spikewatch.scratch import cached
from spikewatch.sources.tables import read_partitions, read_table, replace_partitions

_KEY = ["date", "hour", "service_name"]
_COUNTS = "date date, hour string, service_name string, events bigint, errors bigint"
_REPORT_SCHEMA = f"{_COUNTS}, avg_resp_ms double, increments bigint"
_SHARE_SCHEMA = f"{_COUNTS}, latency_sum double, timed_events bigint, increment string"


@dataclass(frozen=True)
class HourlyReport:
    """A Parquet table of event counts, error counts and mean latency by hour and service, partitioned by date.

    Each increment's partial aggregates are stored under its name in the hidden ``_increments`` directory,
    then summed to build the report. This makes applying an increment idempotent, even after a partial
    failure, and avoids computing means from rounded means.
    """

    spark: SparkSession
    path: str

    @property
    def _shares(self) -> str:
        return f"{self.path}/_increments/shares"

    def apply(self, events: DataFrame, increment: str) -> None:
        """Upsert ``events`` under the name ``increment``, overwriting only the affected date partitions."""
        if not re.fullmatch(r"[\w.-]+", increment):
            raise ValueError(
                f"An increment's name must be usable as a folder name: {increment!r}"
            )
        increment_totals = (
            events.filter(col("event_time").isNotNull() & (col("service_name") != ""))
            .groupBy(floor_time("event_time", HOUR).alias("start"), "service_name")
            .agg(*event_counts(), *latency_totals())
            .withColumns(
                {
                    "date": utc_date("start"),
                    "hour": hour_label("start"),
                    "increment": lit(increment),
                }
            )
            .drop("start")
            .repartition("date")
        )
        with cached(increment_totals):
            replace_partitions(increment_totals, self._shares, "date", "increment")
            affected_dates = increment_totals.agg(
                collect_set(col("date").cast("string"))
            ).first()[0]
        report = (
            read_partitions(
                self.spark, self._shares, _SHARE_SCHEMA, "date", affected_dates
            )
            .groupBy(*_KEY)
            .agg(
                *sums("events", "errors", "latency_sum", "timed_events"),
                count("*").alias("increments"),
            )
            .withColumn("avg_resp_ms", round_half_up(mean_latency_from_totals(), 2))
            .drop("latency_sum", "timed_events")
        )
        replace_partitions(report.repartition("date"), self.path, "date")

    def read(self) -> DataFrame:
        """Read the report. ``increments`` is the number of increments that contributed to a row."""
        return read_table(self.spark, self.path, _REPORT_SCHEMA)

    def outcome_of(self, increment: str) -> DataFrame:
        """Return the report with each row marked as ``kept``, ``inserted`` or ``updated`` by ``increment``."""
        increment_totals = read_table(self.spark, self._shares, _SHARE_SCHEMA).filter(
            col("increment") == increment
        )
        outcome = (
            when(col("increment").isNull(), "kept")
            .when(col("increments") == 1, "inserted")
            .otherwise("updated")
        )
        return (
            self.read()
            .join(increment_totals.select(*_KEY, "increment"), _KEY, "left")
            .select(
                "hour",
                "service_name",
                "events",
                "errors",
                "avg_resp_ms",
                outcome.alias("outcome"),
            )
        )


def store_latency_summaries(events: DataFrame, path: str) -> None:
    """Write a latency summary per service and hour, overwriting only the affected partitions.

    ``events`` must contain all events for each hour it covers.
    """
    hour = (pmod(unix_seconds("hour_start"), DAY) / HOUR).cast("int")
    summaries = build_hourly_histograms(events).withColumns(
        {"date": utc_date("hour_start"), "hour": hour}
    )
    replace_partitions(
        summaries.hint("rebalance", "date", "hour"), path, "date", "hour"
    )


def read_latency_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored summaries for use with :func:`~spikewatch.operators.latency.rollup_percentiles`."""
    return read_table(spark, path, f"{SUMMARY_SCHEMA}, date date, hour int")
