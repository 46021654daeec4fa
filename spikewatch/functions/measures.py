"""Metric definitions shared by batch reports and streaming queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    percentile_approx,
    try_divide,
)

from spikewatch.functions.numeric import finite_or_null, round_half_up

# Log levels as emitted by producers. Matching is exact, so other spellings do not count as errors.
LOG_LEVELS = ("INFO", "WARN", "ERROR", "CRITICAL")
ERROR_LEVELS = ("ERROR", "CRITICAL")

# Approximate percentiles have a rank error of at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def error_flag() -> Column:
    """Return 1 if ``log_level`` is an error level and 0 otherwise, including when it is null."""
    return coalesce(col("log_level").isin(*ERROR_LEVELS), lit(False)).cast("int")


def finite_latency() -> Column:
    """Return ``response_time_ms`` if finite, else null, so a single NaN cannot propagate to a service's mean."""
    return finite_or_null(col("response_time_ms"))


def event_counts(total_alias: str = "events") -> list[Column]:
    """Return aggregates for the event count (named by ``total_alias``) and the error count (``errors``)."""
    return [count("*").alias(total_alias), F.sum("is_error").alias("errors")]


def sums(*column_names: str) -> list[Column]:
    """Return sum aggregates that keep the original column names, for merging partial counts."""
    return [F.sum(name).alias(name) for name in column_names]


def latency_totals() -> list[Column]:
    """Return ``latency_sum`` and ``timed_events``, the mergeable partial aggregates for mean latency."""
    return [
        F.sum(finite_latency()).alias("latency_sum"),
        count(finite_latency()).alias("timed_events"),
    ]


def mean_latency_from_totals() -> Column:
    """Return the unrounded mean latency from :func:`latency_totals`, or null if ``timed_events`` is zero."""
    return try_divide("latency_sum", "timed_events")


def mean_latency() -> Column:
    """Return the ``avg_resp_ms`` aggregate, rounded to two decimal places."""
    return round_half_up(avg(finite_latency()), 2).alias("avg_resp_ms")


def approximate_p99() -> Column:
    """Return the ``p99_resp_ms`` aggregate, an observed latency selected from a bounded-size sketch."""
    return F.round(
        percentile_approx(finite_latency(), 0.99, PERCENTILE_ACCURACY), 2
    ).alias("p99_resp_ms")


def error_rate(errors_col: str = "errors", events_col: str = "events") -> Column:
    """Return errors per event, rounded to four decimal places. Alert thresholds apply to the rounded value."""
    return F.round(try_divide(errors_col, events_col), 4)
