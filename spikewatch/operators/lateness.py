"""Arrival lag and the impact of late data on streaming metrics. Events must have ``received_at``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from spikewatch.functions.measures import event_counts, sums
from spikewatch.functions.time import (
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    seconds_between,
)
from spikewatch.operators.ordering import with_preceding_max
from spikewatch.operators.percentiles import describe_groups, interpolated
from spikewatch.operators.spikes import ERROR_THRESHOLD, is_spike
from spikewatch.schemas import METRICS_KEY
from spikewatch.scratch import checkpointed

# Watermark delay: the monitor keeps a window open until it sees an event this far past the window's end.
ALLOWED_LATENESS_SECONDS = 60


def compute_arrival_lag(
    events: DataFrame, lateness_seconds: int = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Summarize event-to-arrival lag in seconds per service. A clock that runs ahead gives negative lags."""
    lag = seconds_between("event_time", "received_at")
    counts = {
        "events": lit(1),
        "early_events": lag < 0,
        "slow_events": lag > lateness_seconds,
    }
    return describe_groups(
        events, ["service_name"], lag, interpolated(99), counts
    ).select(
        "service_name",
        *counts,
        col("mean").alias("avg_lag_s"),
        col("percentile").alias("p99_lag_s"),
        col("maximum").alias("max_lag_s"),
    )


def estimate_host_clock_skew(events: DataFrame) -> DataFrame:
    """Estimate each host's clock skew from its minimum and median arrival lag in seconds.

    An event cannot arrive before it occurs, so a negative median indicates a clock that runs ahead
    and closes windows early for all hosts. Network delays do not affect every event, so a high
    minimum lag suggests a clock that runs behind.
    """
    lead = seconds_between("received_at", "event_time")
    counts = {"events": lit(1), "early_events": lead > 0}
    return describe_groups(
        events.filter(col("host") != ""), ["host"], lead, interpolated(50), counts
    ).select(
        "host",
        *counts,
        (0 - col("maximum")).alias("min_lag_s"),
        (0 - col("percentile")).alias("median_lag_s"),
    )


def _count_by_batch(events: DataFrame, batch_seconds: int) -> DataFrame:
    """Aggregate counts and max event time (``newest``) per arrival batch (``intake``), minute and service.

    Lateness depends only on these aggregates.
    """
    return checkpointed(
        events.groupBy(
            floor_time("received_at", batch_seconds).alias("intake"),
            floor_time("event_time", MINUTE).alias("window_start"),
            "service_name",
        ).agg(*event_counts(), F.max(unix_micros("event_time")).alias("newest"))
    )


def _seconds_past_window_end(epoch_micros: Column) -> Column:
    """Return the seconds from the end of the row's one-minute window to ``epoch_micros``."""
    return seconds_between(
        add_seconds("window_start", MINUTE), timestamp_micros(epoch_micros.cast("long"))
    )


def _with_overdue_seconds(counts: DataFrame) -> DataFrame:
    """Add ``overdue_s``: the max event time of earlier batches minus the window end. Null for the first batch."""
    batches = counts.groupBy("intake").agg(F.max("newest").alias("newest"))
    high_watermarks = with_preceding_max(
        batches, ["intake"], col("newest"), "mark"
    ).drop("newest")
    return counts.join(high_watermarks, "intake").withColumn(
        "overdue_s", _seconds_past_window_end(col("mark"))
    )


def _sum_late_counts(count_col: str, lateness_seconds: int) -> Column:
    """Sum ``count_col`` over the rows that arrived after their window closed."""
    return F.sum(
        when(col("overdue_s") >= lateness_seconds, col(count_col)).otherwise(0)
    )


def sweep_allowed_lateness(
    events: DataFrame,
    lateness_values: Sequence[int] = (0, 30, 60, 120, 300, 900),
    batch_seconds: int = 10,
) -> DataFrame:
    """Return one row per allowed lateness in seconds, counting what the per-minute metrics would have dropped."""
    minute_counts = (
        _with_overdue_seconds(_count_by_batch(events, batch_seconds))
        .groupBy(*METRICS_KEY)
        .agg(
            *sums("events"),
            *[
                _sum_late_counts("events", seconds).alias(f"events_{seconds}")
                for seconds in lateness_values
            ],
            *[
                _sum_late_counts("errors", seconds).alias(f"errors_{seconds}")
                for seconds in lateness_values
            ],
        )
    )

    def sum_or_zero(col_name: str) -> Column:
        return coalesce(F.sum(col_name), lit(0))

    outcomes = [
        struct(
            lit(seconds).alias("allowance_s"),
            sum_or_zero("events").alias("events"),
            sum_or_zero(f"events_{seconds}").alias("late_events"),
            sum_or_zero(f"errors_{seconds}").alias("late_errors"),
            count_if(col(f"events_{seconds}") > 0).alias("windows_hit"),
        )
        for seconds in lateness_values
    ]
    return minute_counts.agg(array(*outcomes).alias("outcomes")).select(
        inline("outcomes")
    )


def reconcile_alerts(
    events: DataFrame,
    threshold: float = ERROR_THRESHOLD,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    batch_seconds: int = HOUR,
) -> DataFrame:
    """For closed windows, compare the alerts raised without late events to those computed from all events."""
    counts = _count_by_batch(events, batch_seconds)
    max_event_micros = lit(counts.agg(F.max("newest")).first()[0])
    is_true_spike = is_spike(threshold)
    is_live_spike = is_spike(threshold, "live_errors", "live_events")
    verdict = (
        when(is_true_spike & is_live_spike, "confirmed")
        .when(is_true_spike, "missed")
        .otherwise("false_alarm")
    )
    return (
        _with_overdue_seconds(counts)
        .filter(_seconds_past_window_end(max_event_micros) >= lateness_seconds)
        .groupBy(*METRICS_KEY)
        .agg(
            *sums("events", "errors"),
            (F.sum("events") - _sum_late_counts("events", lateness_seconds)).alias(
                "live_events"
            ),
            (F.sum("errors") - _sum_late_counts("errors", lateness_seconds)).alias(
                "live_errors"
            ),
        )
        .filter(is_true_spike | is_live_spike)
        .withColumn("verdict", verdict)
    )
