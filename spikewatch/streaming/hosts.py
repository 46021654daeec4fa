"""Streaming queries that report the hosts with the most errors and hosts that have stopped sending logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when, window
from pyspark.sql.streaming import StreamingQuery

from spikewatch.functions.measures import event_counts
from spikewatch.functions.time import floor_time, seconds_between
from spikewatch.operators.hosts import TOP_HOSTS, noisiest_per_window
from spikewatch.scratch import cached
from spikewatch.sources.tables import read_table
from spikewatch.streaming.control import start_stateless, start_windowed
from spikewatch.streaming.sinks import AppendSink, CarriedTable

RANKING_SCHEMA = "window_start timestamp, position int, host string, service_name string, events bigint, errors bigint"
SILENCE_SCHEMA = "host string, last_seen timestamp, resumed_at timestamp"

SILENCE_SECONDS = 600


def start_noisy_hosts(
    events: DataFrame,
    table: str,
    checkpoint: str,
    length: str = "10 minutes",
    top: int = TOP_HOSTS,
    every: float | None = None,
) -> StreamingQuery:
    """Append the ``top`` hosts by error count for each window of the watermarked ``events``.

    All counts for a window are emitted in the batch that closes it, so they can be ranked within that batch.
    """
    counts_df = (
        events.groupBy(window("event_time", length), "host", "service_name")
        .agg(*event_counts())
        .select(
            col("window.start").alias("window_start"),
            "host",
            "service_name",
            "events",
            "errors",
        )
    )
    sink = AppendSink(table)

    def write_rankings(batch_df: DataFrame, batch_id: int) -> None:
        sink(noisiest_per_window(batch_df, top), batch_id)

    return start_windowed(counts_df, "noisy_hosts", write_rankings, checkpoint, every)


def start_silent_hosts(
    records: DataFrame,
    table: str,
    checkpoint: str,
    seconds: int = SILENCE_SECONDS,
    every: float | None = None,
) -> StreamingQuery:
    """Report hosts from which nothing has been received for more than ``seconds``.

    One row is appended when a silence is detected and another when it ends. The current time is the latest
    ``received_at`` of any record, so monitor downtime does not make every host look silent.
    """
    state_table = CarriedTable(
        checkpoint, "host string, last timestamp, reported boolean"
    )
    sink = AppendSink(table)

    def detect_silences(df: DataFrame, batch_id: int) -> None:
        state_df = state_table.before(df.sparkSession, batch_id)
        with cached(
            _aggregate_active_spans(df, seconds).unionByName(
                state_df, allowMissingColumns=True
            )
        ) as spans_df:
            hosts_df = _get_last_arrivals(spans_df, seconds)
            newly_silent_df = hosts_df.filter("newly_silent").select(
                "host", col("last").alias("last_seen")
            )
            updates_df = _find_ended_silences(spans_df, seconds).unionByName(
                newly_silent_df, allowMissingColumns=True
            )
            sink(updates_df.filter(col("host") != ""), batch_id)
            state_table.save(hosts_df.drop("newly_silent"), batch_id)

    return start_stateless(
        records.select("host", "received_at"),
        "silent_hosts",
        detect_silences,
        checkpoint,
        every,
    )


def _aggregate_active_spans(df: DataFrame, seconds: int) -> DataFrame:
    """Keep each host's first and last arrival per span of ``seconds``, since no silence fits within one span."""
    return df.groupBy("host", floor_time("received_at", seconds).alias("span")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )


def _get_last_arrivals(spans_df: DataFrame, seconds: int) -> DataFrame:
    """Return each host's ``last`` arrival, whether it is now silent (``reported``), and whether that is new."""
    now = timestamp_micros(lit(spans_df.agg(F.max(unix_micros("last"))).first()[0]))
    last_arrival = F.max("last")
    is_silent = seconds_between(last_arrival, now) > seconds
    already_reported = last_arrival.eqNullSafe(
        F.max(when(col("reported"), col("last")))
    )
    return spans_df.groupBy("host").agg(
        last_arrival.alias("last"),
        is_silent.alias("reported"),
        (is_silent & ~already_reported).alias("newly_silent"),
    )


def _find_ended_silences(spans_df: DataFrame, seconds: int) -> DataFrame:
    """Find gaps over ``seconds`` between a host's spans. Its saved state row has a null ``first``, so sorts first."""
    preceding_window = (
        Window.partitionBy("host")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans_df.select(
        "host",
        F.max("last").over(preceding_window).alias("last_seen"),
        col("first").alias("resumed_at"),
    ).filter(seconds_between("last_seen", "resumed_at") > seconds)


def read_silences(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per silence. ``resumed_at`` is null while the silence is ongoing."""
    updates_df = read_table(spark, table, SILENCE_SCHEMA)
    return updates_df.groupBy("host", "last_seen").agg(
        F.max("resumed_at").alias("resumed_at")
    )
