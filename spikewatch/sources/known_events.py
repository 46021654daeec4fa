"""Deduplication against the event table. Events have no ID, so they are matched by content."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    xxhash64,
)

from spikewatch.functions.time import DAY, HOUR, floor_time
from spikewatch.operators.enrich import restore_events
from spikewatch.schemas import EVENT_KEY, EVENT_SCHEMA
from spikewatch.sources.event_table import read_events
from spikewatch.sources.files import FileSystemClient
from spikewatch.sources.tables import create_empty_df

_EPOCH = date(1970, 1, 1)

# Both filters have a fixed size. More incoming events cause more false positives, but never false negatives.
_SERVICE_BUCKETS = 1 << 12
_BLOOM_WORDS = 1 << 21
_BLOOM_BITS_PER_EVENT = 4


def find_new_events(incoming_df: DataFrame, table_path: str) -> DataFrame:
    """Return the distinct incoming events that are not in the table, with ``timestamp`` formatted in UTC.

    A single aggregation drops both duplicates and already stored events. Unlike a join, it collapses
    duplicates before the shuffle and treats nulls as equal.
    """
    existing_df = find_candidate_duplicates(incoming_df, table_path).select(
        *EVENT_KEY, lit(True)
    )
    combined_df = incoming_df.select(*EVENT_KEY, lit(False).alias("known")).union(
        existing_df
    )
    return restore_events(
        combined_df.groupBy(*EVENT_KEY)
        .agg(F.max("known").alias("known"))
        .filter("NOT known")
    )


def find_candidate_duplicates(incoming_df: DataFrame, table_path: str) -> DataFrame:
    """Return a small superset of the stored events that match ``incoming_df``, without shuffling events.

    The dates, services and hours of the incoming events prune partitions and row groups. The remaining
    rows are checked against a Bloom filter of the incoming events' hashes.
    """
    spark = incoming_df.sparkSession
    if not any(FileSystemClient(spark).names(table_path)):
        return create_empty_df(spark, EVENT_SCHEMA)
    bucket = pmod(F.hash("service_name"), _SERVICE_BUCKETS)
    hour = unix_seconds(floor_time("event_time", HOUR))
    hours, buckets = incoming_df.agg(
        sort_array(collect_set(hour)), collect_set(bucket)
    ).first()
    if not hours:
        return create_empty_df(spark, EVENT_SCHEMA)

    epoch_days = sorted({start // DAY for start in hours})
    scan_filter = (
        unix_date("date").isin(epoch_days)
        & bucket.isin(buckets)
        & _build_hour_filter(hours)
    )
    existing_df = read_events(
        spark, table_path, None, *_get_date_bounds(epoch_days)
    ).filter(scan_filter)
    bloom_df = (
        _with_bloom_bits(incoming_df)
        .groupBy("word")
        .agg(bit_or("bits").alias("fresh_bits"))
    )
    joined_df = _with_bloom_bits(existing_df).join(broadcast(bloom_df), "word")
    return joined_df.filter(
        col("bits").bitwiseAND(col("fresh_bits")) == col("bits")
    ).select(*existing_df.columns)


def _with_bloom_bits(events: DataFrame) -> DataFrame:
    """Add each event's Bloom filter position: the index of a 64-bit ``word`` and the bitmask ``bits`` within it."""
    one = lit(1).cast("long")
    bitmask = lit(0).cast("long")
    for i in range(1, _BLOOM_BITS_PER_EVENT + 1):
        bit_index = shiftrightunsigned("digest", 64 - 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(call_function("shiftleft", one, bit_index))
    hashed_df = events.withColumn("digest", xxhash64(*EVENT_KEY))
    return hashed_df.withColumns(
        {"word": pmod("digest", _BLOOM_WORDS), "bits": bitmask}
    )


def _build_hour_filter(hours: Sequence[int]) -> Column:
    """Build a pushdown filter on ``event_time`` for ``hours``, given as ascending start times in epoch seconds."""
    if hours[0] < 0:
        # Legacy calendar rebasing would shift bounds in the distant past during pushdown.
        post_epoch_hours = [start for start in hours if start >= 0]
        return (col("event_time") < timestamp_seconds(lit(0))) | _build_hour_filter(
            post_epoch_hours or [0]
        )
    if hours[-1] - hours[0] > (len(hours) - 1) * HOUR:
        return _build_hour_filter(hours[: len(hours) // 2]) | _build_hour_filter(
            hours[len(hours) // 2 :]
        )
    start_time, end_time = (
        timestamp_seconds(lit(seconds)) for seconds in (hours[0], hours[-1] + HOUR)
    )
    return (col("event_time") >= start_time) & (col("event_time") < end_time)


def _get_date_bounds(epoch_days: list[int]) -> tuple[date | None, date | None]:
    """Return the min and max of ``epoch_days`` as dates, or no bounds if either is outside the years 1 to 9999."""
    try:
        return _EPOCH + timedelta(min(epoch_days)), _EPOCH + timedelta(max(epoch_days))
    except OverflowError:
        return None, None
