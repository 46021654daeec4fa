"""Enrich and validate log records to produce events. All functions support batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from spikewatch.functions.evaluation import pushdown_barrier
from spikewatch.functions.measures import error_flag
from spikewatch.functions.time import format_timestamp, parse_timestamp, utc_date


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Add ``date`` and ``is_error`` to a DataFrame that already has ``event_time``."""
    return df.withColumns({"date": utc_date("event_time"), "is_error": error_flag()})


def restore_events(event_keys: DataFrame) -> DataFrame:
    """Rebuild full events from their identifying columns, formatting ``timestamp`` in UTC."""
    return with_derived_columns(event_keys).withColumn(
        "timestamp", format_timestamp("event_time")
    )


def enrich(records: DataFrame) -> DataFrame:
    """Add ``event_time``, ``date`` and ``is_error``. An unparseable timestamp gives a null time and date."""
    event_time = pushdown_barrier(parse_timestamp(col("timestamp")))
    return with_derived_columns(records.withColumn("event_time", event_time))


def validate_records(records: DataFrame) -> DataFrame:
    """Enrich records and add a rejection ``reason``, which is null for valid records."""
    is_service_missing = coalesce("service_name", lit("")) == ""
    reason = when(col("event_time").isNull(), "bad_timestamp").when(
        is_service_missing, "no_service"
    )
    return enrich(records).withColumn("reason", reason)


def filter_valid_events(validated: DataFrame) -> DataFrame:
    """Return the records or lines that passed validation, without the ``reason`` column."""
    return validated.filter(col("reason").isNull()).drop("reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the records or lines that failed validation."""
    return validated.filter(col("reason").isNotNull())


def events_from_records(records: DataFrame) -> DataFrame:
    """Enrich records and keep those with a parseable timestamp and a service name."""
    return filter_valid_events(validate_records(records))
