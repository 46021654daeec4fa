"""Error messages, grouped by their pattern."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from spikewatch.functions.measures import ERROR_LEVELS, sums
from spikewatch.functions.text import message_pattern

_PATTERN_KEY = ["service_name", "pattern"]


def _with_error_pattern(events: DataFrame) -> DataFrame:
    """Keep error events with a service and a message, and add ``pattern``. All three predicates are pushed down."""
    return events.filter(
        col("log_level").isin(*ERROR_LEVELS)
        & col("service_name").isNotNull()
        & col("message").isNotNull()
    ).withColumn("pattern", message_pattern("message"))


def _count_error_patterns(events: DataFrame) -> DataFrame:
    return (
        _with_error_pattern(events)
        .groupBy(*_PATTERN_KEY, "host")
        .agg(
            count("*").alias("errors"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
        .groupBy(*_PATTERN_KEY)
        .agg(
            *sums("errors"),
            count("host").alias("hosts"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def find_top_error_messages(events: DataFrame, top: int = 5) -> DataFrame:
    """Return each service's ``top`` most frequent patterns. Spark applies the limit per task before the shuffle."""
    position = row_number().over(
        Window.partitionBy("service_name").orderBy(desc("errors"), "pattern")
    )
    return (
        _count_error_patterns(events)
        .select(
            "service_name",
            position.alias("position"),
            "pattern",
            "errors",
            "hosts",
            "first_seen",
            "last_seen",
        )
        .filter(col("position") <= top)
    )


def find_new_error_messages(new_events: DataFrame, history: DataFrame) -> DataFrame:
    """Return error patterns in ``new_events`` that the same service never logged as errors in ``history``."""
    known_patterns = _with_error_pattern(history).select(*_PATTERN_KEY).distinct()
    return (
        _count_error_patterns(new_events)
        .drop("last_seen")
        .join(known_patterns, _PATTERN_KEY, "left_anti")
    )
