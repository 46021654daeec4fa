"""Timestamp parsing, bucketing and formatting, always in UTC."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    pmod,
    replace,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other input.

    Spark's cast validates digits and calendar dates, but on its own would also accept "2025" or "23:04".
    """
    text_with_zone = (
        when(_matches_common_format(text), concat(substring(text, 1, 26), lit("Z")))
        .when(text.rlike(rf"{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATETIME_PATTERN}\z"), concat(text, lit("Z")))
    )
    return text_with_zone.try_cast("timestamp")


def _matches_common_format(text: Column) -> Column:
    """Spots ``2025-03-11T23:04:37.157553+00:00`` at a fraction of the cost of a regular expression.

    With these characters in place, the cast can only succeed if every field has its full width.
    """
    return (
        (octet_length(text) == 32)
        & text.endswith("+00:00")
        & (substring(text, 5, 1) == "-")
        & (substring(text, 20, 1) == ".")
        & substring(text, 26, 1).isin(*string.digits)
    )


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned window of length ``seconds``."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to ``timestamp``, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def _format_utc(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` in UTC. ``date_format`` would use the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def format_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as an ISO 8601 string in UTC. Inverse of :func:`parse_timestamp`."""
    return concat(replace(_format_utc(timestamp), lit(" "), lit("T")), lit("Z"))


def hour_label(timestamp: Column | str) -> Column:
    """Format the UTC hour of ``timestamp`` as ``yyyy-MM-dd HH:00`` for reports."""
    return concat(substring_index(_format_utc(timestamp), ":", 1), lit(":00"))
