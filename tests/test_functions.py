"""Validate column expressions against plain Python reference results."""

import math
import random
import re
from datetime import date, datetime, timezone

from pyspark.sql.functions import col

from spikewatch.functions.measures import error_flag, error_rate
from spikewatch.functions.numeric import (
    finite_or_null,
    log_bucket_midpoint,
    round_half_up,
)
from spikewatch.functions.text import message_pattern
from spikewatch.functions.time import (
    HOUR,
    floor_time,
    format_timestamp,
    hour_label,
    parse_timestamp,
    utc_date,
)
from tests.support import collect_rows


def evaluate(spark, expression, values, data_type="string", name="x") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"{name} {data_type}")
    return [result for (result,) in collect_rows(df.select(expression))]


def parse_utc_timestamp(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?",
        text,
        re.ASCII,
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    if parsed.tzinfo and abs(parsed.utcoffset().total_seconds()) > 18 * HOUR:
        return None
    return (
        parsed.replace(tzinfo=parsed.tzinfo or timezone.utc)
        .astimezone(timezone.utc)
        .replace(tzinfo=None)
    )


def test_supported_formats_parse_to_same_timestamp(spark):
    timestamp_strings = [
        "2023-12-31T23:30:00.000000+00:00",
        "2023-12-31T23:30:00Z",
        "2023-12-31 23:30:00",
        "2023-12-31T23:30:00.0000009",
        "2024-01-01T05:00:00+05:30",
        "2023-12-31T15:30:00.000000-08:00",
    ]
    assert set(evaluate(spark, parse_timestamp(col("x")), timestamp_strings)) == {
        datetime(2023, 12, 31, 23, 30)
    }
    assert set(
        evaluate(spark, utc_date(parse_timestamp(col("x"))), timestamp_strings)
    ) == {date(2023, 12, 31)}


def test_unsupported_formats_and_invalid_dates_parse_to_null(spark):
    invalid_timestamps = [
        None,
        "",
        "now",
        "2025",
        "2025-03-11",
        "23:04:37",
        "2025-02-30T10:00:00.000000+00:00",
        "2025-3-11T23:04:37.1575530+00:00",
        "02025-3-11T23:04:37.157553+00:00",
        "2025-03-11T23:04:37.15755N+00:00",
        "2025-03-11T23:04:37.157UTC+00:00",
        "2025-03-11T23:04:37 Europe/Paris",
        "2025-03-11T23:04:37Z\n",
        "11/03/2025 23:04:37",
    ]
    assert evaluate(spark, parse_timestamp(col("x")), invalid_timestamps) == [
        None
    ] * len(invalid_timestamps)


def test_fuzzed_timestamps_match_python_parser(spark):
    rng = random.Random(1)
    inputs = []
    for _ in range(20_000):
        characters = list("2025-03-11T23:04:37.157553+00:00")
        for _ in range(rng.randrange(1, 4)):
            index = rng.randrange(2, len(characters))
            characters[index : index + rng.randrange(2)] = rng.choice(
                [*"0139-:.+TZN é", "", "", ""]
            )
        inputs.append("".join(characters))
    expected = list(map(parse_utc_timestamp, inputs))
    assert any(expected)
    assert dict(
        zip(inputs, evaluate(spark, parse_timestamp(col("x")), inputs))
    ) == dict(zip(inputs, expected))


def test_time_buckets_and_labels_use_utc_including_pre_epoch(spark):
    inputs = ["2025-03-09T05:45:10.25Z", "1969-12-31T23:59:59.5Z"]
    timestamp_col = parse_timestamp(col("x"))
    assert evaluate(spark, floor_time(timestamp_col, HOUR), inputs) == [
        datetime(2025, 3, 9, 5),
        datetime(1969, 12, 31, 23),
    ]
    assert evaluate(spark, hour_label(timestamp_col), inputs) == [
        "2025-03-09 05:00",
        "1969-12-31 23:00",
    ]
    assert evaluate(spark, utc_date(timestamp_col), inputs) == [
        date(2025, 3, 9),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, format_timestamp(timestamp_col), inputs) == inputs


def test_error_flag_requires_exact_log_level_match(spark):
    levels = ["ERROR", "CRITICAL", "critical", "ERROR ", "FATAL", "WARN", None]
    assert evaluate(spark, error_flag(), levels, name="log_level") == [
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]


def test_rounds_half_up_despite_floating_point_error(spark):
    values = [(0.01 + 0.06) / 2, 1.005, 1.00499]
    assert evaluate(spark, round_half_up(col("x"), 2), values, "double") == [
        0.04,
        1.01,
        1.0,
    ]
    counts_df = spark.createDataFrame(
        [(5999, 20_000), (1, 32), (0, 0)], "errors long, events long"
    )
    assert collect_rows(counts_df.select(error_rate())) == [(0.3,), (0.0313,), (None,)]


def test_non_finite_values_become_null(spark):
    values = [-1.0, 1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite_or_null(col("x")), values, "double") == [
        -1.0,
        1e308,
        None,
        None,
        None,
        None,
    ]


def test_log_buckets_preserve_order_and_bound_relative_error(spark):
    values = [
        -1.7e308,
        -3000.0,
        -1e-9,
        0.0,
        1e-300,
        0.999,
        1.0,
        1.01,
        3000.0,
        1.797e308,
    ]
    midpoints = evaluate(spark, log_bucket_midpoint(col("x"), 0.02), values, "double")
    assert midpoints == sorted(midpoints)
    assert all(
        math.isclose(midpoint, value, rel_tol=0.0101)
        for midpoint, value in zip(midpoints, values)
    )


def test_message_pattern_keeps_first_line_and_masks_numbers(spark):
    messages = [
        "lane 12 of 3.45 shut\r\n at Gate.java:41",
        "\nonly a trace",
        "٣ Stays",
        None,
    ]
    assert evaluate(spark, message_pattern(col("x")), messages) == [
        "lane # of #.# shut\r",
        "",
        "٣ Stays",
        None,
    ]
