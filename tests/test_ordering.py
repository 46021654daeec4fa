"""Test distributed running aggregates, row numbering and lookup joins."""

import random
from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import col, desc, spark_partition_id, when

from spikewatch.operators import joins
from spikewatch.operators.joins import join_lookup
from spikewatch.operators.ordering import (
    with_preceding_max,
    with_row_number,
    with_preceding_sum,
)
from spikewatch.scratch import checkpointed
from spikewatch.session import override_settings
from tests.support import get_physical_plan, collect_rows

VALUES = [None] * 150 + random.Random(2).choices([None, *range(1000)], k=350)


def numbered(spark):
    return spark.createDataFrame(list(enumerate(VALUES))[::-1], "id int, value long")


def test_preceding_sum_accumulates_across_range_partitions(spark, as_if_large):
    result_df = with_preceding_sum(numbered(spark), ["id"], col("value"), "before")
    expected = accumulate((value or 0 for value in VALUES[:-1]), initial=0)
    assert sorted(collect_rows(result_df, "id", "before")) == list(enumerate(expected))


def test_preceding_max_is_null_until_first_non_null_value(spark, as_if_large):
    result_df = with_preceding_max(numbered(spark), ["id"], col("value"), "before")
    expected = [
        max((value for value in VALUES[:end] if value is not None), default=None)
        for end in range(500)
    ]
    assert sorted(collect_rows(result_df, "id", "before")) == list(enumerate(expected))


def test_row_number_distributes_skewed_group_across_partitions(spark, as_if_large):
    group_col = when(col("id") < 900, "hot").when(col("id") < 950, "cool")
    result_df = with_row_number(
        spark.range(1000).withColumn("group", group_col), [desc("id")], per=["group"]
    )
    expected = [
        (row_id, next(end for end in (900, 950, 1000) if row_id < end) - row_id)
        for row_id in range(1000)
    ]
    assert sorted(collect_rows(result_df, "id", "position")) == expected
    rows_per_partition = Counter(
        partition_id
        for partition_id, _ in collect_rows(
            result_df.select(spark_partition_id(), "position")
        )
    )
    assert max(rows_per_partition.values()) < 250


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    input_df = spark.createDataFrame([("a",), (None,), ("",)], "key string")
    lookup_df = checkpointed(
        spark.createDataFrame(
            [("a", "x" * 1000), (None, "y")], "key string, text string"
        )
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit_bytes, expect_broadcast in ((2000, True), (1000, False)):
            monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit_bytes)
            joined_df = join_lookup(input_df, lookup_df, ["key"])
            assert (
                "BroadcastHashJoin" in get_physical_plan(joined_df)
            ) == expect_broadcast
            assert dict(collect_rows(joined_df)) == {"a": "x" * 1000, None: "y"}
