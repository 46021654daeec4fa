"""Tests for deterministic shuffling and shard assignment."""

from collections import Counter
from functools import reduce

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, corr, lit

from spikewatch.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    make_documents_df,
    to_sorted_tuples,
)

ROWS = (
    EDGE_CASE_ROWS
    + [(i, f"text {i}") for i in range(100)]
    + [(7, "a third of all rows")] * 60
)


def test_permute_index_is_a_permutation_for_any_row_count(spark):
    counts = [1, 2, 3, 5, 10, 16, 17, 101, 2026]
    permuted_dfs = [
        spark.range(0, count, 1, 1).select(
            lit(count), permute_index(col("id"), count, 9)
        )
        for count in counts
    ]
    assert sorted(reduce(DataFrame.union, permuted_dfs).collect()) == [
        (count, index) for count in counts for index in range(count)
    ]


def test_permutation_is_uncorrelated_with_input_order_and_across_seeds(spark):
    shuffled_df = spark.range(5000).select(
        "id",
        *(permute_index(col("id"), 5000, seed).alias(f"s{seed}") for seed in (1, 2)),
    )
    assert (
        max(map(abs, shuffled_df.agg(corr("id", "s1"), corr("s1", "s2")).first()))
        < 0.05
    )


def test_shards_are_balanced_and_contiguous_regardless_of_partitioning(
    spark, unmerged, tmp_path
):
    sharded_df = assign_shards(make_documents_df(spark, ROWS), shards=8)
    rows = sharded_df.collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(ROWS)
    assert_clashing_columns_kept(rows)
    assert sorted(row.slot * 8 + row.shard for row in rows) == list(range(len(ROWS)))
    assert Counter(rows) == Counter(
        assign_shards(
            make_documents_df(spark, ROWS[::-1]).repartition(5), shards=8
        ).collect()
    )

    write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    assert [
        slot
        for path in files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ] == list(range(22))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), shards=8).collect() == []
