"""Tests for bounded sampling, using synthetic text."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import xxhash64

from spikewatch.llm.sampling import bounded_sample


@pytest.mark.parametrize("max_rows, max_bytes", [(1, 1000), (50, 1000), (50, 120)])
def test_sample_selects_lowest_hashes_per_stratum(spark, unmerged, max_rows, max_bytes):
    stratum_sizes = {"large": 3000, "small": 7, None: 51}
    rows = [
        (lang, f"text {i}") for lang, size in stratum_sizes.items() for i in range(size)
    ]
    df = spark.createDataFrame(
        [*rows, *rows[:500], ("small", "long " * 300)], "lang string, text string"
    )
    hashed_rows = sorted(
        set(df.select(xxhash64("lang", "text").alias("draw"), "lang", "text").collect())
    )

    expected = []
    for lang in stratum_sizes:
        candidates = [
            row
            for row in hashed_rows
            if row.lang == lang and len(row.text) <= max_bytes
        ][:max_rows]
        cumulative_bytes = accumulate(len(row.text) for row in candidates)
        expected += [
            row.draw
            for row, total in zip(candidates, cumulative_bytes)
            if total <= max_bytes
        ]
    sample_df = bounded_sample(df, max_rows, max_bytes, per=["lang"])
    assert sorted(row.draw for row in sample_df.collect()) == sorted(expected)
