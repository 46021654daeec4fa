"""Tests for substring deduplication, checked against brute-force window counts."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spikewatch.llm import bwt
from spikewatch.llm.arrays import Texts
from spikewatch.llm.repeats import BLOCK_BYTES, remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)

_STRINGS = st.lists(st.text("ab\0", max_size=30), min_size=1, max_size=5)


@settings(deadline=None)
@given(_STRINGS, st.integers(1, 40))
def test_bwt_merge_returns_suffix_order_and_lcp_array(strings, depth):
    symbols = [
        np.array([*(ord(char) + 1 for char in text), bwt.TERMINATOR], np.uint16)
        for text in strings
    ]
    shards = [
        bwt.Transform.of(sequence, np.zeros_like(sequence)) for sequence in symbols
    ]
    suffixes = [
        text[start:][:depth]
        for text, shard in zip(strings, shards)
        for start in shard.starts
    ]
    interleave, lcp = bwt.merge_shards(shards, depth)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(["", *merged], merged)
    ]


@settings(deadline=None)
@given(_STRINGS, _STRINGS, st.integers(1, 8))
def test_runs_cover_exactly_the_windows_repeated_within_each_bucket(
    first_bucket, second_bucket, window_size
):
    buckets = np.repeat([7, 3], [len(first_bucket), len(second_bucket)])
    copy_counts = np.append(np.ones(len(buckets) - 1), 2)
    runs = zip(
        *bwt.find_repeated_runs(
            Texts.of(pa.array(first_bucket + second_bucket)),
            buckets,
            copy_counts,
            window_size,
        )
    )
    expected = brute_force.remove_repeated_spans(first_bucket, window_size)
    expected += brute_force.remove_repeated_spans(
        second_bucket + second_bucket[-1:], window_size
    )[:-1]
    assert {
        (row, offset) for row, start, end in runs for offset in range(start, end)
    } == {
        (row, offset)
        for row, (spans, _) in enumerate(expected)
        for span in spans
        for offset in range(*span)
    }


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 1500], ids=["one block", "crowded anchors"]
)
def test_remove_repeats_matches_brute_force(spark, block_bytes):
    passage = generate_text(1, 200, "cc")
    at_threshold = generate_text(2, 200)[:400]
    below_threshold = generate_text(3, 200)[:399]
    texts = [
        *(
            generate_text(10 + i, 90) + passage + generate_text(50 + i, 90)
            for i in range(25)
        ),
        *(
            f"{delimiter}{shared}{delimiter}"
            for delimiter in "12"
            for shared in (at_threshold, below_threshold)
        ),
        *(
            "y" * 400,
            "x" * 401,
            "ab" * 201,
            f"{generate_text(4, 99)} and again {generate_text(4, 99)}",
        ),
        *(
            generate_text(5, 200)[:300],
            generate_text(5, 200)[300:600],
            generate_text(5, 200),
        ),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    expected = brute_force.remove_repeated_spans([text for _, text in rows], 400)
    actual = remove_repeats(
        make_documents_df(spark, rows), block_bytes=block_bytes
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in actual
    ) == (
        to_sorted_tuples(
            (doc_id, len(brute_force.utf8(text)), *result)
            for (doc_id, text), result in zip(rows, expected)
        )
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []
