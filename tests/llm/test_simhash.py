"""Tests for SimHash near-duplicate grouping, checked against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from spikewatch.llm import simhash
from spikewatch.llm.components import connected_components, spanning_forest_edges
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)

_UINT64_MODULUS = 1 << 64
ROWS = [
    *[(i, f"{generate_text(i % 3, 900)} edit {i}") for i in range(30)],
    *[(40, "Two words"), (41, " two\nWORDS "), (None, "two words"), (42, "words two")],
    *EDGE_CASE_ROWS,
]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    component_ids = {}
    for group in brute_force.hamming_groups(fingerprints, 4):
        doc_ids = [
            doc_id
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in group and doc_id is not None
        ]
        component_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        (doc_id, value, component_ids[value])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def test_fingerprints_and_groups_match_brute_force(spark):
    rows = simhash.near_duplicate_groups(make_documents_df(spark, ROWS)).collect()
    actual = [
        (row.doc_id, row.fingerprint % _UINT64_MODULUS, row.component_id)
        for row in rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected_groups(ROWS))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (1, "a B"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    deduplicated_rows = simhash.drop_near_duplicates(
        make_documents_df(spark, rows)
    ).collect()
    lowercased_rows = [
        (row.doc_id, row.text and row.text.lower()) for row in deduplicated_rows
    ]
    assert to_sorted_tuples(lowercased_rows) == [(1, "a b"), (4, None), (None, "c")]
    assert_clashing_columns_kept(deduplicated_rows)
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("segments", [2, 3, 5])
def test_hamming_edges_connect_all_near_duplicates_with_skewed_buckets(
    spark, unmerged, monkeypatch, segments
):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", 8)
    rng, fingerprints = random.Random(1), set()
    for distance in [3, 4, 4, 5] * 40:
        base_hash = rng.getrandbits(64)
        fingerprints |= {
            base_hash,
            base_hash ^ sum(1 << bit for bit in rng.sample(range(64), distance)),
        }
    fingerprints |= {rng.getrandbits(20) << 44 for _ in range(120)}
    signed_fingerprints = np.array(sorted(fingerprints), np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints.tolist()], "fingerprint long"
    )
    actual_edges = np.array(
        simhash.find_hamming_edges(fingerprints_df, 4, segments).collect()
    ).T
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 4
    ]
    assert np.array_equal(
        spanning_forest_edges(actual_edges),
        spanning_forest_edges(np.array(expected_edges, np.uint64).view(np.int64).T),
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = [(node, node + 1) for node in range(40)] + [
        (-1, leaf) for leaf in range(100, 200)
    ]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "left long, right long")
        ).collect()
    )
    assert len(labels) == 142 and len(set(labels.values())) == 2
    assert all(labels[left] == labels[right] for left, right in edges)
    assert set(spanning_forest_edges(np.array(edges).T)[1]) == {0, -1}
