"""Tests for the quality classifier, using synthetic clean and corrupted text."""

import numpy as np
import pytest

from spikewatch.llm import quality
from spikewatch.llm.features import SparseRows
from spikewatch.llm.sampling import bounded_sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    make_documents_df,
    generate_text,
)

TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(word for word in text.split()[:3] for _ in range(20)),
]
ROWS = [
    (i, TEXT_CORRUPTIONS[i % 3](generate_text(i)) if i % 4 == 0 else generate_text(i))
    for i in range(240)
]


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_rejects_held_out_low_quality_text_and_scores_edge_cases(spark):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(160)]
    labels += [(1, 1), (2, None), (None, 0), (900, 1), (5000, 0)]
    docs_df = make_documents_df(spark, ROWS + EDGE_CASE_ROWS)
    model = quality.fit(docs_df, make_labels_df(spark, labels))
    scored_rows = model.score(docs_df.withColumn("score", docs_df.text)).collect()
    assert len(scored_rows) == len(ROWS + EDGE_CASE_ROWS) and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert_clashing_columns_kept(scored_rows)
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[900] == scores[901]
    accepted_ids = {row.doc_id for row in model.keep_good(docs_df).collect()}
    assert accepted_ids & set(range(160, 240)) == {
        doc_id for doc_id in range(160, 240) if doc_id % 4
    }


def test_scores_are_neutral_without_labels_and_high_with_only_positive_labels(spark):
    docs_df = make_documents_df(spark, ROWS[:9])
    empty_model = quality.fit(make_documents_df(spark, []), make_labels_df(spark, []))
    assert {row.score for row in empty_model.score(docs_df).collect()} == {0.5}
    assert empty_model.score(make_documents_df(spark, [])).collect() == []
    positive_only_model = quality.fit(
        docs_df, make_labels_df(spark, [(doc_id, 1) for doc_id in range(8)])
    )
    assert all(row.score > 0.8 for row in positive_only_model.score(docs_df).collect())


def test_log_count_ratios_match_hand_computed_values():
    ngrams = SparseRows(np.array([0, 2, 3, 5]), np.array([0, 1, 0, 1, 2]), np.ones(5))
    is_positive = np.array([True, True, False])
    expected = np.log([(3 / 7) / (1 / 6), (2 / 7) / (2 / 6), (1 / 7) / (2 / 6), 1])
    assert quality.log_count_ratios([ngrams], is_positive, np.ones(3, bool))[
        :4
    ] == pytest.approx(expected, abs=1e-6)


def test_coordinate_descent_finds_max_margin_subject_to_cost_bound():
    examples = [(np.array([0]), np.array([value], np.float32)) for value in (1, -1, 3)]
    weights, bias = quality.dual_coordinate_descent(
        examples, [1, -1, 1], width=1, cost=10
    )
    assert (weights[0], bias) == pytest.approx((1, 0), abs=0.1)
    weights, bias = quality.dual_coordinate_descent(
        examples, [1, -1, 1], width=1, cost=0.01
    )
    assert (weights[0], bias) == pytest.approx((0.05, 0.01))


def test_sample_is_deduplicated_and_within_row_and_byte_limits_per_group(
    spark, unmerged
):
    rows = [(0, f"{i:04}") for i in range(50)] * 3 + [
        (0, f"{i:040}") for i in range(50)
    ]
    docs_df = make_documents_df(
        spark, rows, lang=["short"] * 150 + ["long"] * 50
    ).select("lang", "text")
    sample = bounded_sample(docs_df, max_rows=10, max_bytes=130, per=["lang"]).collect()
    assert (
        sorted(len(text) for text in {row.text for row in sample})
        == [4] * 10 + [40] * 3
        and len(sample) == 13
    )
