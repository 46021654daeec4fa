"""Tests for the n-gram model, checked against dictionary-based reference counts."""

from bisect import bisect_left
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spikewatch.llm.ngram import model as ngram
from spikewatch.llm.ngram import trie
from spikewatch.llm.ngram.blocks import argsort_rows
from spikewatch.llm.ngram.elias_fano import EliasFano
from spikewatch.llm.ngram.storage import pack_columns, unpack_columns
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows

_VALUES = st.one_of(st.integers(0, 300), st.integers(0, 1 << 50))


@settings(deadline=None)
@given(st.lists(_VALUES, min_size=1, max_size=300).map(sorted), st.lists(_VALUES))
def test_elias_fano_finds_values_and_successors(values, extra_targets):
    sequence = EliasFano.encode(np.array(values))
    targets = values + extra_targets
    assert sequence.at(np.arange(len(values))).tolist() == values
    indexes, is_match = sequence.successor(np.array(targets))
    assert indexes.tolist() == [bisect_left(values, target) for target in targets]
    assert is_match.tolist() == [target in values for target in targets]


def test_elias_fano_bit_overhead_per_value_is_bounded():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 10_000))
    assert (
        8 * sum(part.nbytes for part in EliasFano.encode(values)) / len(values)
        < 10 + 4.2
    )


def test_quantisation_error_is_bounded_and_smallest_near_one():
    values = np.logspace(0, -12, 1000)
    errors = np.abs(np.log10(trie.PROBABILITIES[trie.quantise(values)] / values))
    assert errors.max() < 0.06 and errors[values > 0.1].max() < 0.015


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 300, 1 << 40])] * 3)))
def test_rows_too_wide_for_one_key_are_packed_and_sorted(rows):
    columns = unpack_columns(pack_columns(*np.array(rows, np.int64).reshape(-1, 3).T))
    order, group_starts = argsort_rows(columns)
    assert [rows[index] for index in order[group_starts]] == sorted(set(rows))


@pytest.mark.parametrize("order", [3, 4])
def test_saved_model_scores_match_brute_force(spark, tmp_path, unmerged, order):
    train_rows = EDGE_CASE_ROWS + [(i, generate_text(i)) for i in range(40)]
    rows = train_rows + [
        (100 + i, f"{generate_text(100 + i)} unheard {generate_text(1, 9)}")
        for i in range(9)
    ]
    trained_model = ngram.train(
        make_documents_df(spark, train_rows),
        f"{tmp_path}/model",
        order,
        shard_tokens=8000,
        block_bytes=9000,
    )
    loaded_model = ngram.load(spark, f"{tmp_path}/model")
    assert loaded_model == trained_model and loaded_model.shards == 4

    quantise_probability = cache(
        lambda value: trie.PROBABILITIES[trie.quantise(np.float64(value))]
    )
    expected = brute_force.ngram_scores(
        [text for _, text in train_rows],
        [text for _, text in rows],
        order,
        quantise_probability,
    )
    actual = collect_rows(
        ngram.score(make_documents_df(spark, rows), loaded_model, block_bytes=9000)
    )
    assert_same_rows(
        actual, [(doc_id, *scores) for (doc_id, _), scores in zip(rows, expected)]
    )


def test_training_and_scoring_handle_empty_input(spark):
    model = ngram.train(make_documents_df(spark, []))
    assert ngram.score(make_documents_df(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert ngram.score(make_documents_df(spark, []), model).collect() == []
