"""Tests for the named queries on the sample corpus: held-out accuracy, digests and Python UDF usage."""

import hashlib
import random
import zlib
from unittest import mock

import pandas as pd
import pytest

from spikewatch.llm import queries
from tests.llm import brute_force


@pytest.fixture(scope="module")
def corpus(sample_archive) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{sample_archive}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def run(spark, sample_archive):
    return (
        lambda query: query(spark, sample_archive)
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def without_python_tasks():
    with mock.patch(
        "pyspark.sql.udf._wrap_function",
        side_effect=AssertionError("A Python function was shipped"),
    ):
        yield


def test_ngram_model_beats_unigram_baseline_on_held_out_documents(run, corpus):
    scores = run(queries.ngram_scores)
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in corpus.index
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


def test_quality_predictions_are_accurate_on_held_out_documents(run, sample_archive):
    labels = pd.read_parquet(f"{sample_archive}/labels.parquet").set_index("doc_id")
    held_out = run(queries.quality_scores).join(labels, how="inner").query("held_out")
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_language_predictions_are_accurate_on_held_out_documents(run, corpus):
    held_out = run(queries.language_predictions).join(corpus).query("held_out")
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.98 and held_out.rejected.mean() < 0.05


def test_benchmark_overlap_counts_and_digests_match_brute_force(
    run, corpus, sample_archive, without_python_tasks
):
    items = pd.read_parquet(f"{sample_archive}/benchmark.parquet").values.tolist()
    assert run(queries.benchmark_overlap).values.tolist() == [
        [
            n_words,
            len(matches),
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(matches),
        ]
        for n_words, matches, item_ids in brute_force.find_contamination(
            corpus.text, items
        )
    ]


def test_removes_repeated_passages_of_at_least_400_bytes_regardless_of_word_count(
    spark, tmp_path
):
    # Two synthetic passages of 80 words each, 399 and 400 bytes long.
    rng = random.Random(0)
    short, long = (
        " ".join(rng.randbytes(2).hex() for _ in range(80)) + suffix
        for suffix in ("", ".")
    )
    texts = [f"<{short}>", f"[{short}]", f"<{long}>", f"[{long}]"]
    pd.DataFrame({"doc_id": range(4), "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    expected = [
        (401, 0, 0, texts[0]),
        (401, 0, 0, texts[1]),
        (402, 400, 1, "<>"),
        (402, 400, 1, "[]"),
    ]
    assert sorted(queries.repeated_passages(spark, str(tmp_path)).collect()) == [
        (doc_id, *counts, hashlib.sha256(cleaned_text.encode()).hexdigest())
        for doc_id, (*counts, cleaned_text) in enumerate(expected)
    ]


def test_boilerplate_removal_drops_small_fraction_of_lines(
    run, corpus, without_python_tasks
):
    cleaned = run(queries.boilerplate_lines)
    assert 0 < cleaned.n_dropped.sum() < 0.2 * cleaned.n_lines.sum()
    assert ((cleaned.text == corpus.text) == (cleaned.n_dropped == 0)).all()


def test_shards_include_text_size_and_checksum(run, corpus, without_python_tasks):
    shards = run(queries.shuffled_shards)
    expected = [
        [len(data) + 1, zlib.crc32(data)] for data in corpus.text.str.encode("utf-8")
    ]
    assert shards[["size", "text_crc32"]].values.tolist() == expected
    assert shards.shard.nunique() == queries.SHARDS
