"""Tests for language identification, using synthetic languages."""

import numpy as np
import pytest

from spikewatch.llm import language_id
from spikewatch.llm.features import SparseRows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_clashing_columns_kept,
    make_documents_df,
    generate_text,
)


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark):
    # Language "aa" is written in two scripts, so it needs more than one centroid.
    lang_by_style = {"aa": "aa", "bb": "bb", "cc": "aa"}
    styles = list(SYLLABLES) * 30
    train_rows = [
        (i, generate_text(i, 20 + i, style)) for i, style in enumerate(styles)
    ]
    invalid_rows = [(None, None), (1, "123"), (2, "labelled with nothing")]
    model = language_id.fit(
        make_documents_df(
            spark,
            train_rows + invalid_rows,
            lang=[*map(lang_by_style.get, styles), "xx", "xx", None],
        )
    )
    assert set(model.languages) == {"aa", "bb"}

    held_out = [
        (100 + i, generate_text(100 + i, 150, style)) for i, style in enumerate(styles)
    ]
    uppercase = (500, generate_text(1, 150, "cc").upper())
    unknown_lang = (501, "qxj zzv qqq ka")
    no_letters = (502, "12 + 34!")
    rows = model.identify(
        make_documents_df(
            spark, [*held_out, *EDGE_CASE_ROWS, uppercase, unknown_lang, no_letters]
        )
    ).collect()
    assert len(rows) == len(held_out + EDGE_CASE_ROWS) + 3 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert_clashing_columns_kept(rows)
    rows_by_id = {row.doc_id: row for row in rows}
    assert [rows_by_id[doc_id].lang_pred for doc_id, _ in [*held_out, uppercase]] == [
        *map(lang_by_style.get, styles),
        "aa",
    ]
    assert (
        rows_by_id[501].nearest_lang,
        rows_by_id[501].rejected,
        rows_by_id[501].lang_pred,
    ) == ("aa", True, "und")
    assert {
        (rows_by_id[doc_id].nearest_lang, rows_by_id[doc_id].score)
        for doc_id in (502, 900, 901, 902)
    } == {("und", 0.0)}


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    model = language_id.fit(make_documents_df(spark, [], lang=[]))
    assert model.identify(make_documents_df(spark, [(1, "word")])).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
    assert model.identify(make_documents_df(spark, [])).collect() == []


def test_spherical_kmeans_separates_directions_and_drops_empty_clusters():
    vectors = SparseRows(
        np.arange(6), np.array([0, 0, 1, 1, 0]), np.ones(5, np.float32)
    )
    assert language_id.spherical_kmeans(vectors, k=3, width=2) == pytest.approx(
        np.eye(2)
    )
