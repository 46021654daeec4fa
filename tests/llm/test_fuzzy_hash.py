"""Tests for context-triggered piecewise hashing (fuzzy hashing)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spikewatch.llm.fuzzy_hash import (
    SIGNATURE_LENGTH,
    edit_distance,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


@settings(deadline=None)
@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_edit_distance_matches_brute_force(left, right):
    assert edit_distance(left, right) == brute_force.edit_distance(left, right)


def test_fingerprint_has_bounded_length_and_depends_only_on_text(spark):
    def collect_fingerprints(rows: list[tuple]) -> set[tuple]:
        return set(
            make_documents_df(spark, rows)
            .select("text", fingerprint(col("text")))
            .collect()
        )

    actual = collect_fingerprints(EDGE_CASE_ROWS)
    assert actual == collect_fingerprints(EDGE_CASE_ROWS[::-1]) and len(actual) == len(
        {text for _, text in EDGE_CASE_ROWS}
    )
    assert {(None, "3::"), ("", "3::")} < actual
    assert all(
        len(part) <= SIGNATURE_LENGTH
        for _, value in actual
        for part in value.split(":")
    )
    assert collect_fingerprints([]) == set()


def test_similarity_decreases_with_edit_size_regardless_of_position(spark):
    text = generate_text(1, 30_000)
    small_edits = [
        "Preface. " + text,
        text[:80_000] + "inserted" + text[80_000:],
        text + "!",
    ]
    versions = [
        text,
        *small_edits,
        text[: len(text) // 2] + generate_text(2, 15_000),
        generate_text(3, 30_000),
        generate_text(1, 20),
        None,
    ]
    pairs_df = make_documents_df(
        spark, list(enumerate(versions)), original=[text] * len(versions)
    )
    similarity = fingerprint_similarity(
        fingerprint(col("text")), fingerprint(col("original"))
    )
    scores = [
        score for _, score in sorted(pairs_df.select("doc_id", similarity).collect())
    ]
    identical, *edited, half_replaced, unrelated, much_shorter, null_text = scores
    assert (
        identical == 1 > max(edited)
        and min(edited) > 0.9
        and 0.3 < half_replaced < 0.7
        and unrelated < 0.2
    )
    assert much_shorter == null_text == 0


def test_signatures_are_compared_at_common_block_size(spark):
    pairs = [
        ("6:zzzzzzzz:abcd", "12:abXd:yy"),
        ("6:abcd:ab", "24:abcd:ab"),
        ("3::", "3::"),
        (None, "3::"),
    ]
    df = spark.createDataFrame(pairs, "one string, other string")
    assert [
        row[0] for row in df.select(fingerprint_similarity(df.one, df.other)).collect()
    ] == [0.75, 0.0, 1.0, None]
