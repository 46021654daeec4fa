"""End-to-end pipeline tests on a synthetic corpus with one injected defect per stage."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    make_documents_df,
    generate_text,
)
from tests.test_executor_loss import simulate_executor_loss

FOOTER = generate_text(1000, 8)
LEAK = generate_text(1001, 15)
CLEAN_ROWS = [(i, generate_text(i)) for i in range(60)]
FOOTER_ROWS = [(100 + i, f"{generate_text(100 + i)}\n{FOOTER}") for i in range(6)]
LOW_QUALITY_ROWS = [
    (200 + i, generate_text(200 + i).upper().replace(" ", "!! ")) for i in range(30)
]
EXPECTED_DROPPED_ROWS = [
    (300, FOOTER),
    (301, generate_text(7)),
    (302, generate_text(8).replace(" ", "  ", 1)),
    (303, f"{generate_text(303)} {LEAK}"),
]


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    docs_df = make_documents_df(spark, rows).withColumns(
        {"n_chars": length("text"), "contaminated": lit("mine")}
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_ROWS[:40]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_ROWS[:20]
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_despite_executor_loss(
    spark, tmp_path, tokenizer_file
):
    data_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_ROWS
        + FOOTER_ROWS
        + LOW_QUALITY_ROWS
        + EXPECTED_DROPPED_ROWS
        + EDGE_CASE_ROWS,
    )
    docs_df, dropped_ids_by_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
    )
    schema = docs_df.schema
    remaining_ids = {
        doc_id
        for doc_id, _ in CLEAN_ROWS
        + FOOTER_ROWS
        + LOW_QUALITY_ROWS
        + EXPECTED_DROPPED_ROWS
    }
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        stage_input_rows, result_df = docs_df.collect(), stage(spark, docs_df, data_dir)
        simulate_executor_loss(spark)
        result_df.write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        dropped_ids_by_stage.append(
            remaining_ids - {row.doc_id for row in docs_df.select("doc_id").collect()}
        )
        remaining_ids -= dropped_ids_by_stage[-1]

    assert dropped_ids_by_stage == [
        {doc_id for doc_id, _ in LOW_QUALITY_ROWS},
        {300},
        {301, 302},
        {303},
        set(),
    ]
    assert [row.doc_id for row in stage_input_rows if FOOTER in (row.text or "")] == [
        100
    ]
    assert all(
        row.n_chars == len(row.text) and row.contaminated == "mine"
        for row in stage_input_rows
        if row.text
    )
    assert_clashing_columns_kept(stage_input_rows)
    assert docs_df.filter("piece = 0").count() == len(stage_input_rows)


@pytest.mark.usefixtures("tokenizer_file")
def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_tables(spark, tmp_path, [])).collect()
        == []
    )
