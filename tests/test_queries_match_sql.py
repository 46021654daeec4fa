"""Test that each named query with a SQL equivalent matches DuckDB's rows, column names and types."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from spikewatch.plans.catalogue import named_queries, sql_statements
from tests.support import assert_matches_sql, get_physical_plan

ORDERED_QUERIES = {
    "service_summary",
    "service_summary_exact",
    "noisy_hosts_top10",
    "hourly_trend",
    "service_list",
    "minute_trend_filled",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", sql_statements())
def test_query_matches_reference_sql(
    spark, hostile_archive, empty_archive, request, subtests, name
):
    def check_query(data_dir: str) -> None:
        result_df = named_queries()[name](spark.newSession(), data_dir)
        assert_matches_sql(
            result_df, sql_statements()[name], data_dir, ordered=name in ORDERED_QUERIES
        )
        plan = get_physical_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

    # Spark planning dominates the runtime of small queries, so check the archives concurrently.
    archives = {"hostile": hostile_archive, "empty": empty_archive}
    if "TEST_DATA_DIR" in os.environ:
        archives["sample"] = request.getfixturevalue("sample_archive")
    with ThreadPoolExecutor() as pool:
        futures = {
            label: pool.submit(check_query, data_dir)
            for label, data_dir in archives.items()
        }
    for label, future in futures.items():
        with subtests.test(archive=label):
            future.result()


@pytest.mark.parametrize(
    "name", sorted(named_queries().keys() - sql_statements().keys())
)
def test_query_without_reference_sql_returns_no_rows_for_empty_archive(
    spark, empty_archive, name
):
    assert named_queries()[name](spark, empty_archive).collect() == []


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert not [
        name
        for name, query in named_queries().items()
        if not query.__doc__ or f"`{name}`" not in query_docs
    ]
