"""Test that query results do not depend on executor-local state."""

import pytest
from spikewatch.anomaly.features import filter_complete_events
from spikewatch.plans.catalogue import named_queries, sql_statements
from tests.support import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Simulate an executor failure by dropping all cached blocks and shuffle outputs."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "name",
    ["service_summary_exact", "alert_feed", "host_peer_comparison", "service_silences"],
)
def test_query_recovers_from_executor_loss_between_passes(
    spark, hostile_archive, as_if_large, name
):
    result_df = named_queries()[name](spark, hostile_archive)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, sql_statements()[name], hostile_archive)
