"""Model evaluation: precision and recall against log levels (the only available labels), and drift on new data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt, try_divide

from spikewatch.anomaly.model import AnomalyModel, cluster_table
from spikewatch.functions.measures import event_counts
from spikewatch.scratch import checkpointed


def compute_error_precision_recall(scored_df: DataFrame) -> DataFrame:
    """Compute per-service precision and recall of the anomaly flag, using errors as the ground truth."""
    is_anomaly = col("is_anomaly")
    return (
        scored_df.groupBy("service_name")
        .agg(
            *event_counts(),
            count_if(is_anomaly).alias("anomalies"),
            count_if(is_anomaly & (col("is_error") == 1)).alias("anomalous_errors"),
        )
        .withColumns(
            {
                "error_precision": try_divide("anomalous_errors", "anomalies"),
                "error_recall": try_divide("anomalous_errors", "errors"),
            }
        )
    )


def compute_model_drift(model: AnomalyModel, fresh_df: DataFrame) -> DataFrame:
    """Compare each cluster's row share and spread between the training data and ``fresh_df``.

    Spread is the root mean square distance to the centre, in standard deviations. A change in share means
    the traffic distribution has shifted; a wider spread means the centres no longer fit the data.
    """
    distance = col("distance")
    fresh_stats_df = checkpointed(
        model.score(fresh_df)
        .groupBy("cluster")
        .agg(
            count("*").alias("fresh_rows"),
            sqrt(avg(distance * distance)).alias("fresh_spread"),
        )
    )
    trained_total = sum(cluster.row_count for cluster in model.clusters)
    fresh_total = fresh_stats_df.agg(F.sum("fresh_rows")).first()[0] or 0
    return (
        cluster_table(fresh_df.sparkSession, [model])
        .join(fresh_stats_df, "cluster", "left")
        .fillna(0, ["fresh_rows"])
        .select(
            "cluster",
            "is_outlier",
            col("row_count").alias("trained_rows"),
            try_divide("row_count", lit(trained_total)).alias("trained_share"),
            sqrt(try_divide("cost", "row_count")).alias("trained_spread"),
            "fresh_rows",
            try_divide("fresh_rows", lit(fresh_total)).alias("fresh_share"),
            "fresh_spread",
        )
    )
