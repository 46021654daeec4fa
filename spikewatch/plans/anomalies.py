"""Anomaly detection queries, using k-means models fitted on the stored history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spikewatch.anomaly import features, kmeans
from spikewatch.anomaly.evaluation import (
    compute_error_precision_recall,
    compute_model_drift,
)
from spikewatch.anomaly.model import cluster_table
from spikewatch.anomaly.per_service import fit_per_service
from spikewatch.anomaly.reports import anomalies, cluster_profile, slowest_anomalies
from spikewatch.jobs.dashboard import KMEANS_STARTS, CANDIDATE_K_VALUES
from spikewatch.jobs.training import INITIAL_CENTRES, retrain_model, train_model
from spikewatch.operators.latency import compute_status_density
from spikewatch.plans import sql_parts as sql
from spikewatch.plans.dashboard import PICKED_SERVICES
from spikewatch.scratch import new_workspace_path
from spikewatch.sources.archive import Archive
from spikewatch.sources.event_table import read_events
from spikewatch.sources.tables import read_table
from spikewatch.streaming.control import supervise
from spikewatch.streaming.scoring import start_anomaly_scoring


def _read_complete_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.filter_complete_events(Archive(spark, data_dir).events())


def _read_service_history(
    spark: SparkSession, data_dir: str, services: Sequence[str]
) -> DataFrame:
    return features.drop_missing_features(
        read_events(spark, Archive(spark, data_dir).path("stored_events"), services)
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's input features: z-scores of latency and status code for each complete event."""
    return features.standardize_features(Archive(spark, data_dir).events())


SCALED_FEATURES_SQL = f"""
SELECT event_time, service_name, log_level, host, response_time_ms, CAST(status_code AS DOUBLE) AS status_code_d,
       coalesce((latency - avg(latency) OVER ()) / nullif(stddev_samp(latency) OVER (), 0), 0) AS z_latency,
       coalesce((status_code - avg(status_code) OVER ()) / nullif(stddev_samp(status_code) OVER (), 0), 0)
           AS z_status
FROM {sql.STORED_EVENTS}
WHERE latency IS NOT NULL AND status_code IS NOT NULL AND service_name IS NOT NULL AND log_level IS NOT NULL
  AND host IS NOT NULL AND event_time IS NOT NULL
"""


def kmeans_anomalies(
    spark: SparkSession, data_dir: str, k: int = kmeans.CLUSTERS
) -> DataFrame:
    """Cluster events by latency and status code and return those in the smallest cluster, slowest first."""
    events = _read_complete_history(spark, data_dir)
    return anomalies(kmeans.fit(events, k), events)


def kmeans_cluster_profile(
    spark: SparkSession, data_dir: str, k: int = kmeans.CLUSTERS
) -> DataFrame:
    """Return each cluster's centre, size, spread and anomaly flag."""
    return cluster_profile(
        cluster_table(spark, [kmeans.fit(_read_complete_history(spark, data_dir), k)])
    )


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster profile for every k that the dashboard offers."""
    return cluster_profile(
        cluster_table(
            spark,
            kmeans.fit_each(
                _read_complete_history(spark, data_dir), CANDIDATE_K_VALUES
            ),
        ),
        "k",
    )


def kmeans_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and profile one model per service, so that each service is compared to its own latency baseline."""
    return cluster_profile(
        fit_per_service(_read_complete_history(spark, data_dir)), "service_name"
    )


def kmeans_warm_start(
    spark: SparkSession,
    data_dir: str,
    centres: Sequence[tuple[float, float]] = INITIAL_CENTRES,
) -> DataFrame:
    """Retrain from the given centres to keep cluster IDs stable, and save the updated centres."""
    model = retrain_model(
        Archive(spark, data_dir).events(), new_workspace_path(spark, "model"), centres
    )
    centre_cols = [
        col(f"member_{name}").alias(f"centre_{name}") for name in features.FEATURES
    ]
    return cluster_table(spark, [model]).select(
        "cluster", *centre_cols, "row_count", "is_outlier"
    )


def kmeans_best_of_ten_labels(
    spark: SparkSession, data_dir: str, services: Sequence[str] = PICKED_SERVICES
) -> DataFrame:
    """Label each event of the selected services with its cluster, using the best of ten initializations."""
    events = _read_service_history(spark, data_dir, services)
    labelled = kmeans.fit(events, starts=KMEANS_STARTS).score(events)
    return labelled.select(
        "event_time",
        "service_name",
        "log_level",
        "response_time_ms",
        "status_code",
        "cluster",
        "is_anomaly",
    )


def kmeans_top_anomalies(
    spark: SparkSession, data_dir: str, services: Sequence[str] = PICKED_SERVICES
) -> DataFrame:
    """Return the fifteen slowest events in the selected services' anomaly cluster."""
    events = _read_service_history(spark, data_dir, services)
    return slowest_anomalies(kmeans.fit(events, starts=KMEANS_STARTS), events)


def kmeans_cluster_density(
    spark: SparkSession, data_dir: str, services: Sequence[str] = PICKED_SERVICES
) -> DataFrame:
    """Count events by service, cluster, status code and latency bucket for the dashboard's scatter plot."""
    events = _read_service_history(spark, data_dir, services)
    return compute_status_density(
        kmeans.fit(events, starts=KMEANS_STARTS).score(events), "cluster", "is_anomaly"
    )


def anomaly_error_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-service precision and recall of the model's anomaly flags against logged errors."""
    events = _read_complete_history(spark, data_dir)
    return compute_error_precision_recall(kmeans.fit(events).score(events))


def anomaly_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cluster's share and spread between the history and new records, to show when to retrain."""
    model = kmeans.fit(_read_complete_history(spark, data_dir))
    return compute_model_drift(
        model, features.drop_missing_features(Archive(spark, data_dir).records())
    )


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model on the history and save it, then use it to score the new records as a stream."""
    archive = Archive(spark, data_dir)
    workspace = new_workspace_path(spark, "scoring")
    model_dir = f"{workspace}/model"
    table_path = f"{workspace}/table"
    if train_model(archive.events(), model_dir):
        records = archive.record_stream().drop("received_at", "log_level", "message")
        supervise(
            start_anomaly_scoring(
                records, model_dir, table_path, f"{workspace}/checkpoint"
            )
        )
    return read_table(
        spark,
        table_path,
        "batch_id bigint, timestamp string, service_name string, host string, response_time_ms double, "
        "status_code int, cluster int, c_latency double, c_status double, distance double, is_anomaly boolean",
    )
