"""Train the anomaly model on historical events and save it for streaming queries and later runs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from spikewatch.anomaly import kmeans
from spikewatch.anomaly.centres import Cluster, Pair
from spikewatch.anomaly.features import filter_complete_events
from spikewatch.anomaly.model import AnomalyModel, load_model, save_model

# (latency, status) centres for fast successes, fast client errors and slow server errors.
INITIAL_CENTRES = ((80, 200), (80, 400), (900, 500))


def train_model(
    events: DataFrame, model_dir: str, k: int = kmeans.CLUSTERS
) -> AnomalyModel:
    """Train a model from scratch and save it. If there are too few events, any saved model is left unchanged."""
    model = kmeans.fit(filter_complete_events(events), k)
    if model:
        save_model(events.sparkSession, model, model_dir)
    return model


def retrain_model(
    events: DataFrame, model_dir: str, initial_centres: Sequence[Pair] = INITIAL_CENTRES
) -> AnomalyModel:
    """Refit from the saved centres, or ``initial_centres`` if there are none, and save the updated model.

    Warm-starting keeps cluster IDs stable across runs.
    """
    spark = events.sparkSession
    model = kmeans.refit(
        filter_complete_events(events),
        load_model(spark, model_dir).centres or initial_centres,
    )
    if model:
        model = replace(model, clusters=tuple(map(_recentre_cluster, model.clusters)))
        save_model(spark, model, model_dir)
    return model


def _recentre_cluster(cluster: Cluster) -> Cluster:
    """Move the centre to the mean of its members. A fit that hits the iteration limit skips this final update."""
    if not cluster.row_count:
        return cluster
    return cluster._replace(
        centre_ms=cluster.member_ms, centre_status=cluster.member_status
    )
