"""Score streaming records with a saved anomaly model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spikewatch.anomaly.features import drop_missing_features
from spikewatch.anomaly.model import load_model
from spikewatch.streaming.control import start_stateless


def start_anomaly_scoring(
    records: DataFrame,
    model_dir: str,
    table: str,
    checkpoint: str,
    every: float | None = None,
) -> StreamingQuery:
    """Score records that have a latency and a status code, and append them with their cluster and distance.

    The model is loaded once and applied as column expressions, with no state, shuffle or refitting.
    """
    model = load_model(records.sparkSession, model_dir)
    if not model:
        raise FileNotFoundError(f"No anomaly model has been saved at {model_dir}")
    return start_stateless(
        model.score(drop_missing_features(records)),
        "anomaly_scoring",
        table,
        checkpoint,
        every,
    )
