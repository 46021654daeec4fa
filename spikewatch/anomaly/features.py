"""Extraction and scaling of the model's two features: latency (``ms``) and status code (``status``)."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    least,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from spikewatch.functions.numeric import is_finite, null_if_constant
from spikewatch.operators.tally import weighted_count, weighted_mean, count_by

FEATURES = ("ms", "status")


class Scaling(NamedTuple):
    """Standardization parameters, where a z-score is ``(value - mean) * weight``.

    The weight is 1 / sample standard deviation, or 0 for a constant feature.
    """

    mean_ms: float = 0.0
    mean_status: float = 0.0
    weight_ms: float = 1.0
    weight_status: float = 1.0

    @property
    def mean(self) -> tuple[float, float]:
        return self.mean_ms, self.mean_status

    @property
    def weight(self) -> tuple[float, float]:
        return self.weight_ms, self.weight_status

    def columns(self) -> dict[str, Column]:
        """Return the parameters as literal columns for :func:`z_score` and distance calculations."""
        return {
            name: lit(value).cast("double") for name, value in self._asdict().items()
        }


def drop_missing_features(df: DataFrame) -> DataFrame:
    """Keep rows with a finite latency and a non-null status code."""
    return df.filter(
        is_finite(col("response_time_ms")) & col("status_code").isNotNull()
    )


def has_report_fields() -> Column:
    """Return true when all non-feature columns shown in an anomaly report are non-null."""
    return reduce(
        and_,
        (
            col(name).isNotNull()
            for name in ("event_time", "service_name", "log_level", "host")
        ),
    )


def filter_complete_events(events_df: DataFrame) -> DataFrame:
    """Keep events that have both features and all other anomaly report fields."""
    return drop_missing_features(events_df).filter(has_report_fields())


def with_features(df: DataFrame) -> DataFrame:
    """Add :data:`FEATURES` as double columns."""
    return df.withColumns(
        {"ms": col("response_time_ms"), "status": col("status_code").cast("double")}
    )


def count_distinct_points(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per distinct feature vector within each group.

    Latency values repeat heavily, so the result is tiny compared with a large event history.
    """
    return count_by(with_features(df), *group_cols, *FEATURES)


def scaling_mean_aggs() -> list[Column]:
    """Return aggregates over weighted points for the row count ``n`` and the :class:`Scaling` means."""
    return [
        weighted_count().alias("n"),
        *[weighted_mean(col(name)).alias(f"mean_{name}") for name in FEATURES],
    ]


def scaling_weight_aggs() -> list[Column]:
    """Return aggregates for the :class:`Scaling` weights. The input points must include the mean columns.

    This needs a second pass because raw sums of squares suffer catastrophic cancellation for low-variance features.
    """

    def weight_agg(name: str) -> Column:
        deviation = col(name) - col(f"mean_{name}")
        inverse_variance = try_divide(
            F.sum("copies") - 1, F.sum(deviation * deviation * col("copies"))
        )
        return zeroifnull(null_if_constant(name, sqrt(inverse_variance))).alias(
            f"weight_{name}"
        )

    return [weight_agg(name) for name in FEATURES]


def z_score(value: Column, feature: str) -> Column:
    """Standardize ``value`` using the row's scaling columns. Adding zero avoids -0.0."""
    return (value - col(f"mean_{feature}")) * col(f"weight_{feature}") + 0.0


def with_nearest_centre(df: DataFrame, centres: Sequence[Column]) -> DataFrame:
    """Add the nearest centre's ``cluster`` and ``squared_distance``. Requires feature and weight columns.

    Each centre is a struct of unscaled features, or null if the row's model has fewer clusters.
    Subtracting before scaling keeps ties exact for points midway between two centres; ties go to the lowest index.
    """

    def squared_distance(centre: Column) -> Column:
        delta_ms, delta_status = (
            (col(name) - centre[name]) * col(f"weight_{name}") for name in FEATURES
        )
        return delta_ms * delta_ms + delta_status * delta_status

    distances = {
        f"_distance_{index}": squared_distance(centre)
        for index, centre in enumerate(centres)
    }
    min_distance = least(*distances, lit(None))
    nearest = coalesce(
        *[
            when(col(name) == min_distance, index)
            for index, name in enumerate(distances)
        ]
    )
    return (
        df.withColumns(distances)
        .withColumns({"cluster": nearest, "squared_distance": min_distance})
        .drop(*distances)
    )


def standardize_features(events_df: DataFrame) -> DataFrame:
    """Return complete events with latency and status code z-scores, computed over all complete events."""
    features_df = with_features(filter_complete_events(events_df))
    weights = [
        zeroifnull(try_divide(lit(1.0), null_if_constant(name, stddev_samp(name))))
        for name in FEATURES
    ]
    scaling = Scaling(*features_df.agg(*map(avg, FEATURES), *weights).first())
    return features_df.withColumns(scaling.columns()).select(
        "event_time",
        "service_name",
        "log_level",
        "host",
        "response_time_ms",
        col("status").alias("status_code_d"),
        z_score(col("ms"), "ms").alias("z_latency"),
        z_score(col("status"), "status").alias("z_status"),
    )
