"""Validate the anomaly model against brute-force NumPy implementations and MLlib."""

from collections import Counter

import numpy as np
import pytest
from spikewatch.anomaly.features import filter_complete_events, standardize_features
from spikewatch.plans import anomalies
from spikewatch.plans.dashboard import PICKED_SERVICES
from tests.support import assert_same_rows, open_archive, collect_rows

HAS_FEATURES_SQL = "isfinite(response_time_ms) AND status_code IS NOT NULL"
IS_COMPLETE_SQL = f"{HAS_FEATURES_SQL} AND COLUMNS('event_time|service_name|log_level|host') IS NOT NULL"


def fetch_features(
    data_dir: str, table: str, condition: str
) -> tuple[np.ndarray, list[tuple]]:
    """Return the feature matrix and (service, error flag) pairs for rows matching ``condition``."""
    with open_archive(data_dir) as connection:
        columns = "response_time_ms, status_code, service_name, log_level IN ('ERROR', 'CRITICAL')"
        rows = connection.sql(
            f"SELECT {columns} FROM {table} WHERE {condition}"
        ).fetchall()
    return np.array([row[:2] for row in rows]), [row[2:] for row in rows]


def standardize(points: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    reference = points if reference is None else reference
    return (points - reference.mean(axis=0)) / reference.std(axis=0, ddof=1)


def assign_clusters(
    scaled: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    squared_distances = ((scaled[:, None] - centres) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def run_lloyd(
    scaled: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm and return the cluster labels from the final iteration."""
    labels = None
    for _ in range(max_iterations):
        labels, previous_labels = assign_clusters(scaled, centres)[0], labels
        if np.array_equal(labels, previous_labels):
            break
        clusters = [scaled[labels == cluster_id] for cluster_id in range(len(centres))]
        centres = np.array(
            [
                points.mean(axis=0) if len(points) else centre
                for points, centre in zip(clusters, centres)
            ]
        )
    return labels


def inertia(scaled: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        scaled[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def get_centres(profile: list) -> np.ndarray:
    return np.array([(row.c_latency, row.c_status) for row in profile])


@pytest.fixture(scope="module", params=["sample_archive", "hostile_archive"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def history(data_dir) -> np.ndarray:
    return fetch_features(data_dir, "stored_events", IS_COMPLETE_SQL)[0]


@pytest.fixture(scope="module")
def profile(spark, data_dir) -> list:
    return sorted(anomalies.kmeans_cluster_profile(spark, data_dir).collect())


@pytest.fixture(scope="module")
def anomalous(history, profile) -> np.ndarray:
    return np.array([row.is_outlier for row in profile])[
        assign_clusters(standardize(history), get_centres(profile))[0]
    ]


def test_anomalies_match_outlier_cluster_sorted_by_latency_desc(
    spark, data_dir, history, anomalous
):
    actual = collect_rows(
        anomalies.kmeans_anomalies(spark, data_dir), "response_time_ms", "status_code_d"
    )
    assert Counter(actual) == Counter(map(tuple, history[anomalous].tolist()))
    assert [ms for ms, _ in actual] == sorted((ms for ms, _ in actual), reverse=True)


def test_error_agreement_matches_reference_counts(spark, data_dir, anomalous):
    services, is_error = map(
        np.array, zip(*fetch_features(data_dir, "stored_events", IS_COMPLETE_SQL)[1])
    )
    expected = []
    for service in set(services.tolist()):
        service_mask = services == service
        events, errors, flagged, flagged_errors = (
            int((service_mask & mask).sum())
            for mask in (service_mask, is_error, anomalous, is_error & anomalous)
        )
        ratios = [
            flagged_errors / total if total else None for total in (flagged, errors)
        ]
        expected.append((service, events, errors, flagged, flagged_errors, *ratios))
    assert_same_rows(
        collect_rows(anomalies.anomaly_error_agreement(spark, data_dir)), expected
    )


def test_new_records_are_scored_with_trained_scaler_and_centres(
    spark, data_dir, history, profile
):
    new_features = fetch_features(data_dir, "log_records", HAS_FEATURES_SQL)[0]
    labels, squared_distances = assign_clusters(
        standardize(new_features, history), get_centres(profile)
    )
    expected = [
        (ms, int(status), *profile[label][:3], distance, profile[label].is_outlier)
        for (ms, status), label, distance in zip(
            new_features.tolist(), labels, np.sqrt(squared_distances).tolist()
        )
    ]
    scored_df = anomalies.stream_anomaly_scoring(spark, data_dir)
    assert_same_rows(
        collect_rows(scored_df.drop("batch_id", "timestamp", "service_name", "host")),
        expected,
    )

    drift = sorted(anomalies.anomaly_model_drift(spark, data_dir).collect())
    assert [row.trained_share for row in drift] == pytest.approx(
        [row.row_count / len(history) for row in profile]
    )
    assert [row.fresh_share for row in drift] == pytest.approx(
        np.bincount(labels) / len(new_features)
    )
    assert [row.fresh_spread**2 * row.fresh_rows for row in drift] == pytest.approx(
        np.bincount(labels, squared_distances)
    )


def test_best_of_ten_matches_reference_inertia_and_is_consistent_across_views(
    spark, data_dir
):
    expected_points = fetch_features(
        data_dir,
        "stored_events",
        f"{HAS_FEATURES_SQL} AND service_name IN {PICKED_SERVICES}",
    )[0]
    labelled_rows = anomalies.kmeans_best_of_ten_labels(spark, data_dir).collect()
    points = np.array(
        [(row.response_time_ms, row.status_code) for row in labelled_rows]
    )
    assert sorted(points.tolist()) == sorted(expected_points.tolist())

    scaled = standardize(points)
    labels = np.array([row.cluster for row in labelled_rows])
    rng = np.random.default_rng(0)
    best_inertia = min(
        inertia(scaled, run_lloyd(scaled, rng.choice(scaled, 3, replace=False), 300))
        for _ in range(30)
    )
    assert inertia(scaled, labels) <= 1.001 * best_inertia

    cluster_sizes = np.bincount(labels)
    assert [row.is_anomaly for row in labelled_rows] == (
        labels == cluster_sizes.argmin()
    ).tolist()
    top_latencies = sorted(
        points[labels == cluster_sizes.argmin(), 0].tolist(), reverse=True
    )[:15]
    top_anomalies_df = anomalies.kmeans_top_anomalies(spark, data_dir)
    assert collect_rows(
        top_anomalies_df, "position", "response_time_ms", "cluster_size"
    ) == [
        (position, ms, cluster_sizes.min())
        for position, ms in enumerate(top_latencies, 1)
    ]
    density_totals_df = (
        anomalies.kmeans_cluster_density(spark, data_dir)
        .groupBy("cluster")
        .sum("events")
    )
    assert sorted(collect_rows(density_totals_df)) == list(enumerate(cluster_sizes))
