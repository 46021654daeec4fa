"""Build the dashboard tables, each small enough for any front end to load."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spikewatch.anomaly import kmeans
from spikewatch.anomaly.features import drop_missing_features
from spikewatch.anomaly.model import cluster_table
from spikewatch.anomaly.reports import cluster_profile, slowest_anomalies
from spikewatch.functions.time import MINUTE
from spikewatch.jobs.parallel import side_by_side
from spikewatch.operators.alert_history import newest_first
from spikewatch.operators.hosts import noisiest_first, noisy_hosts
from spikewatch.operators.latency import compute_status_density
from spikewatch.operators.summaries import (
    exact_service_summary,
    kpis,
    service_list,
    worst_service_first,
)
from spikewatch.operators.tally import count_by
from spikewatch.operators.totals import host_and_time_totals
from spikewatch.operators.trends import compute_minute_trend
from spikewatch.scratch import cached
from spikewatch.sources.event_table import read_events, read_service_names
from spikewatch.sources.tables import (
    read_alerts,
    overwrite_table,
    overwrite_as_single_file,
)

CANDIDATE_K_VALUES = range(2, 7)
KMEANS_STARTS = 10


def refresh_dashboard(
    spark: SparkSession,
    event_table: str,
    alert_table: str,
    output_dir: str,
    services: Sequence[str] | None = None,
    k: int = kmeans.CLUSTERS,
    first_date: date | None = None,
    last_date: date | None = None,
) -> None:
    """Overwrite the dashboard tables under ``output_dir`` for ``services`` (default: all non-null services).

    ``service_list`` and ``alerts`` always cover every service and date. ``clusters``, ``anomalies`` and
    ``density`` (the scatter plot grid) are empty when there are too few events to fit a model.
    """
    if k not in CANDIDATE_K_VALUES:
        raise ValueError(
            f"k must be from {CANDIDATE_K_VALUES[0]} to {CANDIDATE_K_VALUES[-1]}, not {k}"
        )
    events_df = read_events(spark, event_table, services, first_date, last_date).filter(
        col("service_name").isNotNull()
    )

    def write_summary(table: str, df: DataFrame, *sort_cols) -> None:
        overwrite_as_single_file(df, f"{output_dir}/{table}", sort_cols)

    def write_table(table: str, df: DataFrame) -> None:
        overwrite_table(df, f"{output_dir}/{table}")

    def write_traffic() -> None:
        host_totals_df, minute_totals_df = host_and_time_totals(events_df, MINUTE)
        write_summary(
            "hosts",
            noisy_hosts(host_totals_df.dropna(subset=["host"])),
            *noisiest_first(),
        )
        write_table("minutes", compute_minute_trend(minute_totals_df))

    # Cache the counts so the KPIs, service summary, density grid and model share a single scan.
    with cached(
        count_by(
            events_df, "service_name", "response_time_ms", "status_code", "is_error"
        )
    ) as counts_df:

        def write_anomalies() -> None:
            model = kmeans.fit(drop_missing_features(counts_df), k, KMEANS_STARTS)
            clusters_df = cluster_profile(cluster_table(spark, [model]))
            side_by_side(
                spark,
                lambda: write_summary("clusters", clusters_df, "row_count", "cluster"),
                lambda: write_summary(
                    "anomalies",
                    slowest_anomalies(model, drop_missing_features(events_df)),
                    "position",
                ),
                lambda: write_table(
                    "density",
                    compute_status_density(
                        model.score(drop_missing_features(counts_df)), "cluster"
                    ),
                ),
            )

        side_by_side(
            spark,
            write_anomalies,
            lambda: write_summary("kpis", kpis(counts_df), "total_events"),
            lambda: write_summary(
                "services", exact_service_summary(counts_df), *worst_service_first()
            ),
            write_traffic,
            lambda: write_table(
                "service_list", service_list(read_service_names(spark, event_table))
            ),
            lambda: write_table(
                "alerts", read_alerts(spark, alert_table).orderBy(*newest_first())
            ),
        )
