"""Per-service k-means models. The set of services depends on the data, so the models are kept in a DataFrame."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    struct,
    udf,
)

from spikewatch.anomaly.centres import (
    CLUSTER_SCHEMA,
    describe_clusters,
    next_centres,
    starting_centres,
)
from spikewatch.anomaly.features import (
    Scaling,
    count_distinct_points,
    scaling_mean_aggs,
    scaling_weight_aggs,
)
from spikewatch.anomaly.kmeans import (
    CENTRES_TYPE,
    CLUSTERS,
    MAX_ROUNDS,
    MIN_ROWS_PER_CLUSTER,
    SEED,
    TOLERANCE,
    grid_of,
    members_of,
)
from spikewatch.operators.joins import fits_broadcast
from spikewatch.scratch import cached, checkpointed

_SERVICE_COLUMN = "service_name"
_SERVICE_SCALING_COLUMNS = [_SERVICE_COLUMN, *Scaling._fields]

# Joins a table with one row per service to that service's points.
JoinPointsFn = Callable[[DataFrame], DataFrame]


def fit_per_service(df: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Fit a model for each service with enough rows. Return one row per cluster in the saved model schema.

    All services are trained in the same aggregations, so a very large service is distributed across many tasks.
    """
    with cached(count_distinct_points(df, _SERVICE_COLUMN)) as points_df:
        means_df = checkpointed(
            points_df.groupBy(_SERVICE_COLUMN)
            .agg(*scaling_mean_aggs())
            .filter(col("n") >= MIN_ROWS_PER_CLUSTER * k)
            .drop("n")
        )
        can_broadcast = fits_broadcast(means_df, further_fields=4 * (k + 1))

        def join_points(params_df: DataFrame) -> DataFrame:
            return points_df.join(
                broadcast(params_df) if can_broadcast else params_df, _SERVICE_COLUMN
            )

        scaling_df = (
            join_points(means_df).groupBy(*means_df.columns).agg(*scaling_weight_aggs())
        )
        return _run_kmeans(
            join_points,
            checkpointed(_initialize_centres(join_points(scaling_df), k, seed)),
            k,
        )


def _feature_array(prefix: str) -> Column:
    return array(f"{prefix}_ms", f"{prefix}_status")


def _initialize_centres(scaled_points_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Return each service's scaling parameters and initial ``centres``, chosen from a bounded-size grid."""

    @udf(returnType=CENTRES_TYPE, useArrow=True)
    def choose_centres(
        cells: list[Row], mean: list[float], weight: list[float]
    ) -> list:
        return starting_centres(cells, mean, weight, k, seed)

    cells = collect_list(struct("ms", "status", "copies"))
    return (
        grid_of(scaled_points_df, *_SERVICE_SCALING_COLUMNS)
        .groupBy(*_SERVICE_SCALING_COLUMNS)
        .agg(
            choose_centres(
                cells, _feature_array("mean"), _feature_array("weight")
            ).alias("centres")
        )
    )


def _run_kmeans(join_points: JoinPointsFn, models_df: DataFrame, k: int) -> DataFrame:
    """Run Lloyd's algorithm, excluding each service from further iterations once it converges."""

    @udf(
        returnType=f"clusters array<struct<{CLUSTER_SCHEMA}>>, centres {CENTRES_TYPE}",
        useArrow=True,
    )
    def update_centres(
        centres: list[Row], members: list[Row], weight: list[float], is_last: bool
    ) -> tuple:
        new_centres = (
            None if is_last else next_centres(centres, members, weight, TOLERANCE)
        )
        return describe_clusters(centres, members), new_centres

    finished_dfs = []
    for iteration in range(1, MAX_ROUNDS + 1):
        members_df = members_of(join_points(models_df), _SERVICE_COLUMN, k)
        update = update_centres(
            "centres", "members", _feature_array("weight"), lit(iteration == MAX_ROUNDS)
        )
        updated_df = checkpointed(
            members_df.groupBy(_SERVICE_COLUMN)
            .agg(collect_list(struct(*members_df.columns)).alias("members"))
            .join(models_df, _SERVICE_COLUMN)
            .select(*_SERVICE_SCALING_COLUMNS, update.alias("outcome"))
        ).select(*_SERVICE_SCALING_COLUMNS, "outcome.*")
        is_finished = col("centres").isNull()
        finished_dfs.append(
            updated_df.filter(is_finished).withColumn("rounds", lit(iteration))
        )
        models_df = updated_df.filter(~is_finished).drop("clusters")
        if models_df.isEmpty():
            break
    return reduce(DataFrame.union, finished_dfs).select(
        *_SERVICE_SCALING_COLUMNS, inline("clusters"), "rounds"
    )
