"""Row numbers and running aggregates over a table or group of any size, without a single-task sort.

A window moves all rows of a partition to one task. Here the rows are range-partitioned by the sort
keys, each range is scanned independently, and only one aggregate per range is carried forward.
These functions evaluate their input eagerly, because the range boundaries must not change afterwards.
In all of them, ``order_by`` must have no ties, and preceding rows are limited to the same ``per`` group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    spark_partition_id,
    zeroifnull,
)

from spikewatch.operators.joins import join_null_safe
from spikewatch.scratch import checkpointed

SortKeys = Sequence[Column | str]


def with_preceding_sum(
    df: DataFrame,
    order_by: SortKeys,
    value: Column,
    output_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows, or zero if there are none."""
    preceding_sum = zeroifnull("_carried") + zeroifnull("_within")
    return _prefix_scan_by_range(df, order_by, per, value, F.sum).select(
        *df.columns, preceding_sum.alias(output_col)
    )


def with_preceding_max(
    df: DataFrame,
    order_by: SortKeys,
    value: Column,
    output_col: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum of ``value`` over preceding rows, or null if there are none."""
    preceding_max = greatest("_carried", "_within")
    return _prefix_scan_by_range(df, order_by, per, value, F.max).select(
        *df.columns, preceding_max.alias(output_col)
    )


def with_row_number(
    df: DataFrame, order_by: SortKeys, per: Sequence[str] = ()
) -> DataFrame:
    """Add a ``position`` column containing the 1-based row number."""
    return with_preceding_sum(df, order_by, lit(1), "position", per).withColumn(
        "position", col("position") + 1
    )


def _prefix_scan_by_range(
    df: DataFrame,
    order_by: SortKeys,
    per: Sequence[str],
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate ``value`` over preceding ranges (``_carried``) and preceding rows in the same range (``_within``)."""
    helper_cols = {"_range": spark_partition_id(), "_whole": lit(True)}
    partitioned_df = checkpointed(
        df.repartitionByRange(*per, *order_by).withColumns(helper_cols)
    )
    num_partitions = partitioned_df.rdd.getNumPartitions()
    range_group_keys = ["_range", *per]
    scanned_df = partitioned_df.repartitionById(
        num_partitions or 1, "_range"
    ).withColumn(
        "_within",
        agg_func(value).over(_preceding_rows_window(range_group_keys, order_by)),
    )
    if num_partitions <= 1:
        return scanned_df.withColumn("_carried", lit(None))

    # Only a range's first group can start in an earlier range, so there are fewer carry-over rows than ranges.
    carryover_df = (
        partitioned_df.groupBy("_whole", *range_group_keys)
        .agg(agg_func(value).alias("_total"))
        .select(
            *range_group_keys,
            agg_func(col("_total"))
            .over(_preceding_rows_window(["_whole", *per], ["_range"]))
            .alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )
    return join_null_safe(scanned_df, broadcast(carryover_df), range_group_keys, "left")


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: SortKeys
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
