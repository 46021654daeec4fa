"""Deterministic sampling of training data with hard row and byte limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    log2,
    octet_length,
    row_number,
    shiftright,
    xxhash64,
)

from spikewatch.llm.staging import materialize, materialize_scoped

_BUCKETS_PER_DOUBLING = 8


def bounded_sample(
    df: DataFrame, max_rows: int, max_bytes: int, per: Sequence[str] = ()
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows and ``max_bytes`` of ``text`` from each stratum defined by ``per``.

    Rows are selected in order of their hash, which is added as ``draw``, so the sample is independent
    of the input partitioning. Only hashes are ranked, and a task ranks little more than ``max_rows`` of them.
    The sampled hashes are broadcast, so the caller must bound the cardinality of ``per``.
    """
    hashed = df.withColumn("draw", xxhash64(*df.columns))
    sizes = hashed.select(
        xxhash64(lit(0), *per).alias("stratum"),
        "draw",
        octet_length("text").alias("bytes"),
    )
    stratum_window = Window.partitionBy("stratum").orderBy("draw")
    with materialize_scoped(
        sizes.filter(col("bytes") <= max_bytes).distinct(), "all-draws"
    ) as candidates:
        selected = (
            _filter_lowest_buckets(candidates, max_rows)
            .withColumns(
                {
                    "rank": row_number().over(stratum_window),
                    "total": F.sum("bytes").over(stratum_window),
                }
            )
            .filter((col("rank") <= max_rows) & (col("total") <= max_bytes))
        )
        sampled_hashes = materialize(selected.select("draw"), "draws")
    return hashed.join(broadcast(sampled_hashes), "draw", "left_semi").distinct()


def _filter_lowest_buckets(hashes: DataFrame, count: int) -> DataFrame:
    """Keep all rows in the log-scale buckets that contain each stratum's ``count`` lowest hashes.

    Hashes are uniform, so the last bucket adds at most about 10% more rows, regardless of stratum size.
    """
    nonnegative_hash = shiftright("draw", 2) + (1 << 61)
    bucketed = hashes.withColumn(
        "band", floor(log2(nonnegative_hash + 1) * _BUCKETS_PER_DOUBLING)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("band")
    ) - col("count")
    lowest_buckets = (
        bucketed.groupBy("stratum", "band")
        .count()
        .withColumn("below", preceding_count)
        .filter(col("below") < count)
    )
    return bucketed.join(broadcast(lowest_buckets), ["stratum", "band"], "left_semi")
