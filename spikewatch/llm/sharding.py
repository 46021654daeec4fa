"""Deterministic shuffling into evenly sized shards, using a Feistel permutation of the row numbers.

A row's shard and slot are a function of its row number, the row count and the seed, so a reader can
recompute them. Only built-in DataFrame functions are used.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from spikewatch.llm.rows import with_row_numbers, unique_column_name

FEISTEL_ROUNDS = 6


def assign_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Shard sizes differ by at most one row; slots are contiguous from 0.

    Rows are numbered by ``doc_id``, nulls first, and then by a hash of all their columns, so the result
    is independent of the input partitioning. Exact duplicate rows each get their own slot.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    position_col = unique_column_name(df, "position")
    numbered, row_count = with_row_numbers(df, [col("doc_id")], "row_number")
    shard_columns = {
        "shard": (col(position_col) % shards).cast("int"),
        "slot": _integer_divide(col(position_col), shards),
    }
    shuffled = numbered.withColumn(
        position_col, permute_index(col("row_number"), row_count, seed)
    )
    return shuffled.withColumns(shard_columns).drop(position_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard, with slots ascending when a shard's files are read in name order.

    A shard can be written by multiple tasks. ``output_dir`` must not already exist.
    """
    ordered = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map ``index`` through a permutation of ``range(count)`` determined by ``seed``.

    The Feistel network permutes the smallest square domain that contains the range. An out-of-range result
    is re-encrypted until it is in range (cycle walking). A walk never revisits a value, so its length is
    bounded by the number of out-of-range values in the domain.
    """
    radix = isqrt(max(count - 1, 0)) + 1

    def encrypt(value: Column) -> Column:
        return aggregate(
            sequence(lit(1), lit(FEISTEL_ROUNDS)), value.cast("long"), apply_round
        )

    def apply_round(value: Column, round_number: Column) -> Column:
        left = _integer_divide(value, radix)
        right = value % radix
        return (
            right * radix
            + (
                left
                + pmod(xxhash64(lit(seed).cast("long"), round_number, right), radix)
            )
            % radix
        )

    def cycle_walk_step(value: Column, _: Column) -> Column:
        return when(value < count, value).otherwise(encrypt(value))

    encrypted = encrypt(index)
    cycle_walked = aggregate(
        sequence(encrypted, encrypted + (radix * radix - count)),
        encrypted,
        cycle_walk_step,
    )
    return when(encrypted < count, encrypted).otherwise(cycle_walked)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
