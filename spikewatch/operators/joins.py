"""Null-safe joins against aggregated data, with broadcasts based on measured size instead of planner estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, zeroifnull

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

_FIELD_BYTES = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``.

    A null-safe join reshuffles an aggregated side, which lets adaptive execution split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(lookup: DataFrame, further_fields: int = 0) -> bool:
    """Check if a materialized table of strings and scalars, plus ``further_fields`` per row, fits the broadcast limit."""
    fixed_bytes = lit(_FIELD_BYTES * (1 + len(lookup.columns) + further_fields))
    string_bytes = [
        zeroifnull(octet_length(name))
        for name, dtype in lookup.dtypes
        if dtype == "string"
    ]
    return (
        lookup.agg(F.sum(sum(string_bytes, fixed_bytes))).first()[0] or 0
    ) <= BROADCAST_LIMIT_BYTES


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large ``df`` to a materialized ``lookup`` with one row per key, broadcasting the lookup if it fits.

    Spark estimates an aggregate to be about as large as its input, and would shuffle all of ``df`` before
    learning the actual size. A lookup over the limit falls back to a shuffle join, where adaptive
    execution splits skewed partitions.
    """
    return join_null_safe(
        df, broadcast(lookup) if fits_broadcast(lookup) else lookup, keys, how
    )
