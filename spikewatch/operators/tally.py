"""Weighted rows: distinct rows with their occurrence count in ``copies``.

Operators that accept these pre-aggregated rows in place of raw rows can share a single scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def ensure_weights(df: DataFrame) -> DataFrame:
    """Add a ``copies`` weight of 1 to each row, unless the column already exists."""
    return df if "copies" in df.columns else df.withColumn("copies", lit(1))


def count_by(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Count raw or weighted rows, grouped by ``columns``."""
    return ensure_weights(df).groupBy(*columns).agg(F.sum("copies").alias("copies"))


def weighted_count(condition: Column | None = None) -> Column:
    """Return the row count weighted by ``copies``, optionally limited to rows matching ``condition``."""
    weight = col("copies")
    return coalesce(
        F.sum(weight if condition is None else when(condition, weight)), lit(0)
    )


def weighted_mean(value: Column) -> Column:
    """Return the mean of ``value`` weighted by ``copies``. ``value`` must not be null."""
    return try_divide(F.sum(value * col("copies")), F.sum("copies"))
