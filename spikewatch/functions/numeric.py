"""Numeric helpers that safely handle nulls, NaN and infinities."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, lit, ln, rint, signum, when


def is_finite(value: Column) -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so two comparisons suffice."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates ignore them."""
    return when(is_finite(value), value)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half up, compensating for floating-point error.

    The mean of 0.01 and 0.06 evaluates to slightly less than 0.035, by an amount that depends on the
    order of summation. Rounding to nine decimal places first removes that error.
    """
    return F.round(F.round(value, 9), decimals)


def log_bucket_midpoint(value: Column, width: float) -> Column:
    """Return the midpoint of the logarithmic bucket containing ``value``. Zero has its own bucket.

    Bucketing is monotonic, with a relative error of at most about ``width / 2``. The full range of
    doubles spans fewer than ``3000 / width`` buckets, which bounds the cardinality for any input.
    """
    midpoint = least(
        exp(rint(ln(F.abs(value)) / width) * width), lit(sys.float_info.max)
    )
    return when(value == 0, 0.0).otherwise(signum(value) * midpoint)


def null_if_constant(value: Column | str, spread_agg: Column) -> Column:
    """Return the aggregate ``spread_agg``, or null if ``value`` is constant within the group.

    Merging partial means introduces rounding error, so a constant's computed standard deviation may be nonzero.
    """
    return when(F.min(value) < F.max(value), spread_agg)
