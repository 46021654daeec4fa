"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse ``value``. Use the result as a top-level column.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    would parse a line once per predicate. It does not push filters through a generator.
    """
    return explode(array(value))
