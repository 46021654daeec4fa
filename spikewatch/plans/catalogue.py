"""Discover the named queries and their SQL statements."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spikewatch.plans import (
    alerting,
    anomalies,
    dashboard,
    intake,
    lateness,
    monitor,
    reports,
    services,
    streams,
)

_MODULES = (
    reports,
    dashboard,
    services,
    alerting,
    anomalies,
    intake,
    lateness,
    monitor,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in this package that takes ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def sql_statements() -> dict[str, str]:
    """Return the DuckDB statement of each named query that has one, keyed by query name."""
    return {
        name: statement
        for name, function in named_queries().items()
        if (
            statement := getattr(
                inspect.getmodule(function), f"{name.upper()}_SQL", None
            )
        )
    }
