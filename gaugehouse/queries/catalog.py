"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.queries import (
    climate,
    estimates,
    loads,
    maintenance,
    quality,
    reports,
    runs,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules by name, in module order and then definition order."""
    return {
        name: function
        for module in (
            loads,
            reports,
            maintenance,
            quality,
            runs,
            climate,
            streams,
            estimates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
