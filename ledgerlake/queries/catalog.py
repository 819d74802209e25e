"""Discover the built-in queries and index them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.queries import (
    activity,
    ingestion,
    market,
    models,
    monitoring,
    portfolios,
    predictions,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    streams,
    models,
    quality,
    monitoring,
    portfolios,
    market,
    activity,
    predictions,
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for module in _MODULES
        for name, query in discover_queries(module).items()
    }
