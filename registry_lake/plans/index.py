"""Query registry for callers that look up queries by name, such as the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from registry_lake.plans import (
    analytics,
    curated,
    demand,
    freshness,
    history,
    migration,
    objects,
    predictions,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    curated,
    quality,
    migration,
    objects,
    demand,
    freshness,
    history,
    analytics,
    predictions,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
