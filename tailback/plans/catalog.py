"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tailback.plans import (
    congestion,
    history,
    learning,
    live_readings,
    live_warnings,
    messages,
    network,
    quality,
    roads,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    congestion,
    messages,
    roads,
    history,
    quality,
    traffic,
    network,
    learning,
    live_readings,
    live_warnings,
)


def all_queries() -> dict[str, Query]:
    """Return this package's public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
