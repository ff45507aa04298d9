"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from liftline.queries import (
    conversion,
    diagnostics,
    estimates,
    events,
    feedback,
    guardrails,
    jobs,
    journeys,
    live,
    loading,
    models,
    past_tests,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    loading,
    events,
    conversion,
    guardrails,
    past_tests,
    diagnostics,
    journeys,
    feedback,
    live,
    estimates,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
