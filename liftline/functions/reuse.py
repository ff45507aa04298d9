"""Helpers to avoid recomputing expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expression in a generator so downstream filters do not recompute it.

    Predicate pushdown inlines a regular column's expression into every filter on it, whereas
    generator output is only referenced.
    """
    return explode(array(value))
