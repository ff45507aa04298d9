"""Typed lookups in the ``event_params`` array of a nested event.

The first entry matching the key is used, even if its value is null. A lookup finds the key's index
and reads a single value field at that index. Unlike a higher-order function, this supports codegen
and lets the Parquet reader prune unused value fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    sort_array,
    substring_index,
)

from liftline.functions.numbers import finite

SESSION_KEY = "ga_session_id"
PAGE_KEY = "page_location"
ENGAGEMENT_KEY = "engagement_time_msec"
VALUE_KEY = "value"

# Numeric value fields, most precise first.
_NUMBER_FIELDS = ("double_value", "float_value", "int_value")


def string_param(key: str) -> Column:
    """Return the parameter's ``string_value``; null if the key is missing or its value has another type."""
    return _get_param_field(key, "string_value")


def int_param(key: str) -> Column:
    """Return the parameter's ``int_value``; null if the key is missing or its value has another type."""
    return _get_param_field(key, "int_value")


def number_param(key: str, *, finite_only: bool = False) -> Column:
    """Return the parameter as a double by coalescing its numeric fields."""
    numbers = [_get_param_field(key, field).cast("double") for field in _NUMBER_FIELDS]
    return coalesce(*(map(finite, numbers) if finite_only else numbers))


def page_url() -> Column:
    """Return the event's page URL without the query string or fragment."""
    return substring_index(substring_index(string_param(PAGE_KEY), "?", 1), "#", 1)


def param_count() -> Column:
    """Count the event's parameters, returning 0 for a null array. Only the keys are read."""
    return coalesce(array_size("event_params.key"), lit(0))


def has_duplicate_key() -> Column:
    """Check whether any non-null key occurs more than once."""
    keys = col("event_params.key")
    # Null keys sort first. Counting them by position avoids a lambda, which does not support codegen.
    non_null_count = array_size(keys) - (
        array_position(sort_array(keys), array_min(keys)) - 1
    )
    distinct_count = array_size(array_except(keys, array(lit(None))))
    return (distinct_count < array_size(keys)) & (distinct_count < non_null_count)


def _get_param_field(key: str, field: str) -> Column:
    return get(f"event_params.value.{field}", _key_position(key) - 1)


def _key_position(key: str) -> Column:
    return array_position("event_params.key", key).cast("int")
