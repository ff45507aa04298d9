"""Typed field extraction from schemaless JSON documents.

A document consists of a ``data`` variant and the ``line_text`` it was parsed from. The field
extractors return SQL expression strings, so DataFrames and catalog views share one definition.
``path`` is a JSON path relative to the root, such as ``star_rating`` or ``_id["$oid"]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
    when,
)

_JSON_NUMBER = r"r'\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z'"
_EXTREME_NUMBER_PATTERN = (
    r"-?(?:0\.000\d++|\d{8,}+\.\d++|[\d.]++[eE][+-]?\d{3,}+)(?![eE])"
)
_NEXT_EXTREME_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_EXTREME_NUMBER_PATTERN})[\d.eE+-]++)*+)({_EXTREME_NUMBER_PATTERN})'
# A Unicode noncharacter, reserved for application-internal use.
_NUMBER_SENTINEL = "\ufdd0"


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    spark_type = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = create_map(
        *(lit(type_name) for pair in type_names.items() for type_name in pair)
    )
    return when(
        value.isNotNull(), coalesce(try_element_at(lookup, spark_type), lit("number"))
    )


def as_text(name: str) -> str:
    """Extract a field as text: strings unchanged, other values as compact JSON."""
    return f"IF({needs_line_text(name)}, {_strip_sentinels(_raw_field_sql(name))}, {_variant_get_sql(name, 'string')})"


def as_text_array(name: str) -> str:
    """Extract an array, converting each element like ``as_text``; null for non-array values."""
    elements = f"transform(from_json({_raw_field_sql(name)}, 'array<string>'), element -> {_strip_sentinels('element')})"
    return (
        f"CASE WHEN {_variant_type_sql(name)} IN ('ARRAY<STRING>', 'ARRAY<VOID>') THEN {_variant_get_sql(name, 'array<string>')} "
        f"WHEN startswith({_variant_type_sql(name)}, 'ARRAY') THEN {elements} END"
    )


def needs_line_text(name: str) -> str:
    """Check whether ``as_text`` needs ``line_text`` as well as the variant to extract the field."""
    return f"{_variant_type_sql(name)} NOT IN ('STRING', 'VOID')"


def array_needs_line_text(name: str) -> str:
    """Check whether ``as_text_array`` needs ``line_text`` as well as the variant to extract the field."""
    return f"startswith({_variant_type_sql(name)}, 'ARRAY') AND {_variant_type_sql(name)} NOT IN ('ARRAY<STRING>', 'ARRAY<VOID>')"


def as_double(path: str) -> str:
    """Parse a number or numeric string as a double; null for other values or on overflow."""
    text = _variant_get_sql(path, "string")
    number = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE {_JSON_NUMBER} AND abs({number}) < double('Infinity'), {number}, NULL)"


def as_int(path: str) -> str:
    """Parse a field like ``as_double``, then round half away from zero to an integer."""
    # Round as a decimal, since the nearest double may fall on the other side of the .5 boundary.
    rounded = f"try_cast({_variant_get_sql(path, 'string')} AS DECIMAL(11, 0))"
    magnitude = f"abs({as_double(path)})"
    return f"CASE WHEN {magnitude} < 0.1 THEN 0 WHEN {magnitude} < 1e10 THEN try_cast({rounded} AS INT) END"


def string_or_null(path: str) -> str:
    """Extract the value if it is a JSON string; null otherwise."""
    return f"IF({_variant_type_sql(path)} = 'STRING', {_variant_get_sql(path, 'string')}, NULL)"


def number_or_null(path: str) -> str:
    """Extract the value if it is a JSON number; null otherwise."""
    return f"IF({_variant_type_sql(path)} NOT IN ('STRING', 'BOOLEAN'), {_variant_get_sql(path, 'double')}, NULL)"


def raise_if_unparsed(typed_expr: str, path: str) -> str:
    """Wrap ``typed_expr`` to raise an error when it fails to parse a non-null field."""
    text = _variant_get_sql(path, "string")
    error_expr = f"raise_error(concat('cannot read {path} from the value ', {text}))"
    return f"coalesce({typed_expr}, IF({text} IS NULL, NULL, {error_expr}))"


def _variant_get_sql(path: str, spark_type: str) -> str:
    return f"try_variant_get(data, '$.{path}', '{spark_type}')"


def _variant_type_sql(path: str) -> str:
    return f"schema_of_variant({_variant_get_sql(path, 'variant')})"


def _raw_field_sql(name: str) -> str:
    # Variants sort object keys and normalize 4.0 to 4, so read these rare values from the raw text. Numbers
    # the parser would reformat, such as 0.0001 or 1e400, are preserved as sentinel-prefixed strings.
    escaped_json = rf"""regexp_replace(line_text, r'{_NEXT_EXTREME_NUMBER_PATTERN}', '$1"{_NUMBER_SENTINEL}$2"')"""
    return f"from_json({escaped_json}, '{name} STRING').{name}"


def _strip_sentinels(value: str) -> str:
    return rf"""regexp_replace({value}, r'\A{_NUMBER_SENTINEL}|"{_NUMBER_SENTINEL}([^"]*)"', '$1')"""
