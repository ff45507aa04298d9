"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE, _TIME = DoubleType(), TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


_PARAM_VALUE = _struct(
    string_value=_TEXT, int_value=_LONG, float_value=_DOUBLE, double_value=_DOUBLE
)

WEB_EVENTS = _struct(
    event_date=_TEXT,
    event_timestamp=_LONG,
    event_name=_TEXT,
    event_params=ArrayType(_struct(key=_TEXT, value=_PARAM_VALUE)),
    user_pseudo_id=_TEXT,
    user_id=_TEXT,
    device=_struct(category=_TEXT, operating_system=_TEXT, browser=_TEXT),
    geo=_struct(country=_TEXT),
    traffic_source=_struct(medium=_TEXT, source=_TEXT),
    landed_at=_TIME,
)
# The subset of export columns used to build the base table.
VERSIONED_EVENTS = select_fields(
    WEB_EVENTS, "user_pseudo_id", "event_name", "event_params"
)
BASE_EVENTS = _struct(user_pseudo_id=_TEXT, event_name=_TEXT, test_version=_TEXT)
ROUND_EVENTS = _struct(
    round_id=_LONG, user_pseudo_id=_TEXT, event_name=_TEXT, test_version=_TEXT
)
ROUND_PLAN = _struct(round_id=_LONG, test_version=_TEXT, planned_weight=_INT)
LIVE_PLAN = select_fields(ROUND_PLAN, "test_version", "planned_weight")
STAGED_LINES = _struct(file_name=_TEXT, staged_at=_TIME, line_no=_LONG, line_text=_TEXT)
COMMENT_DOCS = _struct(
    doc_id=_TEXT,
    user_pseudo_id=_TEXT,
    test_version=_TEXT,
    comment_text=_TEXT,
    star_rating=_INT,
    tags=ArrayType(_TEXT),
    time_to_convert_seconds=_DOUBLE,
    written_epoch=_DOUBLE,
)
FEEDBACK_LINES = _struct(line_id=_LONG, exported_at=_TIME, line_text=_TEXT)
REPORT_FILES = _struct(file_name=_TEXT, file_text=_TEXT)
TAG_CATALOG = _struct(tag_name=_TEXT, polarity=_TEXT)


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Return ``df``, or raise ``SchemaMismatch`` listing all missing or mistyped fields, including nested ones.

    Extra fields and field order are ignored.
    """
    mismatches = list(_find_schema_mismatches("", df.schema, expected))
    if mismatches:
        raise SchemaMismatch("unexpected input schema: " + "; ".join(mismatches))
    return df


def _find_schema_mismatches(
    path: str, actual: DataType, expected: DataType
) -> Iterator[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    field_path, actual[field.name].dataType, field.dataType
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from _find_schema_mismatches(
            path, actual.elementType, expected.elementType
        )
    elif actual != expected:
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
