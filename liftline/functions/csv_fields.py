"""Strict parsing of a single CSV line.

Spark's CSV parser tolerates stray quotes, so it cannot distinguish malformed lines from valid ones.
Here a field must either contain no double quotes or be fully quoted, with inner quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack growth on long lines.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_raw_fields(line: Column, num_fields: int) -> Column:
    """Split a line into raw fields in one pass; null unless it has exactly ``num_fields`` well-formed fields."""

    def null_if_malformed(fields: Column) -> Column:
        return when(
            (size(fields) == num_fields) & (array_join(fields, ",") == line), fields
        )

    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G{_FIELD_PATTERN},"), 1)
    return transform(array(fields), null_if_malformed)[0]


def unquote(field: Column) -> Column:
    """Unquote and unescape a raw field. An unquoted empty field is null; a quoted one is the empty string."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)
