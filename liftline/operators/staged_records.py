"""Parse base-table records from the lines of staged CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get

from liftline.functions import csv_fields
from liftline.functions.reuse import with_pushdown_barrier
from liftline.sources.schemas import BASE_EVENTS

DELIVERY_KEY = ["file_name", "staged_at"]
RECORD_COLUMNS = "file_name STRING, line_no BIGINT, user_pseudo_id STRING, event_name STRING, test_version STRING"
REJECT_COLUMNS = "file_name STRING, line_no BIGINT, line_text STRING"


def is_data_line() -> Column:
    """Return a predicate that excludes line 1, which is always treated as the header."""
    return col("line_no") != 1


def with_fields(lines: DataFrame) -> DataFrame:
    """Add each line's raw ``fields``, or null unless it has exactly the base table's three fields."""
    return lines.withColumn(
        "fields",
        with_pushdown_barrier(
            csv_fields.split_raw_fields(col("line_text"), len(BASE_EVENTS))
        ),
    )


def is_rejected() -> Column:
    """Return a predicate for malformed data lines in the output of ``with_fields``."""
    return is_data_line() & col("fields").isNull()


def select_accepted_records(lines: DataFrame) -> DataFrame:
    """Parse well-formed data lines into records, keeping the source file name and line number."""
    field_cols = [
        csv_fields.unquote(get("fields", index)).alias(name)
        for index, name in enumerate(BASE_EVENTS.names)
    ]
    return (
        with_fields(lines)
        .filter(is_data_line() & ~is_rejected())
        .select("file_name", "line_no", *field_cols)
    )


def select_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed data lines, including blank ones, with their original text."""
    return (
        with_fields(lines)
        .filter(is_rejected())
        .select("file_name", "line_no", "line_text")
    )
