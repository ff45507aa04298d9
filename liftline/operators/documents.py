"""Parse JSON lines into semi-structured documents, and feedback documents into typed reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    count,
    expr,
    inline,
    left,
    lit,
    ltrim,
    map_entries,
    size,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from liftline import storage
from liftline.functions import json_fields
from liftline.functions.reuse import with_pushdown_barrier
from liftline.functions.text import WHITESPACE

STATUS_LOADED = "loaded"
_TEXT_FIELDS = ("user_pseudo_id", "test_version", "comment_text")

# SQL expressions for two fields omitted from the review view: the document store ID and write time in epoch seconds.
DOC_ID = json_fields.string_or_null('_id["$oid"]')
WRITTEN_EPOCH = json_fields.number_or_null("timestamp")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding a ``status`` column and, for 'loaded' lines, the document as ``data``.

    The status is 'loaded' if the line is exactly one JSON object, 'not_object' if it is another
    JSON value, and otherwise 'blank' or 'malformed'.
    """
    # Keep the last value for duplicate JSON keys. Spark only supports this through a session setting.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = col("line_text")
    # Spark's parser ignores trailing content after the first value. To detect it, parse the line as
    # [<line>, <checksum>] and verify that the second element matches the checksum.
    checksum = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))
    parsed = lines.withColumn("wrapped", with_pushdown_barrier(wrapped))
    first_char = left(ltrim(text, lit(WHITESPACE)), lit(1))
    status = (
        when(first_char == "", "blank")
        .when(
            ~try_variant_get("wrapped", "$[1]", "long").eqNullSafe(checksum),
            "malformed",
        )
        .when(first_char == "{", STATUS_LOADED)
        .otherwise("not_object")
    )
    document = when(
        col("status") == STATUS_LOADED, variant_get("wrapped", "$[0]", "variant")
    )
    return (
        parsed.withColumn("status", status).withColumn("data", document).drop("wrapped")
    )


def filter_loaded_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that parsed as JSON objects, with their ``data``."""
    return parsed.filter(col("status") == STATUS_LOADED).drop("status")


def clear_redundant_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line_text`` to null where all review fields can be read from ``data`` alone."""
    needs_text_predicates = [
        *map(json_fields.needs_line_text, _TEXT_FIELDS),
        json_fields.array_needs_line_text("tags"),
    ]
    return parsed.withColumn(
        "line_text",
        expr(
            f"IF(data IS NULL OR {' OR '.join(needs_text_predicates)}, line_text, NULL)"
        ),
    )


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that did not parse as JSON objects, with their ``status``."""
    return parsed.filter(col("status") != STATUS_LOADED).drop("data")


def review_columns(strict: bool = False) -> list[str]:
    """Return SQL expressions for the typed review fields. Unparseable values become null, or raise if ``strict``."""
    parsers = {
        **dict.fromkeys(_TEXT_FIELDS, json_fields.as_text),
        "star_rating": json_fields.as_int,
        "time_to_convert_seconds": json_fields.as_double,
        "tags": json_fields.as_text_array,
    }
    return [
        f"{json_fields.raise_if_unparsed(parse(name), name) if strict else parse(name)} AS {name}"
        for name, parse in parsers.items()
    ]


def parse_reviews(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse JSON lines into typed reviews, keeping their ``line_id``."""
    return filter_loaded_lines(parse_lines(lines)).selectExpr(
        "line_id", *review_columns(strict)
    )


def build_load_report(docs: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Report the load status of every input line by combining the document and quarantine tables."""
    fields = try_variant_get("data", "$", "map<string, variant>")
    loaded = docs.select(
        "line_id",
        lit(STATUS_LOADED).alias("status"),
        expr(DOC_ID).alias("doc_id"),
        size(fields).alias("field_count"),
    )
    return loaded.unionByName(
        quarantined.select("line_id", "status"), allowMissingColumns=True
    )


def profile_schema(lines: DataFrame) -> DataFrame:
    """Return each top-level field name and JSON type with its document frequency and first and last seen times."""
    entries = map_entries(try_variant_get("data", "$", "map<string, variant>"))
    # Append a null entry to each document to get the total document count in the same pass.
    fields = filter_loaded_lines(parse_lines(lines)).select(
        "exported_at", inline(array_append(entries, lit(None)))
    )
    profile = storage.checkpoint(
        fields.groupBy(
            col("key").alias("field_name"),
            json_fields.json_type(col("value")).alias("json_type"),
        ).agg(
            count("*").alias("document_count"),
            F.min("exported_at").alias("first_seen"),
            F.max("exported_at").alias("last_seen"),
        )
    )
    is_field = col("field_name").isNotNull()
    share = (
        col("document_count")
        / profile.filter(~is_field).select("document_count").scalar()
    )
    return profile.filter(is_field).select(
        "field_name",
        "json_type",
        "document_count",
        share.alias("document_share"),
        "first_seen",
        "last_seen",
    )
