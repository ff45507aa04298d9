"""Read and write stages: directories of line-oriented files (CSV or JSON, plain or gzip) awaiting ingestion.

Reading a stage returns ``file_name``, ``staged_at``, ``line_no`` and ``line_text``. Each file name and
timestamp pair identifies one *delivery* of a file. Files are staged in two ways:

* An external system writes them to the directory or any subdirectory. ``file_name`` is then the path
  relative to the stage, and ``staged_at`` is the modification time.
* ``put_deliveries`` writes them from a DataFrame of lines. Gzip is not splittable, so large deliveries
  are written as multiple parts, each in a directory that encodes the delivery and the part's first line number.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    format_string,
    get_json_object,
    lit,
    monotonically_increasing_id,
    row_number,
    split,
    struct,
    substr,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from liftline import storage
from liftline.functions.numbers import floor_div
from liftline.operators.skew import broadcast_if_small
from liftline.sources.labelled_files import (
    get_folder_depth,
    encoded_length,
    extract_label,
    extract_relative_path,
    write_labelled,
)

LINES_PER_PART = 100_000
FILE_COLUMNS = """path STRING, modified_at TIMESTAMP, size BIGINT,
    file_name STRING, staged_at TIMESTAMP, first_line BIGINT"""

# A line that cannot round-trip as plain text (it follows a gap in the numbering, or contains a
# line break) is written as this record separator followed by a JSON object, as in RFC 7464.
_ESCAPE = "\x1e"
_NEEDS_ESCAPE = r"[\r\n]|\A[\x1e\x{FEFF}]"
# Length reserved for the two numbers in a part's label, "<staged_at>_<first line>_<file name>".
_LABEL_NUMBERS_LENGTH = 42


def put_deliveries(
    lines: DataFrame,
    stage: str,
    compression: str = "gzip",
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Append each delivery in ``lines`` to the stage as one or more part files."""
    line_no = col("line_no")
    text = col("line_text")
    part_window = Window.partitionBy(
        "file_name", "staged_at", floor_div(line_no - 1, lines_per_part)
    ).orderBy(line_no)
    indexed_df = lines.withColumns(
        {
            "first_line": first(line_no).over(part_window),
            "position": row_number().over(part_window) - 1,
        }
    )
    is_plain = (line_no == col("first_line") + col("position")) & ~text.rlike(
        _NEEDS_ESCAPE
    )
    escaped = concat(lit(_ESCAPE), to_json(struct(line_no, text)))
    parts = indexed_df.select(
        concat_ws("_", unix_micros("staged_at"), "first_line", "file_name").alias(
            "label"
        ),
        "position",
        when(is_plain, text).otherwise(escaped).alias("value"),
    )
    max_name_length = (
        lines.select("file_name")
        .distinct()
        .agg(F.max(encoded_length(col("file_name"))))
        .first()[0]
    )
    write_labelled(
        parts,
        stage,
        _LABEL_NUMBERS_LENGTH + (max_name_length or 0),
        compression=compression,
    )


def put_exports(lines: DataFrame, stage: str) -> None:
    """Append JSON exports (``line_id``, ``exported_at``, ``line_text``) to a stage as uncompressed text files."""
    deliveries = lines.select(
        format_string("export_%d.json", unix_micros("exported_at")).alias("file_name"),
        col("exported_at").alias("staged_at"),
        col("line_id").alias("line_no"),
        "line_text",
    )
    put_deliveries(deliveries, stage, compression="none")


def read_plain_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as ``file_name`` and ``line_text``, without line numbers."""
    file_name = extract_relative_path(
        col("_metadata.file_path"), lit(get_folder_depth(spark, path))
    )
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .select(file_name, "value")
        .toDF("file_name", "line_text")
    )


def list_files(spark: SparkSession, stage: str) -> DataFrame:
    """List the file and delivery metadata (``FILE_COLUMNS``) of all staged files without opening them."""
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    label_fields = split(extract_label(path), "_", 3)
    return spark.read.load(stage, "binaryFile", recursiveFileLookup=True).select(
        path.alias("path"),
        modified_at.alias("modified_at"),
        col("length").alias("size"),
        coalesce(
            label_fields[2],
            extract_relative_path(path, lit(get_folder_depth(spark, stage))),
        ).alias("file_name"),
        coalesce(timestamp_micros(label_fields[0].cast("long")), modified_at).alias(
            "staged_at"
        ),
        coalesce(label_fields[1].cast("long"), lit(1)).alias("first_line"),
    )


def filter_first_deliveries(files: DataFrame) -> DataFrame:
    """Keep only the files from the earliest delivery of each ``file_name``."""
    earliest = F.min("staged_at").over(Window.partitionBy("file_name"))
    return (
        files.withColumn("earliest", earliest)
        .filter("staged_at = earliest")
        .drop("earliest")
    )


def filter_new_files(files: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Return the files not in ``processed_files``. A file overwritten at the same path counts as new."""
    return files.join(processed_files, ["path", "modified_at", "size"], "left_anti")


@contextmanager
def numbered_lines(stage: str, files: DataFrame) -> Iterator[DataFrame]:
    """Yield the lines of the given staged files with their delivery and line number, valid inside the ``with`` block.

    Only these files are opened, and each is read once. Tasks assign sequential IDs within each file block,
    and a join with a per-block offset table converts the IDs to line numbers. Lines are shuffled
    only if that table is too large to broadcast.
    """
    files, path = storage.checkpoint(files), col("_metadata.file_path")
    # Collecting is safe: the driver already holds all of the stage's paths to plan the scan.
    is_selected = path.isin([row.path for row in files.select("path").collect()])
    text_df = files.sparkSession.read.text(stage, recursiveFileLookup=True).filter(
        is_selected
    )
    raw_lines = text_df.select(
        "value",
        path.alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
    )
    with storage.cached(
        raw_lines.withColumn("serial", monotonically_increasing_id())
    ) as lines:
        block_offsets = storage.checkpoint(_compute_block_offsets(lines, files))
        joined_df = lines.join(
            broadcast_if_small(block_offsets), ["path", "block_start"]
        )
        yield joined_df.select(
            "file_name",
            "staged_at",
            coalesce(
                _extract_escaped_field("line_no").cast("long"),
                col("serial") + col("shift"),
            ).alias("line_no"),
            coalesce(_extract_escaped_field("line_text"), "value").alias("line_text"),
        )


def _extract_escaped_field(field: str) -> Column:
    """Extract a JSON field from an escaped line, or return null for a plain line."""
    value = col("value")
    return when(
        value.startswith(_ESCAPE), get_json_object(substr(value, lit(2)), f"$.{field}")
    )


def _compute_block_offsets(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each file block's delivery and the offset (``shift``) that converts ``serial`` to a line number."""
    aggregations = F.min("serial").alias("first_serial"), count("*").alias("lines")
    blocks = lines.groupBy("path", "block_start").agg(*aggregations).join(files, "path")
    lines_before = F.sum("lines").over(
        Window.partitionBy("path").orderBy("block_start")
    ) - col("lines")
    offset = col("first_line") + lines_before - col("first_serial")
    return blocks.select(
        "path", "block_start", "file_name", "staged_at", offset.alias("shift")
    )
