"""Ingest dashboard CSV downloads, handling byte-order marks, CRLF line endings and multiline fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_replace,
    substring,
    when,
)

from liftline import storage
from liftline.functions.text import strip
from liftline.sources.csv_exports import QUOTING
from liftline.sources.labelled_files import (
    get_folder_depth,
    encoded_length,
    extract_label,
    extract_relative_path,
    write_labelled,
)
from liftline.sources.tables import replace_table

_FIELDS = [
    "user_pseudo_id",
    "test_version",
    "comment_text",
    "star_rating",
    "time_to_convert_seconds",
    "feedback_tag",
]
# Read numeric columns as strings so that only a wrong field count marks a record as corrupt.
_SCHEMA = ", ".join(f"{name} STRING" for name in [*_FIELDS, "bad_record"])
_DIALECT = {
    "multiLine": "true",
    **QUOTING,
    "lineSep": "\r\n",
    "columnNameOfCorruptRecord": "bad_record",
}


def put_downloads(files: DataFrame, download_dir: str) -> None:
    """Append one file per (``file_name``, ``file_text``) row to ``download_dir``, labelled with its name."""
    contents = files.select(
        col("file_name").alias("label"),
        lit(0).alias("position"),
        regexp_replace("file_text", r"\r\n\z", "").alias("value"),
    )
    max_name_length = files.agg(F.max(encoded_length(col("file_name")))).first()[0]
    # File creation dominates the write cost, so balance partitions by file count rather than by size.
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism, files.rdd.getNumPartitions()
    )
    write_labelled(
        contents.repartition(num_partitions, "label"),
        download_dir,
        max_name_length or 0,
        lineSep="\r\n",
    )


def import_downloads(
    spark: SparkSession, download_dir: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Replace the table at ``table_path`` with typed records from all files in ``download_dir``, and return it.

    Records with the wrong field count are written to ``quarantine_path``. Empty values and unparseable
    numbers become null, and tags are trimmed.
    """
    path = col("_metadata.file_path")
    file_name = coalesce(
        extract_label(path),
        extract_relative_path(path, lit(get_folder_depth(spark, download_dir))),
    )

    def read_records(header: bool, file_filter: Column) -> DataFrame:
        df = (
            spark.read.schema(_SCHEMA)
            .options(**_DIALECT)
            .csv(download_dir, header=header, recursiveFileLookup=True)
        )
        return df.filter(file_filter).select(
            file_name.alias("file_name"), *_FIELDS, "bad_record"
        )

    # The parser skips a blank header line and would treat the first record as the header.
    contents = spark.read.load(download_dir, "binaryFile", recursiveFileLookup=True)
    starts_blank = F.hex(substring("content", 1, 5)).rlike("^(EFBBBF)?0D0A")
    has_blank_header = path.isin(
        [row.file_path for row in contents.filter(starts_blank).select(path).collect()]
    )
    records = read_records(True, ~has_blank_header).union(
        read_records(False, has_blank_header)
    )
    is_corrupt = col("bad_record").isNotNull()
    with storage.cached(records) as parsed_df:
        replace_table(
            parsed_df.filter(is_corrupt).select("file_name", "bad_record"),
            quarantine_path,
        )
        return replace_table(_cast_records(parsed_df.filter(~is_corrupt)), table_path)


def _cast_records(records: DataFrame) -> DataFrame:
    empty = lit("")
    return records.select(
        "file_name",
        *(
            nullif(name, empty).alias(name)
            for name in ("user_pseudo_id", "test_version", "comment_text")
        ),
        _parse_number("star_rating", r"-?[0-9]+", "int"),
        _parse_number("time_to_convert_seconds", r"-?[0-9]+(\.[0-9]+)?", "double"),
        nullif(strip(col("feedback_tag")), empty).alias("feedback_tag"),
    )


def _parse_number(name: str, pattern: str, spark_type: str) -> Column:
    number = col(name).try_cast(spark_type)
    is_finite = F.abs(number.cast("double")) < float("inf")
    return when(col(name).rlike(rf"\A{pattern}\z") & is_finite, number).alias(name)
