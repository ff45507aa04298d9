"""Text files with a label, such as the original file name, encoded in their partition path.

Spark generates the names of its output files, so a label can only be stored in the directory path.
"""

from __future__ import annotations

import math
import re
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    translate,
    url_decode,
    url_encode,
    when,
)

from liftline import storage

# File systems allow 255 bytes per path segment. Longer labels are split across nested directories.
_MAX_SEGMENT_LENGTH = 240
_SCHEME_AND_HOST = r"^[^/]*(//[^/]*)?/?"
_WILDCARD = r"[*?\[{]"


def encoded_length(label: Column) -> Column:
    """Return the length of the label after encoding it for use in a path."""
    return length(_encode(label))


def write_labelled(
    lines: DataFrame, output_dir: str, max_label_length: int, **options: str
) -> None:
    """Append one file per ``label``, containing its ``value`` rows ordered by ``position``.

    All rows for a label must be in one partition. ``max_label_length`` is an upper bound on ``encoded_length``.
    """
    partition_columns = [
        f"label{level}"
        for level in range(max(1, math.ceil(max_label_length / _MAX_SEGMENT_LENGTH)))
    ]
    encoded = _encode(col("label"))
    # The trailing comma prevents a segment from being empty or ending in a suffix that Spark ignores.
    segments = {
        name: concat(
            substring(encoded, 1 + i * _MAX_SEGMENT_LENGTH, _MAX_SEGMENT_LENGTH),
            lit(","),
        )
        for i, name in enumerate(partition_columns)
    }
    sorted_df = (
        lines.withColumns(segments)
        .sortWithinPartitions(*partition_columns, "position")
        .select(*partition_columns, "value")
    )
    sorted_df.write.mode("append").options(**options).partitionBy(
        *partition_columns
    ).text(output_dir)


def extract_label(path: Column) -> Column:
    """Decode the label from a file path, or return null if ``write_labelled`` did not write the file."""
    segments = regexp_extract_all(path, lit(r"/label\d+=([^/]*),(?=/)"), 1)
    return when(
        size(segments) > 0, url_decode(translate(array_join(segments, ""), "~", "%"))
    )


def get_folder_depth(spark: SparkSession, path: str) -> int:
    """Count the segments in a directory's absolute path, stopping before the first that contains a wildcard."""
    segments = re.sub(_SCHEME_AND_HOST, "", storage.qualify_path(spark, path)).split(
        "/"
    )
    return len(
        list(
            takewhile(
                lambda segment: segment and not re.search(_WILDCARD, segment), segments
            )
        )
    )


def extract_relative_path(path: Column, depth: Column) -> Column:
    """Convert a Spark file URI to a path relative to the directory at ``depth`` (see ``get_folder_depth``)."""
    segments = split(regexp_replace(path, _SCHEME_AND_HOST, ""), "/")
    relative_segments = F.slice(
        segments, least(depth + 1, size(segments)), size(segments)
    )
    return url_decode(replace(array_join(relative_segments, "/"), lit("+"), lit("%2B")))


def _encode(label: Column) -> Column:
    # Replace "%" with "~", since Spark and Hadoop would each escape "%" again.
    return replace(replace(url_encode(label), lit("*"), lit("%2A")), lit("%"), lit("~"))
