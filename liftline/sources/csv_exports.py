"""CSV exports that round-trip every string losslessly.

The files follow RFC 4180 but use LF line endings. Null is written as an unquoted empty field and
the empty string as ``""``, which is how warehouses distinguish them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftline import storage

# A quote is escaped by doubling it. Without the second option the parser drops NUL characters near quotes.
QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_DIALECT = {
    "header": "true",
    **QUOTING,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite the CSV export at ``path``. Each task writes its own file with a header row."""
    df.write.mode("overwrite").options(**_DIALECT, compression=compression).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all files of a CSV export."""
    return spark.read.schema(schema).options(**lossless_options()).csv(path)


def stream_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export as a stream that processes each file once."""
    return spark.readStream.schema(schema).options(**lossless_options()).csv(path)


def lossless_options() -> dict[str, str]:
    """Return CSV options that round-trip a table losslessly when used for both writing and reading."""
    # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
    return {
        **_DIALECT,
        "multiLine": "true",
        "nullValue": storage.generate_unique_name("null"),
    }
