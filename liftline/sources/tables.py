"""Read Parquet input tables and atomically replace output tables.

An output table is a directory of numbered builds, and the latest published build is current. Builds are
immutable, so readers always see a complete table, even if a replacement fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline import storage
from liftline.sources import schemas
from liftline.sources.connectors import Endpoint

INPUT_TABLES = {
    "web_events": schemas.WEB_EVENTS,
    "round_events": schemas.ROUND_EVENTS,
    "round_plan": schemas.ROUND_PLAN,
    "live_plan": schemas.LIVE_PLAN,
    "staged_lines": schemas.STAGED_LINES,
    "comment_docs": schemas.COMMENT_DOCS,
    "feedback_lines": schemas.FEEDBACK_LINES,
    "report_files": schemas.REPORT_FILES,
    "tag_catalog": schemas.TAG_CATALOG,
}
_PUBLISHED = "_published"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``. The path may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to skip schema inference."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(get_table_path(data_dir, name))


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, raising ``SchemaMismatch`` if its files do not match the declared schema."""
    return Endpoint.files(get_table_path(data_dir, name)).read(
        spark, INPUT_TABLES[name]
    )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new build of the table at ``path``, publish it once the write completes, and return it."""
    spark = df.sparkSession
    build_numbers = [
        int(build_path.rpartition("-")[2])
        for build_path in storage.glob(spark, f"{path}/build-*")
    ]
    build_path = f"{path}/build-{max(build_numbers, default=0) + 1:08}"
    df.write.parquet(build_path)
    storage.touch(spark, f"{build_path}/{_PUBLISHED}")
    return spark.read.schema(df.schema).parquet(build_path)


def get_published_path(spark: SparkSession, path: str) -> str | None:
    """Return the Parquet directory of the latest published build at ``path``, or ``None`` if there is none."""
    markers = storage.glob(spark, f"{path}/build-*/{_PUBLISHED}")
    return max(markers).rpartition("/")[0] if markers else None


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest build that ``replace_table`` published at ``path``."""
    if build_path := get_published_path(spark, path):
        return spark.read.parquet(build_path)
    raise FileNotFoundError(f"no table has been published at {path}")
