"""Intermediate storage that survives executor failure.

Checkpoints and intermediate files are written under the shared directory set by ``spark.checkpoint.dir``.
Paths are resolved by Hadoop, so they may be local, HDFS or object-store locations.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="liftline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def generate_unique_name(label: str) -> str:
    """Return ``label`` with a random UUID suffix."""
    return f"{label}_{uuid.uuid4().hex}"


def generate_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/liftline/{generate_unique_name(label)}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it when the ``with`` block exits."""
    temp_dir = generate_folder_path(spark, label)
    file_system, path = _resolve(spark, temp_dir)
    file_system.mkdirs(path)
    try:
        yield temp_dir
    finally:
        file_system.delete(path, True)


class OwnedFolderTracker:
    """Tracks the directories written in the current run, so that a job can only delete its own output."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._written = spark, set[str]()

    def add(self, directory: str) -> None:
        """Register a directory, including its subdirectories, as written in this run."""
        self._written.add(directory)

    def remove(self, directories: Iterable[str]) -> None:
        """Delete the given directories that are direct children of a registered directory, skipping the rest."""
        for directory in directories:
            if directory.rpartition("/")[0] in self._written:
                file_system, path = _resolve(self._spark, directory)
                file_system.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of ``rows`` to the shared directory and return it."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def stored(rows: DataFrame, base_dir: str) -> DataFrame:
    """Materialize ``rows`` as a new Parquet table under ``base_dir`` and read it back.

    Use this to truncate lineage in loops. A checkpoint inherits its plan's size estimate, which
    every join multiplies until query planning stalls; a Parquet table reports its actual size.
    """
    path = f"{base_dir}/{generate_unique_name('table')}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def kept(rows: DataFrame, label: str) -> DataFrame:
    """Like ``stored``, but in a new shared directory that is retained so a returned DataFrame stays readable."""
    return stored(rows, generate_folder_path(rows.sparkSession, label))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across outputs and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = _resolve(spark, location)
    file_system.create(path, True).close()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
