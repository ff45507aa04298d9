"""Corpus table access and the document table conventions shared by all operators."""

from __future__ import annotations

import math
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from liftline.sources.tables import get_table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def id_or_surrogate_key(id_col: str = "doc_id", content_col: str = "text") -> Column:
    """Return the row's id, falling back to its ``surrogate_key`` if the id is null."""
    return coalesce(col(id_col).cast("long"), surrogate_key(content_col))


def surrogate_key(content_col: str = "text") -> Column:
    """Hash the row's content to a key above the usual id range."""
    return shiftrightunsigned(xxhash64(content_col), 2).bitwiseOR(lit(1 << 62))


def alias_passthrough_columns(df: DataFrame, prefix: str = "carried") -> list[Column]:
    """Alias all input columns to avoid name collisions with an operator's intermediate columns."""
    return [
        col(f"`{name.replace('`', '``')}`").alias(f"_{prefix}_{i}")
        for i, name in enumerate(df.columns)
    ]


def restore_passthrough_columns(
    df: DataFrame, new_cols: Mapping[str, Column], prefix: str = "carried"
) -> list[Column]:
    """Undo ``alias_passthrough_columns`` and append ``new_cols``, replacing same-named columns in place."""
    new_names_by_lowercase = {name.lower(): name for name in new_cols}
    restored_cols = {
        new_names_by_lowercase.get(name.lower(), name): col(f"_{prefix}_{i}")
        for i, name in enumerate(df.columns)
    }
    return [
        column.alias(name) for name, column in {**restored_cols, **new_cols}.items()
    ]


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def estimate_num_partitions(documents: DataFrame, partition_bytes: int) -> int:
    """Return the partition count for ``partition_bytes`` of text each, but at least the default parallelism."""
    total_bytes = (
        documents.agg(F.sum(octet_length(text_or_empty()) + 1)).first()[0] or 0
    )
    return max(
        math.ceil(total_bytes / partition_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents, returning ``text``, the boolean ``good`` and the sampling hash ``draw``.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). Labels with a null in either are ignored, and
    documents with conflicting labels are treated as bad. Sampling depends only on the ids.
    """
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("draw", "good").agg(F.max("text").alias("text"))
