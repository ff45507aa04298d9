"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
return a DataFrame with the ``documents`` schema, so stages can be skipped or reordered.
Extra columns pass through unchanged, including nulls. ``n_chars`` is recomputed when the text changes,
long texts are never truncated, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from liftline import get_session, storage
from liftline.llm import (
    bpe,
    minhash,
    packing,
    quality_rules,
    secret_scan,
    substring_dedup,
)
from liftline.llm.arrays import release_memory
from liftline.llm.corpus import (
    WORD_TOKENIZER,
    alias_passthrough_columns,
    read_table,
    restore_passthrough_columns,
    tokenizer_path,
)
from liftline.llm.secret_examples import train_baseline_model
from liftline.session import release_jvm_memory

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _make_stage(work: Stage) -> Stage:
    """Wrap a stage to release unused memory first, so peak usage does not accumulate across stages."""

    @wraps(work)
    def stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_memory()
        release_jvm_memory(spark)
        return work(spark, docs, sf_dir)

    return stage


@_make_stage
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the base checks or the rules learned from the ``labels`` table.

    Null and empty texts fail the base checks. Duplicate rows get the same result.
    """
    rules = quality_rules.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    return (
        quality_rules.apply_rules(_wrap_documents(docs), rules)
        .filter("kept")
        .select(restore_passthrough_columns(docs, {}, "document"))
    )


@_make_stage
def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one, and different texts that share an id are evaluated independently.
    Null and empty texts are never treated as duplicates.
    """
    return minhash.drop_near_duplicates(docs)


@_make_stage
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage of at least 35 words that occurs more than once. No document is dropped.

    A text may become empty; a null text stays null. Duplicate rows count as repeat occurrences.
    """
    return _unwrap_with_text(
        substring_dedup.remove_repeated_passages(_wrap_documents(docs)),
        col("text"),
        docs,
    )


@_make_stage
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask each credential in the text. No document is dropped.

    Null texts, empty texts and duplicate rows are preserved.
    """
    scanned_df = secret_scan.scan(_wrap_documents(docs), train_baseline_model(docs))
    return _unwrap_with_text(scanned_df, col("redacted"), docs)


@_make_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 4,096-token sequence.

    A null or empty text yields one chunk containing the end token. Duplicate rows are each packed.
    """
    chunks_df = packing.chunk_documents(
        docs, bpe.Vocabulary(tokenizer_path(WORD_TOKENIZER))
    )
    return packing.pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.kept(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Preprocess the documents in a data directory and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    arguments = parser.parse_args()
    packing.build_sequences(run(get_session(), arguments.data)).write.parquet(
        arguments.output
    )


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and alias the originals so operator output cannot overwrite them."""
    input_cols = [name for name in ("doc_id", "text", "source") if name in docs.columns]
    return docs.select(*input_cols, *alias_passthrough_columns(docs, "document"))


def _unwrap_with_text(
    wrapped_df: DataFrame, text: Column, docs: DataFrame
) -> DataFrame:
    length_override = (
        {"n_chars": length(text).cast("long")} if "n_chars" in docs.columns else {}
    )
    return wrapped_df.select(
        restore_passthrough_columns(docs, {"text": text, **length_override}, "document")
    )


if __name__ == "__main__":
    main()
