"""Queries that run each corpus operator on a full table in a data directory, with production parameters.

Texts and token ids are reported as digests to make runs easy to compare. Call the operators directly
for the full output. Where a result can be expressed in SQL, a ``*_SQL`` constant holds the DuckDB
reference query that the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from liftline.llm import (
    bpe,
    context_tree,
    embedding_dedup,
    html_extraction,
    minhash,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    substring_dedup,
)
from liftline.llm.corpus import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    in_fold,
    read_table,
    text_or_empty,
    tokenizer_path,
)
from liftline.llm.secret_examples import train_baseline_model
from liftline.llm.words import WHITESPACE_PATTERN, WORD_PATTERN

MIN_QUALITY_SCORE = 0.3

_WORD_LISTS_CTE = f"""texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
    FROM documents)"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 4,096-token training sequences."""
    vocabulary = bpe.Vocabulary(tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    chunks_df = packing.chunk_documents(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return packing.pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    round_trip_df = bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary)
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return round_trip_df.select("doc_id", "n_tokens", *digests)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and learned rules."""
    documents = read_table(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(documents, read_table(spark, data_dir, "labels"))
    result_df = quality_rules.apply_rules(documents, rules)
    return result_df.select(
        "doc_id", *quality_rules.BASE_STATISTICS, "base_failed", "kept", "rejected_by"
    )


BASE_STATISTICS_SQL = f"""WITH {_WORD_LISTS_CTE},
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS three
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) r(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '{WHITESPACE_PATTERN}', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (SELECT *, list_filter(split(text, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines FROM texts)
LEFT JOIN repeats USING (doc_id)"""


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words substring deduplication removes from each document, with a digest of the rest."""
    deduped_df = substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace(text_or_empty(), WHITESPACE_PATTERN, " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGE_REMOVAL_SQL = f"""WITH {_WORD_LISTS_CTE},
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
        AS passage FROM placed),
counted AS (SELECT *, place + 34 <= size AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
judged AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions and scores of the secrets detected in each document, with its redacted text."""
    documents = read_table(spark, data_dir, "documents")
    scanned_df = secret_scan.scan(documents, train_baseline_model(documents))
    n_secrets = size("secrets").cast("long").alias("n_secrets")
    return scanned_df.select("doc_id", "n_candidates", n_secrets, "secrets", "redacted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on the corpus, with 20% held out."""
    return context_tree.score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(1)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return minhash.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled good, holding out 20% of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0)
    network = quality_classifier.train(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return quality_classifier.score(documents, network).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its connected component, and whether to keep it."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = html_extraction.extract_main_text(
        read_table(spark, data_dir, "pages")
    )
    return extracted_df.select("page_id", "url", "text", "n_chars")
