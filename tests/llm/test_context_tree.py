"""Tests for language model scoring against a reference context tree weighting (CTW) implementation."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql.functions import col, lit

from liftline.llm import queries
from liftline.llm.context_tree import score_documents
from liftline.llm.corpus import read_table
from tests.comparison import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

DEPTH = 3


def iter_bit_contexts(text: str | None) -> Iterator[tuple[str, bytes, int]]:
    """Yield (bit prefix, byte context, next bit) for each bit, with the most recent context byte first."""
    data = b"\xff" * DEPTH + (text or "").encode().lower() + b"\xff"
    for pos in range(DEPTH, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:i], data[pos - DEPTH : pos][::-1], int(bits[i])) for i in range(8)
        )


def log_weighted_probability(bit_counts: Counter, depth: int = 0) -> float:
    """Return the log CTW probability of one tree's (context, bit) counts."""
    zeros, ones = (
        sum(count for (_, bit), count in bit_counts.items() if bit == value)
        for value in (0, 1)
    )
    log_kt = (
        math.lgamma(zeros + 0.5)
        + math.lgamma(ones + 0.5)
        - math.lgamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if depth == DEPTH:
        return log_kt
    children = defaultdict(Counter)
    for (context, bit), count in bit_counts.items():
        children[context[depth]][context, bit] = count
    log_split = sum(
        log_weighted_probability(child, depth + 1) for child in children.values()
    )
    return (
        max(log_kt, log_split)
        + math.log1p(math.exp(-abs(log_kt - log_split)))
        - math.log(2)
    )


def test_scores_match_reference_ctw_and_unigram_baseline(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "abab abab",
        "ABAB abab",
        prose(1, 25),
        prose(1, 20),
        "one",
        "one",
    ]
    ids = [*range(len(texts) - 3), None, 50, 50]
    held_out = [doc_id is not None and doc_id % 3 == 1 for doc_id in ids]
    trees, counts = defaultdict(Counter), Counter()
    for text in (text for text, is_held_out in zip(texts, held_out) if not is_held_out):
        counts.update([*(text or "").encode().lower().split(), None])
        for prefix, context, bit in iter_bit_contexts(text):
            trees[prefix][context, bit] += 1

    expected = []
    log_probs = {
        prefix: log_weighted_probability(bit_counts)
        for prefix, bit_counts in trees.items()
    }
    for doc_id, text, is_held_out in zip(ids, texts, held_out):
        score = sum(
            count
            * (
                log_weighted_probability(trees[prefix] + Counter([(context, bit)]))
                - log_probs.get(prefix, 0)
            )
            for (prefix, context, bit), count in Counter(
                iter_bit_contexts(text)
            ).items()
        )
        freqs = [
            counts[token] for token in [*(text or "").encode().lower().split(), None]
        ]
        baseline = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in freqs
        )
        expected.append(
            (
                doc_id,
                is_held_out,
                len(freqs),
                sum(map(bool, freqs)),
                counts.total(),
                baseline,
                score / math.log(10),
            )
        )
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids), "block", "score", "held_out"
    )
    assert_rows(
        score_documents(docs_df, col("doc_id") % 3 == 1, DEPTH).drop("bits_per_byte"),
        expected,
        1e-7,
    )


def test_scores_eight_bits_per_byte_without_training_data(spark):
    scored_df = score_documents(
        documents(spark, [prose(1, 50_000), None]), lit(True), depth=1
    )
    assert_rows(
        scored_df.select("n_tokens", "n_known", "bits_per_byte"),
        [(50_001, 0, 8.0), (1, 0, 8.0)],
    )
    assert score_documents(documents(spark, []), depth=0).collect() == []


def test_preserves_duplicate_rows_across_partitions(spark):
    texts = [prose(0, 40)] * 3000 + [prose(seed, 40) for seed in range(1, 50)]
    docs_df = documents(spark, texts, [None] * 3000 + list(range(1, 50))).repartition(8)
    counts_df = score_documents(docs_df, depth=1).groupBy("doc_id", "score").count()
    assert_rows(
        counts_df.drop("score"),
        [(None, 3000), *((doc_id, 1) for doc_id in range(1, 50))],
    )


def test_score_query_gives_held_out_low_quality_text_more_bits_per_byte(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    scored_pdf = (
        queries.language_model_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert all(
        scored_pdf.held_out
        == scored_pdf.doc_id.map(
            lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
        )
    )
    mean_bits_per_byte = (
        scored_pdf[scored_pdf.held_out].groupby("quality").bits_per_byte.mean()
    )
    assert mean_bits_per_byte[1] < 2.5 and mean_bits_per_byte[0] > mean_bits_per_byte[1]
