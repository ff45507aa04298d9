"""Tests for substring deduplication against a brute-force n-gram counting reference."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from liftline.llm import queries
from liftline.llm.substring_dedup import remove_repeated_passages, find_repeated_spans
from liftline.llm.words import Words, rabin_karp
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    words_of,
)


def deduplicate_substrings_reference(
    texts: list[str | None], width: int
) -> list[list[str]]:
    tokenized = list(map(words_of, texts))
    windows = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    deduplicated = []
    for words, doc_windows in zip(tokenized, windows):
        removed_positions = {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from([" ", "\n", "a", "é", "\x00", "b" * 8, "c" * 31])
        ).map("".join)
    )
)
def test_window_hashes_match_iff_words_match(texts):
    words = Words(pa.array(texts, pa.string()))
    bigrams = [
        bigram for text in texts for bigram in zip(words_of(text), words_of(text)[1:])
    ]
    hashes = rabin_karp(words.hashes(), words.windows(2)[1], 2).tolist()
    assert len(hashes) == len(bigrams) and len(set(hashes)) == len(set(bigrams)) == len(
        set(zip(hashes, bigrams))
    )


@pytest.mark.parametrize("width", [1, 6])
def test_dedup_matches_reference_on_random_texts(spark, width):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("abcde", k=rng.randrange(120))) for _ in range(60)),
    ]
    actual = sorted(remove_repeated_passages(documents(spark, texts), width).collect())
    assert [words_of(row.text) for row in actual] == deduplicate_substrings_reference(
        texts, width
    )
    assert [row.n_words for row in actual] == [len(words_of(text)) for text in texts]
    assert all(row.n_words - row.n_removed == len(words_of(row.text)) for row in actual)
    assert all(
        row.text == text for row, text in zip(actual, texts) if not row.n_removed
    )


def test_finds_repeated_spans_across_and_within_documents(spark):
    shared_passage = prose(0, 35)
    repeated_passage = prose(1, 50)
    short_passage = prose(2, 34)
    texts = [f"a{n} {shared_passage} b{n} {short_passage} c{n}" for n in range(300)] + [
        f"{repeated_passage} x {prose(3, 40_000)} y {repeated_passage}"
    ]
    expected = [*((n, 1, 36) for n in range(300)), (300, 0, 50), (300, 40_052, 40_102)]
    assert_rows(find_repeated_spans(documents(spark, texts)), expected)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs_df = documents(
        spark,
        ["a b c", "a b c", "x\ty\n\nq r s z", "q r s", "u v w"],
        [1, 1, None, -5, None],
    )
    deduplicated_df = remove_repeated_passages(
        add_conflicting_columns(docs_df, "key", "spans", "n_words"), 3
    )
    expected = [
        (1, "", 3),
        (1, "", 3),
        (None, "x\ty\n\nz", 6),
        (-5, "", 3),
        (None, "u v w", 3),
    ]
    assert_rows(
        deduplicated_df.select("doc_id", "text", "n_words", "key"),
        [(*row, "key") for row in expected],
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_texts_sharing_an_id_are_treated_as_separate_documents(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(60))) for _ in range(40)]
    texts += [texts[0], None, texts[1]] * 20
    docs_df = (
        documents(spark, texts, [7] * len(texts))
        .withColumn("given", col("text"))
        .repartition(5)
    )
    actual = remove_repeated_passages(docs_df, 5).collect()
    expected = dict(zip(texts, deduplicate_substrings_reference(texts, 5)))
    assert Counter(row.given for row in actual) == Counter(texts)
    assert all(words_of(row.text) == expected[row.given] for row in actual)


def test_repeated_passage_removal_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(
        queries.repeated_passage_removal(spark, data_dir),
        queries.REPEATED_PASSAGE_REMOVAL_SQL,
        data_dir,
    )
