"""Tests for sequence packing against a reference implementation that places one chunk at a time."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from liftline.llm import bpe, packing, queries
from liftline.llm.corpus import WORD_TOKENIZER, tokenizer_path
from tests.comparison import assert_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns


def compute_reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    fills = []
    while large_lengths:
        fills.append(large_lengths.pop())
        if candidates := [n for n in large_lengths if fills[-1] + n <= capacity]:
            fills[-1] += large_lengths.pop(len(candidates) - 1)
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        fills.append(0)
        fills[
            fills.index(max(fill for fill in fills if fill + length <= capacity))
        ] += length
    return sorted(filter(None, fills))


def compute_contiguous_bin_fills(placements: list[tuple[int, int, int]]) -> list[int]:
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_matches_reference_pairing_and_best_fit(lengths):
    placements = [
        (
            entry.first_sequence + n // entry.per_sequence,
            entry.first_offset + n % entry.per_sequence * entry.length,
            entry.length,
        )
        for entry in packing.plan_packing(Counter(lengths), 24)
        for n in range(entry.pieces)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert compute_contiguous_bin_fills(placements) == compute_reference_bin_fills(
        lengths, 24
    )


def test_plan_stays_small_for_trillions_of_chunks():
    histogram = {length: 10**12 // (length + 300) for length in range(1, 4097)}
    assert len(packing.plan_packing(histogram, 4096)) < 10 * 4096


def test_edge_case_documents_are_chunked_and_packed_into_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, "one", "a " * 63, "a " * 64, prose(1, 900)]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    docs_df = add_conflicting_columns(
        documents(spark, texts, [None, 7] * 7), "ids", "length"
    )
    chunks_df = packing.chunk_documents(
        docs_df, bpe.Vocabulary(tokenizer_path(WORD_TOKENIZER)), 64
    )
    packed_df = packing.pack_chunks(
        add_conflicting_columns(chunks_df, "offset", "row", "number"), 64
    )
    expected = []
    for text in texts:
        ids = [*reference_tokenizer.encode(text or "").ids, 1]
        expected += [
            (start // 64, start, ids[start : start + 64], "row")
            for start in range(0, len(ids), 64)
        ]
    assert_rows(
        packed_df.select("piece", "start", bpe.unpack_token_ids("ids"), "row"), expected
    )
    fills = compute_contiguous_bin_fills(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    )
    assert fills == compute_reference_bin_fills(
        [len(ids) for _, _, ids, _ in expected], 64
    )
    assert (
        sorted(
            len(row.ids) // 4 for row in packing.build_sequences(packed_df).collect()
        )
        == fills
    )


def test_salted_packing_of_skewed_lengths_is_independent_of_partitioning(spark):
    chunks_df = spark.range(45_000).select(
        col("id").alias("doc_id"), expr("0 AS piece"), expr("least(id, 3) AS length")
    )
    first, second = (
        sorted(collect_rows(packing.pack_chunks(df, 10)))
        for df in (chunks_df, chunks_df.repartition(3))
    )
    assert first == second and first[0] == (0, 0, 0, None, None)
    assert (
        len(
            compute_contiguous_bin_fills(
                [
                    (sequence_id, offset, length)
                    for *_, length, sequence_id, offset in first[1:]
                ]
            )
        )
        == 15_000
    )


def test_accepts_empty_input_and_rejects_oversized_chunks(spark):
    chunks_df = spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "11 AS length")
    assert packing.pack_chunks(chunks_df.limit(0), 10).collect() == []
    with pytest.raises(ValueError, match="longer"):
        packing.pack_chunks(chunks_df, 10)


def test_packing_query_on_sample_data(spark, data_root):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = []
    for row in pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist():
        ids = np.array(
            [*reference_tokenizer.encode(row["text"]).ids, 1], bpe.TOKEN_ID_DTYPE
        )
        expected += [
            (row["doc_id"], start, zlib.crc32(ids[start : start + 4096]))
            for start in range(0, len(ids), 4096)
        ]
    packed_df = queries.packed_pieces(spark, data_root / "sf0.001")
    assert_rows(packed_df.select("doc_id", "start", "ids_crc32"), expected)
    fills = compute_contiguous_bin_fills(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    )
    assert max(fills) <= 4096 and len(fills) <= sum(fills) / 4096 + 2
