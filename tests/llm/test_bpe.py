"""Tests for byte-pair encoding, using the tokenizers library as the reference implementation."""

from __future__ import annotations

import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liftline.llm import bpe, queries
from liftline.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tests.comparison import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [BYTE_TOKENIZER, WORD_TOKENIZER]
)
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "a",
    "aaa",
    "the",
    "É",
    "İ",
    "'s",
    "'",
    "12",
    "...",
    "🙂",
]


@cache
def tokenizers(name: str) -> tuple[bpe.Vocabulary, Tokenizer]:
    return bpe.Vocabulary(tokenizer_path(name)), Tokenizer.from_file(
        tokenizer_path(name)
    )


def assert_same_ids(name: str, texts: list[str]) -> None:
    vocabulary, reference = tokenizers(name)
    packed_ids = pa.chunked_array(bpe.encode_batches([pa.array(texts)], vocabulary))
    actual = [
        np.frombuffer(ids, bpe.TOKEN_ID_DTYPE).tolist()
        for ids in packed_ids.to_pylist()
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@PARAMETRIZE_TOKENIZERS
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)
        ).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_for_arbitrary_text(name, texts):
    assert_same_ids(name, texts)


@PARAMETRIZE_TOKENIZERS
def test_latin_character_tokenization_matches_reference(name):
    assert_same_ids(
        name,
        [f"a{char}b {char} 1{char}{char}. '{char}" for char in map(chr, range(0x400))],
    )


@PARAMETRIZE_TOKENIZERS
def test_repeated_symbols_merge_left_to_right(name):
    assert_same_ids(
        name,
        [
            symbol * length
            for symbol in ("a", "=", " ", "ab")
            for length in range(1, 70)
        ],
    )


def test_round_trip_preserves_edge_case_and_long_texts(spark):
    vocabulary, reference = tokenizers(BYTE_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, "one", prose(1, 30_000)]
    input_df = add_conflicting_columns(
        documents(spark, texts, [None] * len(texts)),
        "ids",
        "n_tokens",
        "decoded",
        "kept",
    )
    decoded_df = bpe.decode(bpe.encode(input_df, vocabulary), vocabulary)
    expected = [
        (text or "", ids := reference.encode(text or "").ids, len(ids), "kept")
        for text in texts
    ]
    assert_rows(
        decoded_df.select("decoded", bpe.unpack_token_ids("ids"), "n_tokens", "kept"),
        expected,
    )
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_decoding_malformed_and_unknown_ids_matches_reference(spark):
    vocabulary, reference = tokenizers(BYTE_TOKENIZER)
    id_sequences = [reference.encode("日本🙂").ids[:-1], [158, 50256, 99_999, 64], []]
    input_df = spark.createDataFrame(
        pa.table(
            {
                "ids": [
                    *(
                        np.array(ids, bpe.TOKEN_ID_DTYPE).tobytes()
                        for ids in id_sequences
                    ),
                    None,
                ]
            }
        )
    )
    expected = [
        (reference.decode(ids, skip_special_tokens=False),)
        for ids in [*id_sequences, []]
    ]
    assert_rows(bpe.decode(input_df, vocabulary).select("decoded"), expected)


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Vocabulary(str(tmp_path / "other.json"))


def test_round_trip_query_matches_reference_on_sample_data(spark, data_root):
    reference = tokenizers(BYTE_TOKENIZER)[1]
    expected = []
    for row in pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist():
        ids = np.array(reference.encode(row["text"]).ids, bpe.TOKEN_ID_DTYPE)
        digests = [
            hashlib.sha256(value).hexdigest() for value in (ids, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(queries.token_round_trip(spark, data_root / "sf0.001"), expected)
