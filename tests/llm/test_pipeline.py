"""End-to-end tests that the results of all five pipeline stages propagate to the packed sequences."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from liftline import storage
from liftline.llm import bpe
from liftline.llm.corpus import WORD_TOKENIZER, tokenizer_path
from liftline.llm.secret_scan import MASK
from liftline.session import release_jvm_memory
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    prose,
    add_conflicting_columns,
    words_of,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The credential and the low-quality texts are synthetic.
    token = hashlib.sha1(b"made up").hexdigest()
    shared_passage = prose(500, 60)
    clean_texts = [prose(n, 120) for n in range(30)] + [prose(30, 9000)]
    dirty_texts = [
        f"{prose(41, 90)} one {shared_passage}",
        f"{shared_passage} two {prose(42, 90)}",
        f'{prose(43, 80)} token = "{token}"',
    ]
    low_quality_texts = [prose(n, 120).replace(" ", "### ") for n in range(50, 65)]
    texts = [
        *clean_texts,
        *dirty_texts,
        *low_quality_texts,
        clean_texts[0],
        clean_texts[1] + " postscript",
        *EDGE_CASE_TEXTS,
    ]
    make_labels_df(
        spark, [(n, int(text not in low_quality_texts)) for n, text in enumerate(texts)]
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = documents(spark, texts).withColumns(
        {"source": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )
    docs_df = add_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id = 2")), "kept", "n_words", "document"
    )

    input_dtypes, row_counts = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = storage.kept(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_dtypes
        row_counts.append(docs_df.count())
    assert row_counts == [37, 34, 34, 34]
    results = sorted(docs_df.collect())
    expected_cleaned = [
        f"{prose(41, 90)} one",
        f"two {prose(42, 90)}",
        dirty_texts[2].replace(token, MASK),
    ]
    assert [row.text for row in results[:31]] == clean_texts
    assert [words_of(row.text) for row in results[31:]] == list(
        map(words_of, expected_cleaned)
    )
    assert all((row.n_chars, row.kept) == (len(row.text), "kept") for row in results)

    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    token_ids_by_doc = {}
    for chunk in sorted(
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    ):
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, bpe.TOKEN_ID_DTYPE).tolist()
        )
    assert token_ids_by_doc == {
        row.doc_id: [*reference_tokenizer.encode(row.text).ids, 1] for row in results
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_releases_jvm_memory_before_reading_input(spark, monkeypatch, name):
    def interrupt(_):
        raise InterruptedError

    monkeypatch.setattr(corpus_pipeline, "release_jvm_memory", interrupt)
    with pytest.raises(InterruptedError):
        dict(corpus_pipeline.STAGES)[name](spark, None, None)


def test_release_jvm_memory_succeeds(spark):
    assert release_jvm_memory(spark)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_labels_df(spark, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
