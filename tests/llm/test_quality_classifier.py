"""Tests for the attention classifier's gradients and accuracy on held-out documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from liftline.llm import quality_classifier, queries
from liftline.llm.corpus import read_table
from liftline.llm.passages import extract_passage_features
from liftline.llm.quality_classifier import QualityNetwork
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    prose,
    add_conflicting_columns,
)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = QualityNetwork(
        *(
            weights + rng.normal(0, 0.3, weights.shape)
            for weights in QualityNetwork.initial(rng, 5)
        )
    )
    features = rng.normal(size=(7, 5))
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = (
            network._replace(**{name: getattr(network, name) + delta})
            .forward(features, offsets)
            .scores
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, grad in network.gradient(features, offsets, labels)._asdict().items():
        step = rng.normal(0, 1e-6, grad.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (grad * step).sum(), rel=1e-4
        )


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, prose(1, 64), prose(2, 65), None]
    batch_features, offsets = extract_passage_features(pa.array(texts))
    per_text_features = [
        extract_passage_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(batch_features, np.vstack(per_text_features)) and np.diff(
        offsets
    )[-3:].tolist() == [1, 2, 1]


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    # Synthetic noise: in every other document, one of five passages is corrupted with symbols.
    texts = []
    for n in range(300):
        passages = [prose(10 * n + i, 64) for i in range(5)]
        passages[n % 5] = passages[n % 5].replace("a", "a" if n % 2 else "$")
        texts.append(" ".join(passages))
    docs_df = documents(
        spark, [*texts, f"{prose(1, 64 * 20)} {prose(2, 64).replace('a', '$')}"]
    )
    network = quality_classifier.train(
        docs_df,
        make_labels_df(spark, [(n, n % 2) for n in range(200)]),
        max_training_passages=900,
    )
    *held_out_rows, long_doc = sorted(
        quality_classifier.score(docs_df, network).where("doc_id >= 200").collect()
    )
    assert (
        np.mean([(row.score > 0.5) == row.doc_id % 2 for row in held_out_rows]) >= 0.97
    )
    assert (
        np.mean(
            [
                np.argmax(row.attention) == row.doc_id % 5
                for row in held_out_rows
                if row.doc_id % 2 == 0
            ]
        )
        >= 0.95
    )
    assert long_doc.score < 0.5


def test_edge_case_rows_get_neutral_score_without_valid_labels(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "one", prose(1, 50_000)], [None, 1] * 6),
        "score",
        "good",
        "draw",
    )
    network = quality_classifier.train(
        docs_df, make_labels_df(spark, [(None, 1), (1, None), (99, 0)])
    )
    assert [
        (row.score, row.good)
        for row in quality_classifier.score(docs_df, network).collect()
    ] == [(0.5, "good")] * 12
    assert quality_classifier.score(documents(spark, []), network).collect() == []


def test_score_query_predicts_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    scored_pdf = (
        queries.quality_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (
        scored_pdf.score.between(0, 1).all()
        and (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.97
    )
