"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from liftline.llm import embedding_dedup, queries, vector_graph
from liftline.llm.arrays import label_connected_components
from liftline.llm.embedding_dedup import GraphSearchConfig, near_duplicate_vectors
from tests.comparison import assert_rows
from tests.llm.texts import add_conflicting_columns


def make_embeddings_df(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_clustered_vectors(sizes: list[int], noise: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(len(sizes), 32)), sizes, axis=0) + rng.normal(
        0, noise, (sum(sizes), 32)
    )
    return rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))


def test_range_search_finds_more_neighbors_than_beam_width():
    vectors = make_clustered_vectors([300, 40, *[2] * 300, *[1] * 300], 0.06).astype(
        np.float32
    )
    index_vectors = vectors[:900]
    query_vectors = vectors[900:]
    graph = vector_graph.build_graph(index_vectors, degree=16, beam=24)
    entry_points = np.full((len(query_vectors), 1), vector_graph.medoid(index_vectors))
    actual = np.zeros((len(query_vectors), len(index_vectors)), bool)
    actual[
        vector_graph.range_search(
            index_vectors, graph, query_vectors, entry_points, 0.02, 24
        )
    ] = True
    expected = query_vectors @ index_vectors.T >= 0.98
    assert graph.shape == (900, 16) and not (actual & ~expected).any()
    assert (
        actual.sum() >= 0.99 * expected.sum()
        and actual.any(axis=1).sum() >= 0.95 * expected.any(axis=1).sum()
    )


def test_recall_stays_high_when_large_cluster_spans_shards(spark):
    vectors = make_clustered_vectors([250, 30, *[2] * 80, *[1] * 200], 0.11)
    vectors = np.vstack([vectors, vectors[:50]])
    labels = np.arange(len(vectors)) % 640 % 8 == 0
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    embeddings_df = make_embeddings_df(
        spark,
        [(n, vector * (1 + n % 2), int(labels[n])) for n, vector in enumerate(vectors)],
    )
    result_pdf = (
        near_duplicate_vectors(
            embeddings_df, GraphSearchConfig(cluster_size=50, audit_every=1)
        )
        .toPandas()
        .sort_values("vec_id")
    )
    assert (result_pdf.n_links <= adjacency.sum(axis=1)).all()
    assert result_pdf.audited_recall[0] == pytest.approx(
        (result_pdf.n_links.sum() - 100) / (adjacency.sum() - 100)
    )
    assert result_pdf.audited_recall[0] >= 0.97
    assert (
        result_pdf.component_id
        == label_connected_components(len(vectors), *np.nonzero(adjacency))
    ).mean() >= 0.99


def test_recall_audit_detects_missed_pairs_despite_large_cluster(spark, monkeypatch):
    original_search = embedding_dedup._search
    beam_widths = []

    def search_with_initial_misses(nodes, settings, scratch):
        beam_widths.append(settings.beam)
        return original_search(
            nodes.where("key < 100") if len(beam_widths) == 1 else nodes,
            settings,
            scratch,
        )

    monkeypatch.setattr(embedding_dedup, "_search", search_with_initial_misses)
    vectors = np.vstack(
        [make_clustered_vectors([100], 0.01), make_clustered_vectors([2] * 100, 0.01)]
    )
    embeddings_df = make_embeddings_df(
        spark, [(n, vector, int(n < 100)) for n, vector in enumerate(vectors)]
    )
    result_df = near_duplicate_vectors(embeddings_df, GraphSearchConfig(audit_every=1))
    assert_rows(result_df.groupBy("n_links").count(), [(99, 100), (1, 200)])
    assert beam_widths == [24, 48]


def test_duplicate_id_does_not_merge_components(spark):
    embeddings_df = make_embeddings_df(
        spark,
        [
            (1, [1.0, 0.0], 0),
            (5, [1.0, 0.01], 0),
            (5, [0.0, 1.0], 0),
            (9, [0.01, 1.0], 0),
        ],
    )
    expected = [(1, 1, 1, True), (5, 1, 1, False), (5, 1, 5, True), (9, 1, 5, False)]
    assert_rows(near_duplicate_vectors(embeddings_df).drop("audited_recall"), expected)


def test_handles_transitive_matches_exact_duplicates_and_invalid_vectors(spark):
    def make_vector(degrees: float, norm: float = 1.0) -> list[float]:
        return [
            norm * math.cos(math.radians(degrees)),
            norm * math.sin(math.radians(degrees)),
        ]

    # A cosine similarity of 0.98 corresponds to an angle of 11.478 degrees.
    connected_rows = [
        (3, make_vector(0, 1e300), 1),
        (2, make_vector(11.47), 1),
        (2, make_vector(11.47), 1),
        (None, make_vector(22.94, 1e-300), 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    isolated_rows = [
        (make_vector(34.43), 1),
        (make_vector(0), 2),
        (make_vector(0), None),
        (make_vector(0), None),
        ([1.0, 0.0, 0.0], 1),
        *((v, 1) for v in invalid_vectors * 2),
    ]
    embeddings_df = make_embeddings_df(
        spark, connected_rows + [(n, *row) for n, row in enumerate(isolated_rows, 10)]
    )
    expected = [(3, 2, 2, False), (2, 3, 2, True), (2, 3, 2, True), (None, 2, 2, False)]
    result_df = near_duplicate_vectors(
        add_conflicting_columns(embeddings_df, "vector", "kept", "group")
    ).drop("audited_recall")
    assert_rows(
        result_df, expected + [(n, 0, n, True) for n, _ in enumerate(isolated_rows, 10)]
    )


def test_single_precision_vectors_are_verified_in_double_precision(spark):
    # These cosine similarities are too close to the threshold to resolve in single precision.
    y_offsets = np.float32(math.tan(math.acos(0.98))) + np.arange(
        -4, 5, dtype=np.float32
    ) * np.float32(2**-26)
    pairs = [
        (n, [1.0, y], n)
        for n, y_offset in enumerate(y_offsets.tolist())
        for y in (0.0, y_offset)
    ]
    embeddings_df = make_embeddings_df(spark, pairs).withColumn(
        "embedding", col("embedding").cast("array<float>")
    )
    expected = [
        (n, int(1 / math.hypot(1, y_offset) >= 0.98))
        for n, y_offset in enumerate(y_offsets.tolist())
    ]
    assert {n_links for _, n_links in expected} == {0, 1}
    assert_rows(
        near_duplicate_vectors(embeddings_df).select("vec_id", "n_links"), expected * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_embedding_query_keeps_all_unrelated_sample_vectors(spark, data_root):
    result_df = queries.near_duplicate_embeddings(spark, data_root / "sf0.001")
    assert_rows(
        result_df.groupBy("n_links", "kept", "audited_recall").count(),
        [(0, True, None, 500)],
    )
