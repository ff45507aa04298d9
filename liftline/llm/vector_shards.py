"""Assign vectors to overlapping clusters so that near neighbours are co-located in moderately sized shards.

This is an inverted multi-index (Babenko and Lempitsky, 2012): each vector is split into two subvectors
that are clustered independently, and a cluster is a pair of centroids. A few thousand centroids, which
fit in every task's memory, therefore define millions of clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, count, least, lit, sqrt, xxhash64

from liftline import storage
from liftline.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_list_array,
)
from liftline.operators.skew import broadcast_if_small

MAX_CENTROIDS = 2048

_SAMPLE_PER_CENTRE, _MIN_SAMPLE = 20, 2000
_ROUTING_DIM = 128
_K_MEANS_ITERATIONS = 10
_VECTOR_BATCH_SIZE = 1024


def with_clusters(vectors: DataFrame, cluster_size: int, overlap: int) -> DataFrame:
    """Add a ``clusters`` column with the ids of the ``overlap`` clusters nearest to each ``vector``, sorted by id.

    Each ``group`` gets enough clusters for about ``cluster_size`` members each. Centroids are fitted
    on 20 vectors per centroid (at least 2,000 in total), sampled by the hash of ``key``.
    """
    num_centroids = least(
        ceil(sqrt(count("*") * overlap / cluster_size)), lit(MAX_CENTROIDS)
    )
    centroids_per_group = storage.checkpoint(
        vectors.groupBy("group").agg(num_centroids.alias("side"))
    )
    max_count = centroids_per_group.agg(F.max("side")).first()[0] or 1
    sample = (
        vectors.orderBy(xxhash64("key"))
        .limit(max(max_count * _SAMPLE_PER_CENTRE, _MIN_SAMPLE))
        .select("vector")
    )
    codebooks = [
        _k_means(subvectors, max_count)
        for subvectors in _split_subvectors(sample.toArrow()["vector"])
    ]

    @arrow_udf("array<long>")
    def assign_clusters_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for column, centroid_counts in batches:
            for start in range(0, len(column), _VECTOR_BATCH_SIZE):
                chunk = slice(start, start + _VECTOR_BATCH_SIZE)
                yield _nearest_clusters(
                    _split_subvectors(column[chunk]),
                    codebooks,
                    centroid_counts[chunk].to_numpy(),
                    overlap,
                )

    vectors_with_counts = vectors.join(broadcast_if_small(centroids_per_group), "group")
    return vectors_with_counts.withColumn(
        "clusters", assign_clusters_udf("vector", "side")
    ).drop("side")


def _split_subvectors(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Project vectors to a fixed dimension, L2-normalize them and split them into even and odd components."""
    values, offsets = from_list_array(column)
    projected = np.zeros((len(column), _ROUTING_DIM))
    dims = (
        concat_ranges(np.zeros(len(column), np.int64), np.diff(offsets)) % _ROUTING_DIM
    )
    rows = offsets_to_row_indices(offsets)
    np.add.at(
        projected,
        (rows, dims),
        values / np.maximum.reduceat(np.abs(values), offsets[:-1])[rows],
    )
    projected /= np.maximum(
        np.linalg.norm(projected, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return [projected[:, 0::2], projected[:, 1::2]]


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit spherical k-means. Unit-norm centroids keep the clusters balanced."""
    centroids = np.random.default_rng(0).normal(
        0, 1e-3, (num_centroids, points.shape[1])
    )
    centroids[: len(points)] += points[:num_centroids]
    for _ in range(_K_MEANS_ITERATIONS):
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        batches = np.array_split(
            points, math.ceil(len(points) / _VECTOR_BATCH_SIZE) or 1
        )
        np.add.at(
            centroids,
            np.concatenate(
                [np.argmax(batch @ centroids.T, axis=1) for batch in batches]
            ),
            points,
        )
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def _nearest_clusters(
    subvectors: list[np.ndarray],
    codebooks: list[np.ndarray],
    centroid_counts: np.ndarray,
    overlap: int,
) -> pa.Array:
    """Return the ids of the ``overlap`` clusters nearest to each vector.

    Vector i uses only the first ``centroid_counts[i]`` centroids of each codebook. The best pairs
    consist of top centroids from each codebook, so only those combinations are scored.
    """
    rows = np.arange(len(centroid_counts))[:, None]
    top_centroids = []
    for points, centroids in zip(subvectors, codebooks):
        similarity = np.where(
            np.arange(len(centroids)) < centroid_counts[:, None],
            points @ centroids.T,
            -np.inf,
        )
        centroid_ids = np.argsort(-similarity)[:, :overlap]
        top_centroids.append((centroid_ids, similarity[rows, centroid_ids]))
    (even_ids, even_similarity), (odd_ids, odd_similarity) = top_centroids
    cluster_ids = (even_ids[:, :, None] * MAX_CENTROIDS + odd_ids[:, None, :]).reshape(
        len(centroid_counts), -1
    )
    similarity = (even_similarity[:, :, None] + odd_similarity[:, None, :]).reshape(
        len(centroid_counts), -1
    )
    top_idx = np.argsort(-similarity)[:, :overlap]
    assignments = np.sort(
        np.where(similarity[rows, top_idx] > -np.inf, cluster_ids[rows, top_idx], -1)
    )
    return to_list_array(
        assignments[assignments >= 0],
        lengths_to_offsets((assignments >= 0).sum(axis=1)),
    )
