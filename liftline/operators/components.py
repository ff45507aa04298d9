"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from liftline import storage
from liftline.operators.skew import prepare_for_skew_join

_log = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with the smallest node of its ``component``.

    Self-loops and edges with a null endpoint are ignored. Uses randomised contraction (Boegeholz, Brand
    and Todor, 2020): each level merges nodes into a neighbour, removing a constant fraction of them
    in both chain and star topologies, until no edges remain.
    """
    edges = _normalise_edges(edges)
    with storage.temporary_folder(edges.sparkSession, "components") as temp_dir:
        merges_by_level = []
        while not (edges := storage.stored(edges, temp_dir)).isEmpty():
            _log.info("contracting level %d", len(merges_by_level))
            merges_by_level.append(
                storage.stored(
                    _find_merge_targets(edges, len(merges_by_level)), temp_dir
                )
            )
            edges = _contract_edges(edges, merges_by_level[-1])
        labels = (
            merges_by_level.pop() if merges_by_level else edges.toDF("node", "target")
        )
        for merges in reversed(merges_by_level):
            with_roots = merges.join(labels.toDF("target", "root"), "target", "left")
            labels = with_roots.select(
                "node", coalesce("root", "target").alias("target")
            )
        labels = storage.stored(labels, temp_dir)
        component_ids = labels.groupBy("target").agg(F.min("node").alias("component"))
        return storage.kept(
            labels.join(prepare_for_skew_join(component_ids), "target").select(
                "node", "component"
            ),
            "components",
        )


def _find_merge_targets(edges: DataFrame, level: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under this level's ordering.

    Each ordering is used for two consecutive levels, enough to fully contract any star. The first
    ordering is by node ID, and all later ones are random.
    """
    seed = level // 2
    sort_key_a, sort_key_b = (
        struct(
            (xxhash64(lit(seed), endpoint) if seed else lit(0)).alias("draw"),
            col(endpoint).alias("target"),
        )
        for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key_a, sort_key_b).alias("lowest"),
    )
    return candidates.groupBy("node").agg(F.min("lowest")["target"].alias("target"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    # Both sides of each join come directly from a shuffle, so AQE can split partitions skewed by high-degree nodes.
    for endpoint in "ab":
        edges = (
            edges.join(merges.toDF(endpoint, "target"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("target", endpoint)
        )
    return _normalise_edges(edges)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
