"""Near-duplicate detection for embeddings, using a flat robust-pruned graph built in overlapping shards.

1. Deduplicate identical vectors into a single node.
2. Assign each node to its nearest clusters. Each cluster is one shard, or several if too large for a task.
3. Build a graph per shard, then merge each node's adjacency lists across its shards.
4. For every node in a cluster, run a range search over the merged graph in each of the cluster's shards.
5. Verify candidates in double precision. Tasks emit counts and a spanning forest, never all pairs.
6. Audit recall by brute force, per link and per row. Retry with a wider search if either is too low.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    expr,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from liftline import storage
from liftline.llm import vector_graph
from liftline.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    label_connected_components,
)
from liftline.llm.corpus import id_or_surrogate_key
from liftline.llm.groups import map_groups
from liftline.llm.vector_shards import with_clusters
from liftline.operators.components import connected_components
from liftline.operators.skew import broadcast_if_small, prepare_for_skew_join

# Tolerance added to the search radius so that single-precision rounding does not drop pairs at the threshold.
_ROUNDING = 1e-4
_ATTEMPTS = 3

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphSearchConfig:
    """Cosine similarity threshold, graph index parameters and recall audit settings.

    The audit compares every row whose id is divisible by ``audit_every`` with all rows of the same label.
    Its cost is quadratic in the rows per label, so increase ``audit_every`` for very large tables.
    """

    threshold: float = 0.98
    cluster_size: int = 1024
    overlap: int = 3
    degree: int = 16
    beam: int = 24
    audit_every: int = 50
    min_recall: float = 0.9

    @property
    def shard_size(self) -> int:
        """The size above which a cluster is split into multiple shards."""
        return 2 * self.cluster_size


def near_duplicate_vectors(
    embeddings: DataFrame, settings: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at or above the threshold.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id``
    (smallest id in the connected component), ``kept``, and the run's overall ``audited_recall``, which is
    null if the audited rows have no links. Raises ``RuntimeError`` if the overall recall or the mean
    recall per audited row is still too low after retries.

    A row has no links if its label is null, or its vector is null, empty or zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Duplicate rows link to each other,
    but a shared id alone does not create a link. Rows with a null id use a hash of the vector as a
    surrogate key. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    # Shuffle single-precision vectors as they are. Tasks upcast them to double, which is lossless.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    rows = embeddings.select(
        "vec_id",
        id_or_surrogate_key("vec_id", "embedding").alias("key"),
        when(
            is_valid, struct(xxhash64("label", vector), xxhash64(vector, "label"))
        ).alias("content"),
        xxhash64("label", size(vector)).alias("group"),
        vector.alias("vector"),
    )
    deduped = (
        rows.filter("content IS NOT NULL")
        .groupBy("content", "group")
        .agg(
            F.min("key").alias("key"),
            first("vector").alias("vector"),
            count("*").alias("copies"),
            count_if(col("vec_id") % settings.audit_every == 0).alias("audited"),
        )
    )
    with storage.temporary_folder(embeddings.sparkSession, "vectors") as scratch:
        nodes = storage.stored(
            deduped.withColumn("node", monotonically_increasing_id()), scratch
        )
        matches, recall = _search_with_recall_audit(nodes, settings, scratch)
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = _with_component_min_key(
            nodes.drop("vector"), matches.select("a", "b")
        ).join(link_counts, "node", "left")
        node_stats = node_stats.selectExpr(
            "content", "smallest", "copies - 1 + coalesce(links, 0) AS n_links"
        )
        component_id = coalesce("smallest", "key")
        result = (
            rows.select("vec_id", "key", "content")
            .join(node_stats, "content", "left")
            .select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("key")).alias("kept"),
                lit(recall).cast("double").alias("audited_recall"),
            )
        )
        return storage.kept(result, "near_duplicate_vectors")


def _with_component_min_key(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the minimum key in each node's connected component as ``smallest``."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    return labelled.join(
        prepare_for_skew_join(
            labelled.groupBy("component").agg(F.min("key").alias("smallest"))
        ),
        "component",
    )


def _search_with_recall_audit(
    nodes: DataFrame, settings: GraphSearchConfig, scratch: str
) -> tuple[DataFrame, float | None]:
    """Run the search, retrying with wider settings if the audited recall is too low.

    There are no false positives, so recall is a ratio of counts. Exact duplicates do not inflate it.
    A large group of near duplicates can dominate the link count, so mean per-row recall must also pass.
    """
    expected = storage.stored(_count_neighbours_brute_force(nodes, settings), scratch)
    for _ in range(_ATTEMPTS):
        matches = storage.stored(_search(nodes, settings, scratch), scratch)
        recall, per_row_recall = _compute_recall_metrics(matches, expected)
        if recall is None:
            return matches, None
        _log.info(
            "recall %.4f of the audited links, %.4f per audited row",
            recall,
            per_row_recall,
        )
        if min(recall, per_row_recall) >= settings.min_recall:
            return matches, recall
        settings = replace(
            settings,
            overlap=2 * settings.overlap,
            degree=2 * settings.degree,
            beam=2 * settings.beam,
        )
    raise RuntimeError(
        f"recall is still {recall:.3f}, {per_row_recall:.3f} per row, after {_ATTEMPTS} ever wider searches"
    )


def _compute_recall_metrics(
    matches: DataFrame, expected: DataFrame
) -> tuple[float | None, float | None]:
    """Return the recall over all audited links and the mean recall over audited rows that have links."""
    counts = (
        matches.filter("audited > 0").groupBy("node").agg(F.sum("links").alias("found"))
    )
    hits = col("audited") * coalesce("found", lit(0))
    per_link_recall = F.sum(hits) / F.sum(col("audited") * col("links"))
    per_row_recall = F.sum(hits / col("links")) / F.sum("audited")
    return tuple(
        expected.join(counts, "node", "left")
        .agg(per_link_recall, per_row_recall)
        .first()
    )


def _search(nodes: DataFrame, settings: GraphSearchConfig, scratch: str) -> DataFrame:
    clustered = storage.stored(
        with_clusters(nodes.drop("content"), settings.cluster_size, settings.overlap),
        scratch,
    )
    cluster_sizes = (
        clustered.select("group", explode("clusters").alias("cluster"))
        .groupBy("group", "cluster")
        .count()
    )
    large_clusters = broadcast_if_small(
        storage.stored(
            cluster_sizes.filter(col("count") > settings.shard_size), scratch
        )
    )

    def assign_shards(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("cluster", explode("clusters")).join(
            large_clusters, ["group", "cluster"], "left"
        )
        num_shards = ceil(coalesce("count", lit(1)) / settings.shard_size)
        return rows.withColumns(
            {"shards": num_shards, "shard": pmod(xxhash64("node"), num_shards)}
        ).drop("count")

    shards = assign_shards(clustered).select(
        xxhash64("group", "cluster", "shard").alias("task"), "node", "key", "vector"
    )
    edges = map_groups(
        shards,
        "task",
        partial(_build_shard_edges, settings=settings),
        "node long, neighbour long",
    )
    adjacency_lists = edges.groupBy("node").agg(
        collect_set("neighbour").alias("neighbours")
    )

    # For each pair of shards in a cluster, the higher-numbered shard queries the lower-numbered one.
    search_rows = assign_shards(clustered.join(adjacency_lists, "node", "left"))
    search_rows = search_rows.withColumn(
        "other", explode(expr("sequence(0, shards - 1)"))
    )
    task_key = xxhash64(
        "group", "cluster", least("shard", "other"), greatest("shard", "other")
    )
    role_flags = {
        "indexed": col("shard") <= col("other"),
        "asks": col("shard") >= col("other"),
    }
    search_rows = search_rows.withColumns(
        {"task": task_key, "neighbours": coalesce("neighbours", array()), **role_flags}
    )
    schema = "node long, audited long, links long, a long, b long"
    return map_groups(
        search_rows, "task", partial(_find_verified_edges, settings=settings), schema
    )


def _build_shard_edges(
    shard: pa.Table, settings: GraphSearchConfig
) -> dict[str, np.ndarray]:
    shard = shard.sort_by("key")
    graph = vector_graph.build_graph(
        _to_unit_vectors(shard).astype(np.float32), settings.degree, settings.beam
    )
    nodes, (sources, slots) = shard["node"].to_numpy(), np.nonzero(graph >= 0)
    return {"node": nodes[sources], "neighbour": nodes[graph[sources, slots]]}


def _find_verified_edges(
    task: pa.Table, settings: GraphSearchConfig
) -> dict[str, np.ndarray]:
    task = task.sort_by("key")
    unit_vectors = _to_unit_vectors(task)
    a, b = _search_candidates(task, unit_vectors.astype(np.float32), settings)

    # A pair that shares several clusters is counted only in the lowest-numbered one.
    clusters = from_list_array(task["clusters"])[0].reshape(len(task), -1)
    earlier_clusters = np.where(clusters < task["cluster"][0].as_py(), clusters, -1)
    should_count = ~np.logical_or.reduce(
        [left[a] == right[b] for left in earlier_clusters.T for right in clusters.T]
    )
    is_match = (
        vector_graph.paired_dot_products(unit_vectors, a, unit_vectors, b)
        >= settings.threshold
    )
    a, b, should_count = a[is_match], b[is_match], should_count[is_match]

    nodes = task["node"].to_numpy()
    copies = task["copies"].to_numpy()
    link_counts = np.bincount(a, copies[b] * should_count, len(task)) + np.bincount(
        b, copies[a] * should_count, len(task)
    )
    columns = {
        "node": nodes,
        "audited": task["audited"].to_numpy(),
        "links": link_counts.astype(np.int64),
    }
    columns |= {"a": nodes, "b": nodes[label_connected_components(len(task), a, b)]}
    is_linked = (columns["links"] > 0) | (columns["a"] != columns["b"])
    return {name: values[is_linked] for name, values in columns.items()}


def _search_candidates(
    task: pa.Table, unit_vectors: np.ndarray, settings: GraphSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Find candidate pairs by range search from the shard's medoid. Queries in the shard also start from their own node."""
    indexed_rows, query_rows = (
        np.flatnonzero(task[role].to_numpy()) for role in ("indexed", "asks")
    )
    neighbours, offsets = from_list_array(task["neighbours"].take(indexed_rows))
    targets = (
        pc.index_in(neighbours, task["node"].take(indexed_rows))
        .fill_null(-1)
        .to_numpy()
    )
    graph = vector_graph.from_edges(
        len(indexed_rows),
        offsets_to_row_indices(offsets)[targets >= 0],
        targets[targets >= 0],
    )
    query_nodes = np.where(
        task["indexed"].to_numpy()[query_rows], np.arange(len(query_rows)), -1
    )
    entry_points = np.column_stack(
        [
            np.full(len(query_rows), vector_graph.medoid(unit_vectors[indexed_rows])),
            query_nodes,
        ]
    )
    radius = 1 - settings.threshold + _ROUNDING
    query_indices, node_indices = vector_graph.range_search(
        unit_vectors[indexed_rows],
        graph,
        unit_vectors[query_rows],
        entry_points,
        radius,
        settings.beam,
    )
    is_candidate = np.zeros((len(task), len(task)), bool)
    is_candidate[query_rows[query_indices], indexed_rows[node_indices]] = True
    return np.nonzero(np.triu(is_candidate | is_candidate.T, 1))


def _count_neighbours_brute_force(
    nodes: DataFrame, settings: GraphSearchConfig
) -> DataFrame:
    """Count the exact ``links`` of each audited ``node`` with a blocked cross join. Nodes without links are omitted."""
    block_counts = nodes.groupBy("group").agg(
        ceil(count_if(col("audited") > 0) / settings.shard_size).alias("query_blocks"),
        ceil(count("*") / settings.shard_size).alias("blocks"),
    )
    nodes_with_counts = nodes.join(
        broadcast_if_small(storage.checkpoint(block_counts.filter("query_blocks > 0"))),
        "group",
    )
    queries = nodes_with_counts.filter("audited > 0").selectExpr(
        "*",
        "true AS asks",
        "pmod(xxhash64(node), query_blocks) AS row",
        "explode(sequence(0, blocks - 1)) AS column",
    )
    candidates = nodes_with_counts.selectExpr(
        "*",
        "false AS asks",
        "explode(sequence(0, query_blocks - 1)) AS row",
        "pmod(xxhash64(node), blocks) AS column",
    )
    task_key = xxhash64("group", "row", "column").alias("task")
    tiles = queries.union(candidates).select(
        task_key, "node", "asks", "audited", "copies", "vector"
    )
    schema = "node long, audited long, links long"
    counts = map_groups(
        tiles,
        "task",
        partial(_count_tile_neighbours, threshold=settings.threshold),
        schema,
    )
    return (
        counts.filter("links > 0")
        .groupBy("node", "audited")
        .agg(F.sum("links").alias("links"))
    )


def _count_tile_neighbours(tile: pa.Table, threshold: float) -> dict[str, np.ndarray]:
    unit_vectors = _to_unit_vectors(tile)
    is_query, nodes, audited, copies = (
        tile[name].to_numpy() for name in ("asks", "node", "audited", "copies")
    )
    is_match = (unit_vectors[is_query] @ unit_vectors[~is_query].T >= threshold) & (
        nodes[is_query][:, None] != nodes[~is_query]
    )
    query_indices, candidate_indices = np.nonzero(is_match)
    link_counts = np.bincount(
        query_indices, copies[~is_query][candidate_indices], len(is_match)
    )
    return {
        "node": nodes[is_query],
        "audited": audited[is_query],
        "links": link_counts.astype(np.int64),
    }


def _to_unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = (
        from_list_array(rows["vector"])[0].reshape(len(rows), -1).astype(np.float64)
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
