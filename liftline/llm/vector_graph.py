"""Vamana graph construction and range search for one shard of unit vectors (Subramanya et al., 2019).

A graph is a matrix with one row of neighbours per node, padded with -1. Searches run in batches, each
expanding one node per step. Distances are cosine distances (1 - cosine similarity) in single precision.
"""

from __future__ import annotations

import numpy as np

from liftline.llm.arrays import distinct, concat_ranges, find_run_offsets

_SEARCH_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 16_384
# Pruning factor per pass: how much closer a candidate must be to a selected neighbour to be pruned.
_ALPHAS = (1.0, 1.2)


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Refine a random graph: in each pass, search for every node, prune the candidates and add reverse edges."""
    nodes = np.arange(len(vectors))
    offsets = np.random.default_rng(0).permutation(nodes[1:])[:degree]
    graph = (nodes[:, None] + offsets) % len(nodes)
    for alpha in _ALPHAS if len(nodes) > degree + 1 else ():
        entry_points = np.full((len(nodes), 1), medoid(vectors))
        candidates = [
            _greedy_search(vectors, graph, vectors[batch], entry_points[batch], beam)
            for batch in _batch_slices(len(nodes))
        ]
        graph = _robust_prune(
            vectors, np.hstack([np.vstack(candidates), graph]), degree, alpha
        )
        sources, slots = np.nonzero(graph >= 0)
        reverse_graph = from_edges(len(nodes), graph[sources, slots], sources)
        graph = _robust_prune(vectors, np.hstack([graph, reverse_graph]), degree, alpha)
    return graph


def from_edges(num_nodes: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Build a graph from an edge list, dropping duplicate edges."""
    sources, targets = np.divmod(distinct(sources * num_nodes + targets), num_nodes)
    degrees = np.diff(find_run_offsets(sources))
    graph = np.full((num_nodes, degrees.max(initial=0)), -1)
    graph[sources, concat_ranges(np.zeros_like(degrees), degrees)] = targets
    return graph


def medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector with the smallest total distance to all others."""
    return int(np.argmax(vectors @ vectors.sum(axis=0)))


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    radius: float,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, node) index pairs within ``radius`` found by searching from each query's ``entry_points``.

    A greedy search first finds the query's approximate nearest neighbours. Every node within the radius
    is then added to the beam and expanded, so the number of results per query is unbounded. Edges are
    traversed in both directions, because in a dense cluster many nodes point to the same few neighbours.
    """
    sources, slots = np.nonzero(graph >= 0)
    edges = np.stack([sources, graph[sources, slots]])
    is_one_way = (graph[edges[1]] != sources[:, None]).all(axis=1)
    search_graph = np.hstack(
        [graph, from_edges(len(graph), *edges[::-1, is_one_way])[:, : graph.shape[1]]]
    )
    sources, neighbours = np.divmod(
        distinct((edges * len(graph) + edges[::-1]).ravel()), len(graph)
    )
    offsets = np.searchsorted(sources, np.arange(len(graph)))
    degrees = np.bincount(sources, minlength=len(graph))

    matches = np.zeros((len(queries), len(vectors)), bool)
    for batch in _batch_slices(len(queries)):
        batch_queries = queries[batch]
        visited, discovered = np.zeros((2, len(batch_queries), len(vectors) + 1), bool)
        np.put_along_axis(
            discovered,
            _greedy_search(
                vectors, search_graph, batch_queries, entry_points[batch], beam
            ),
            True,
            axis=1,
        )
        while (frontier := (discovered & ~visited)[:, :-1]).any():
            visited |= discovered
            query_idx, node_idx = np.nonzero(frontier)
            in_range = (
                1 - paired_dot_products(batch_queries, query_idx, vectors, node_idx)
                <= radius
            )
            query_idx = query_idx[in_range]
            node_idx = node_idx[in_range]
            matches[batch][query_idx, node_idx] = True
            for chunk in _batch_slices(len(node_idx), _PAIR_BATCH_SIZE):
                chunk_degrees = degrees[node_idx[chunk]]
                discovered[
                    np.repeat(query_idx[chunk], chunk_degrees),
                    neighbours[concat_ranges(offsets[node_idx[chunk]], chunk_degrees)],
                ] = True
    return np.nonzero(matches)


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the dot product of each ``left[left_idx[i]]`` with ``right[right_idx[i]]``."""
    products = np.empty(len(left_idx), left.dtype)
    for batch in _batch_slices(len(left_idx), _PAIR_BATCH_SIZE):
        products[batch] = np.einsum(
            "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]]
        )
    return products


def _greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return each query's ``beam`` nearest visited nodes, expanding the nearest unexpanded one until none remain."""
    nodes = np.full((len(queries), beam), -1)
    distances = np.full((len(queries), beam), np.inf, np.float32)
    visited, expanded = np.zeros((2, len(queries), len(vectors) + 1), bool)
    visited[:, -1] = expanded[:, -1] = True
    active = np.arange(len(queries))
    frontier = entry_points
    while len(active):
        rows, slots = np.nonzero(~visited[active[:, None], frontier])
        visited[active[rows], frontier[rows, slots]] = True
        frontier_distances = np.full(frontier.shape, np.inf, np.float32)
        frontier_distances[rows, slots] = 1 - paired_dot_products(
            queries, active[rows], vectors, frontier[rows, slots]
        )
        pool = np.hstack([nodes[active], frontier])
        pool_distances = np.hstack([distances[active], frontier_distances])
        top_idx = np.arange(len(active))[:, None], np.argsort(pool_distances)[:, :beam]
        nodes[active], distances[active] = (
            np.where(pool_distances[top_idx] < np.inf, pool[top_idx], -1),
            pool_distances[top_idx],
        )

        unexpanded = ~expanded[active[:, None], nodes[active]]
        active = active[unexpanded.any(axis=1)]
        unexpanded = unexpanded[unexpanded.any(axis=1)]
        nearest = nodes[active, unexpanded.argmax(axis=1)]
        expanded[active, nearest] = True
        frontier = graph[nearest]
    return nodes


def _robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune those ``alpha`` times closer to it than to the node."""
    graph = np.full((len(vectors), degree), -1)
    for batch in _batch_slices(
        len(vectors), max(_PAIR_BATCH_SIZE // candidates.shape[1], 1)
    ):
        nodes = np.arange(len(vectors))[batch]
        candidate_ids = np.sort(candidates[batch])[
            :, -(candidates[batch] >= 0).sum(axis=1).max() :
        ]
        points = vectors[candidate_ids]
        rows = np.arange(len(nodes))
        distances = np.maximum(1 - np.einsum("ijk,ik->ij", points, vectors[batch]), 0)
        distances[(candidate_ids < 0) | (candidate_ids == nodes[:, None])] = np.inf
        for slot in range(degree):
            nearest = rows, distances.argmin(axis=1)
            graph[batch, slot] = np.where(
                distances[nearest] < np.inf, candidate_ids[nearest], -1
            )
            distances_to_selected = 1 - np.einsum("ijk,ik->ij", points, points[nearest])
            distances[
                (alpha**2 * distances_to_selected <= distances)
                | (candidate_ids == candidate_ids[nearest][:, None])
            ] = np.inf
    return graph


def _batch_slices(size: int, batch_size: int = _SEARCH_BATCH_SIZE) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, size, batch_size)]
