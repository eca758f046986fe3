"""Batched construction of one shard's robust-pruned (Vamana) graph, based on Subramanya et al. (NeurIPS 2019).

A graph is an adjacency array with one row of out-neighbours per node, padded with ``NO_NODE``. Searches are
vectorised across queries, so each hop takes only a few array operations.
"""

from __future__ import annotations

import numpy as np

from nephra.llm.arrays import concat_ranges
from nephra.llm.vectors import squared_distances, squared_norms

NO_NODE = -1

# The first nodes serve as entry points. Using several keeps a search from getting stuck in one dense cluster.
_NUM_ENTRY_POINTS = 8
_BATCH_SIZE = 256


def _squared_distances(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return squared distances from each query to its row of nodes, or infinity where ``mask`` is false."""
    distances = np.full(nodes.shape, np.inf, points.dtype)
    diffs = points.take(nodes[mask], axis=0)
    diffs -= np.repeat(queries, mask.sum(axis=1), axis=0)
    distances[mask] = squared_norms(diffs)
    return distances


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    width: int,
    num_entry_points: int = _NUM_ENTRY_POINTS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each query, the ``width`` nearest nodes found by greedy search and the nodes it expanded.

    Each iteration expands the nearest unexpanded node in the beam.
    """
    num_entry_points = min(num_entry_points, width, len(points))
    beam = np.full((len(queries), width), NO_NODE, graph.dtype)
    beam[:, :num_entry_points] = np.arange(num_entry_points)
    distances = _squared_distances(points, queries, beam, beam != NO_NODE)
    frontier_distances = distances.copy()
    # The extra last column is indexed by NO_NODE (-1).
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, :num_entry_points] = seen[:, NO_NODE] = True
    active, path = np.arange(len(queries)), []
    while len(active := active[np.isfinite(frontier_distances[active].min(axis=1))]):
        nearest = frontier_distances[active].argmin(axis=1)
        frontier_distances[active, nearest] = np.inf
        path.append(np.full(len(queries), NO_NODE, graph.dtype))
        path[-1][active] = beam[active, nearest]

        neighbours = graph[path[-1][active]]
        new_distances = _squared_distances(
            points, queries[active], neighbours, ~seen[active[:, None], neighbours]
        )
        seen[active[:, None], neighbours] = True
        pool = np.hstack([distances[active], new_distances])
        top_k = (
            np.argpartition(pool, width - 1, axis=1)[:, :width]
            + pool.shape[1] * np.arange(len(pool))[:, None]
        )
        distances[active] = pool.take(top_k)
        frontier_distances[active] = np.hstack(
            [frontier_distances[active], new_distances]
        ).take(top_k)
        beam[active] = np.hstack([beam[active], neighbours]).take(top_k)
    return np.where(np.isfinite(distances), beam, NO_NODE), np.column_stack(path)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse out-neighbours for each node from its row of distinct candidates.

    Candidates are considered nearest first, and skipped if a selected neighbour is ``alpha`` times closer to them
    than the node is. A strict pass (alpha = 1) runs before the relaxed one to give long-range edges priority.
    """
    distances = _squared_distances(
        points,
        points[nodes],
        candidates,
        (candidates != NO_NODE) & (candidates != nodes[:, None]),
    )
    centred = points[candidates] - points[nodes, None]
    pairwise_distances = squared_distances(centred, centred)
    distance_to_selected = np.full_like(distances, np.inf)
    selected = np.full((len(nodes), degree), NO_NODE, candidates.dtype)
    counts = np.zeros(len(nodes), np.int64)
    for factor in (1.0, alpha**2):
        while True:
            eligible = np.where(
                factor * distance_to_selected > distances, distances, np.inf
            )
            rows = np.flatnonzero(np.isfinite(eligible.min(axis=1)) & (counts < degree))
            if not len(rows):
                break
            nearest = eligible[rows].argmin(axis=1)
            selected[rows, counts[rows]] = candidates[rows, nearest]
            counts[rows] += 1
            distances[rows, nearest] = np.inf
            distance_to_selected[rows] = np.minimum(
                distance_to_selected[rows], pairwise_distances[rows, nearest]
            )
    return selected


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> None:
    """Add a reverse edge for each out-edge of the new ``nodes``, and prune the rows that overflow."""
    rows, cols = np.nonzero(graph[nodes] != NO_NODE)
    targets = graph[nodes[rows], cols]
    order = np.argsort(targets, kind="stable")
    targets, counts = np.unique(targets, return_counts=True)
    out_degrees = (graph[targets] != NO_NODE).sum(axis=1)
    extended = np.hstack(
        [graph[targets], np.full((len(targets), counts.max()), NO_NODE, graph.dtype)]
    )
    extended[
        np.repeat(np.arange(len(targets)), counts), concat_ranges(out_degrees, counts)
    ] = nodes[rows[order]]
    graph[targets] = extended[:, : graph.shape[1]]
    _prune_rows(points, graph, targets, extended, graph.shape[1], degree, alpha)


def _prune_rows(
    points: np.ndarray,
    graph: np.ndarray,
    nodes: np.ndarray,
    rows: np.ndarray,
    capacity: int,
    degree: int,
    alpha: float,
) -> None:
    """Prune the ``rows`` with more than ``capacity`` neighbours, batching rows of similar length."""
    lengths = (rows != NO_NODE).sum(axis=1)
    oversized = np.argsort(lengths, kind="stable")[(lengths <= capacity).sum() :]
    for start in range(0, len(oversized), _BATCH_SIZE):
        batch = oversized[start : start + _BATCH_SIZE]
        pruned = robust_prune(
            points, nodes[batch], rows[batch, : lengths[batch[-1]]], degree, alpha
        )
        graph[nodes[batch]] = NO_NODE
        graph[nodes[batch], :degree] = pruned


def build_graph(
    points: np.ndarray, degree: int, width: int, alpha: float
) -> np.ndarray:
    """Build the graph by inserting points in batches of increasing size. The points should be in random order.

    In addition to its pruned edges, each node links to its successor, forming a ring that keeps every node reachable.
    """
    nodes = np.arange(len(points), dtype=np.int32)
    # Over-allocate the rows so that not every reverse edge triggers pruning.
    graph = np.full((len(points), degree + degree // 2), NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        batch = nodes[
            num_inserted : num_inserted + min(1 + num_inserted // 4, _BATCH_SIZE)
        ]
        _, expanded = beam_search(
            points, graph, points[batch], width, min(num_inserted, _NUM_ENTRY_POINTS)
        )
        graph[batch, :degree] = robust_prune(points, batch, expanded, degree, alpha)
        _add_reverse_edges(points, graph, batch, degree, alpha)
        num_inserted += len(batch)
    _prune_rows(points, graph, nodes, graph, degree, degree, alpha)
    successors = np.roll(nodes, -1)[:, None]
    has_ring_edge = (graph == successors).any(axis=1, keepdims=True)
    return np.hstack([graph[:, :degree], np.where(has_ring_edge, NO_NODE, successors)])
