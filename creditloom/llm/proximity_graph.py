"""Per-shard proximity graph, built with greedy search and robust pruning (Subramanya et al., 2019).

Searches run in lockstep batches so that all arithmetic is vectorized. A graph is a matrix with one
row of neighbours per node, padded with self-loops.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_ENTRY_POINTS = 16
BATCH_ROWS = 512
# Each step expands 1/_STEPS_PER_BEAM of the beam. Larger steps need less sorting but expand more nodes unnecessarily.
_STEPS_PER_BEAM = 16
_GATHER_BYTES = 2**19
_UNEXPANDED_BIT = 1
_EMPTY_BEAM_ENTRY = np.iinfo(np.int64).min


@dataclass(frozen=True)
class GraphSettings:
    """Build settings: keep up to ``degree`` edges from ``build_beam`` candidates. ``relaxation`` above 1 prunes less."""

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


def scale_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors by their maximum absolute value, globally or along ``axis``, so they fit in float32."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with the points in its row of ``nodes``, in chunks that fit the CPU cache."""
    chunk_rows = max(_GATHER_BYTES // (nodes.shape[1] * points[0].nbytes), 1)
    chunks = (
        slice(start, start + chunk_rows) for start in range(0, len(nodes), chunk_rows)
    )
    return np.concatenate(
        [points.take(nodes[rows], axis=0) @ queries[rows, :, None] for rows in chunks]
    )[:, :, 0]


def _encode_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack entries into int64s that sort by float32 score. The low bits hold the node id and the unexpanded flag."""
    bits = scores.view(np.int32)
    sortable_bits = (bits ^ ((bits >> 31) & (2**31 - 1))).astype(np.int64)
    return np.where(
        nodes >= 0,
        sortable_bits << 32 | (nodes + 1) << 1 | _UNEXPANDED_BIT,
        _EMPTY_BEAM_ENTRY,
    )


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries.astype(np.int32) >> 1) - 1


def _visit_unseen_nodes(
    visited: np.ndarray, query_indices: np.ndarray, frontier: np.ndarray
) -> np.ndarray:
    """Return the distinct unvisited nodes in each query's frontier, padded with -1, and mark them as visited."""
    flat_indices = query_indices[:, None] * visited.shape[1] + frontier
    flat_visited = visited.reshape(-1)
    unvisited = np.sort(np.where(flat_visited[flat_indices], -1, frontier))
    flat_visited[flat_indices] = True
    unvisited = unvisited[:, (unvisited.max(axis=0) >= 0).argmax() :]
    unvisited[:, 1:][unvisited[:, 1:] == unvisited[:, :-1]] = -1
    return unvisited


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the top ``width`` nodes by inner product that best-first search finds per query, padded with -1.

    Points and queries must be float32, and results are sorted best first. Each search starts from the
    first nodes, expands the best few unexpanded nodes per step, and stops once its beam is fully expanded.
    """
    visited = np.zeros((len(queries), len(graph)), bool)
    result = np.full((len(queries), width), _EMPTY_BEAM_ENTRY)
    query_indices = np.arange(len(queries))
    beams = result.copy()
    nodes_per_step = max(width // _STEPS_PER_BEAM, 1)
    frontier = np.tile(
        np.arange(min(_N_ENTRY_POINTS, len(graph)), dtype=np.int32), (len(queries), 1)
    )
    while len(query_indices):
        unvisited = _visit_unseen_nodes(
            visited, query_indices, frontier.reshape(len(query_indices), -1)
        )
        new_entries = _encode_beam_entries(
            inner_products(points, unvisited, queries[query_indices]), unvisited
        )
        beams = np.sort(np.hstack([beams, new_entries]))[:, -width:]

        to_expand = np.sort(
            np.where(beams & _UNEXPANDED_BIT, beams, _EMPTY_BEAM_ENTRY)
        )[:, -nodes_per_step:]
        beams = np.where(beams >= to_expand[:, :1], beams & ~_UNEXPANDED_BIT, beams)
        is_active = to_expand[:, -1] != _EMPTY_BEAM_ENTRY
        result[query_indices[~is_active]] = beams[~is_active]
        query_indices = query_indices[is_active]
        beams = beams[is_active]
        to_expand = to_expand[is_active]
        frontier = graph.take(
            _decode_node_ids(
                np.where(to_expand == _EMPTY_BEAM_ENTRY, to_expand[:, -1:], to_expand)
            ),
            axis=0,
        )
    return _decode_node_ids(result[:, ::-1])


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select diverse edges for nodes on the unit sphere from their distinct candidates, nearest first.

    A candidate is skipped if it is closer to an already selected neighbour than to the node. A second
    pass fills any remaining slots with candidates that are closer by less than a factor of ``relaxation``.
    """
    is_valid = (candidates >= 0) & (candidates != nodes[:, None])
    distances = np.where(
        is_valid, 1 - inner_products(points, candidates, points[nodes]), np.inf
    )
    order = np.argsort(distances, axis=1, kind="stable")[
        :, : max(is_valid.sum(axis=1).max(), 1)
    ]
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    vectors = points.take(candidates, axis=0)
    pairwise_distances = 1 - vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))

    edges = np.tile(nodes[:, None], settings.degree)
    n_edges = np.zeros(len(nodes), int)
    distance_to_selected = np.full(distances.shape, np.inf, np.float32)
    # The distances are squared, so the relaxation factor must be squared too.
    for factor in (1.0, settings.relaxation**2):
        for rank in range(candidates.shape[1]):
            rows = np.flatnonzero(
                (factor * distance_to_selected[:, rank] > distances[:, rank])
                & (n_edges < settings.degree)
            )
            edges[rows, n_edges[rows]] = candidates[rows, rank]
            n_edges[rows] += 1
            distances[rows, rank] = np.inf
            distance_to_selected[rows] = np.minimum(
                distance_to_selected[rows], pairwise_distances[rows, rank]
            )
    return edges


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_nodes: np.ndarray,
    settings: GraphSettings,
) -> None:
    """Add the reverse of each new edge as a candidate for its target, then re-prune the target's edges in place."""
    sources = np.repeat(new_nodes, settings.degree)
    targets = graph[new_nodes].ravel()
    non_loop_indices = np.flatnonzero(sources != targets)
    order = non_loop_indices[np.argsort(targets[non_loop_indices], kind="stable")]
    sources, targets = sources[order], targets[order]
    while len(targets):
        positions = np.arange(len(targets)) - targets.searchsorted(targets)
        in_current_pass = positions < settings.degree
        nodes, rows = np.unique(targets[in_current_pass], return_inverse=True)
        candidates = np.full((len(nodes), settings.degree), -1, np.int32)
        candidates[rows, positions[in_current_pass]] = sources[in_current_pass]
        # A batch's cost is quadratic in its longest candidate list, so group lists of similar length.
        length_order = np.argsort(np.bincount(rows), kind="stable")
        for batch in np.split(length_order, range(BATCH_ROWS, len(nodes), BATCH_ROWS)):
            batch_nodes = nodes[batch]
            graph[batch_nodes] = robust_prune(
                points,
                batch_nodes,
                np.hstack([graph[batch_nodes], candidates[batch]]),
                settings,
            )
        sources = sources[~in_current_pass]
        targets = targets[~in_current_pass]


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build a graph over distinct vectors, which should be sorted by descending norm with ties broken randomly.

    An extra coordinate maps all vectors onto the unit sphere, where a larger inner product with a
    query means a smaller distance. Nodes are inserted in batches of increasing size. A final edge
    from each node to the next guarantees that every node is reachable.
    """
    points = scale_vectors(vectors)
    squared_norms = np.square(points).sum(axis=1)
    points = np.column_stack(
        [points, np.sqrt(squared_norms.max() - squared_norms)]
    ) / np.sqrt(squared_norms.max())
    nodes = np.arange(len(points), dtype=np.int32)
    graph = np.tile(nodes[:, None], settings.degree)
    n_inserted = 1
    while len(
        batch := nodes[
            n_inserted : n_inserted + min(n_inserted // 4 + 1, 2 * BATCH_ROWS)
        ]
    ):
        candidates = beam_search(
            points, graph[:n_inserted], points[batch], settings.build_beam
        )
        graph[batch] = robust_prune(points, batch, candidates, settings)
        _add_reverse_edges(points, graph, batch, settings)
        n_inserted += len(batch)
    next_nodes = np.roll(nodes, -1)
    return np.column_stack(
        [graph, np.where((graph == next_nodes[:, None]).any(axis=1), nodes, next_nodes)]
    )
