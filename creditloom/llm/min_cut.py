"""Optimal binary labelling of a small graph via minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut, choosing the smallest such side on ties.

    A positive terminal capacity connects the source to a node; a negative one connects the node to the sink.
    An edge costs its capacity if it crosses the cut. Flow is pushed along shortest augmenting paths from
    each node with excess. Once a node has no path to the sink, all nodes reachable from it are fixed on
    the source side.
    """
    excess = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual = [Counter() for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        predecessors, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                return node, predecessors
            for neighbour, capacity in residual[node].items():
                if (
                    capacity > 0
                    and neighbour not in predecessors
                    and not on_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        return None, predecessors

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            end, predecessors = find_augmenting_path(start)
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path),
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side
