"""Find the minimum-cost binary labelling of a small graph's nodes using a minimum cut.

See Greig, Porteous and Seheult, "Exact Maximum A Posteriori Estimation for Binary Images" (1989).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def minimum_cut(
    preferences: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut, choosing the smallest source side on ties.

    A positive preference is the capacity from the source to that node and a negative one its capacity
    to the sink. An edge ``(u, v, weight)`` costs its weight if the cut separates its endpoints.
    """
    terminal_caps = list(preferences)
    residual: list[dict[int, int]] = [{} for _ in terminal_caps]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    source_side = [False] * len(terminal_caps)
    for start in range(len(terminal_caps)):
        while terminal_caps[start] > 0 and not source_side[start]:
            _augment(start, terminal_caps, residual, source_side)
    return source_side


def _augment(
    start: int,
    terminal_caps: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> None:
    """Push flow from ``start`` to the sink along a shortest augmenting path.

    If there is none, all nodes reachable from ``start`` are permanently on the source side. Later
    searches skip those nodes, which keeps the running time linear on a long chain of blocks.
    """
    parent, queue = {start: start}, [start]
    for node in queue:
        if terminal_caps[node] < 0:
            path, current = [], node
            while current != start:
                path.append((parent[current], current))
                current = parent[current]
            flow = min(
                terminal_caps[start],
                -terminal_caps[node],
                *(residual[u][v] for u, v in path),
            )
            terminal_caps[start], terminal_caps[node] = (
                terminal_caps[start] - flow,
                terminal_caps[node] + flow,
            )
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
            return
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parent and not source_side[neighbour]:
                parent[neighbour] = node
                queue.append(neighbour)
    for node in queue:
        source_side[node] = True
