"""Minimum s-t cut solver that partitions a graph's nodes into two classes using augmenting paths."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    A positive terminal capacity denotes an edge from the source to the node, and a negative one an edge to the sink.
    ``edges`` are undirected (u, v, capacity) tuples. If several minimum cuts exist, the smallest source side is used.
    """
    terminal_residual = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_residual]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    # Nodes that cannot reach the sink now never will, so later searches skip them.
    on_source_side = [False] * len(terminal_residual)
    for start in range(len(terminal_residual)):
        while terminal_residual[start] > 0 and not on_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, terminal_residual, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                terminal_residual[start],
                -terminal_residual[end],
                *(residual[u][v] for u, v in path)
            )
            terminal_residual[start] -= flow
            terminal_residual[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    terminal_residual: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Find the nearest node with residual capacity to the sink by BFS. Return (predecessors, that node or None)."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity > 0
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if terminal_residual[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
