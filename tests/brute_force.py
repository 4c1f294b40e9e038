"""Pure Python reference implementations of algorithms that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Iterable


def bfs_connected_components(edges: Iterable[tuple]) -> list[tuple]:
    """Return sorted ``(node, smallest node in component, component size)`` tuples using breadth-first search."""
    adjacency = defaultdict(set)
    for a, b in edges:
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)
    assignments = {}
    for start in sorted(adjacency):
        component, frontier = set(), {start} - assignments.keys()
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - component
        assignments |= {node: (node, start, len(component)) for node in component}
    return sorted(assignments.values())
