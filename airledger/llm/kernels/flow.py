"""Minimum-cost flow for networks small enough to solve in a single process."""

from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from math import inf
from typing import NamedTuple


class Arc(NamedTuple):
    """A directed edge from ``tail`` to ``head`` with a ``capacity`` and a non-negative ``cost`` per unit of flow."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Return the flow on each arc in a minimum-cost maximum flow, using successive shortest paths.

    Distances are computed once for all paths of equal cost. In the residual network, edge ``2i``
    is arc ``i`` and edge ``2i + 1`` is its reverse edge.
    """
    heads = [node for arc in arcs for node in (arc.head, arc.tail)]
    residual = [capacity for arc in arcs for capacity in (arc.capacity, 0)]
    costs = [cost for arc in arcs for cost in (arc.cost, -arc.cost)]
    out_edges = defaultdict(list)
    for edge in range(len(heads)):
        out_edges[heads[edge ^ 1]].append(edge)

    def compute_distances() -> dict:
        dist, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for edge in out_edges[node]:
                if residual[edge] and dist[node] + costs[edge] < dist.get(
                    heads[edge], inf
                ):
                    dist[heads[edge]] = dist[node] + costs[edge]
                    queue.append(heads[edge])
        return dist

    def find_augmenting_path(candidate_edges: dict) -> list[int]:
        path, visited = [], {source}
        while (node := heads[path[-1]] if path else source) != sink:
            if (
                candidate_edges[node]
                and residual[edge := candidate_edges[node][-1]]
                and heads[edge] not in visited
            ):
                path.append(edge)
                visited.add(heads[edge])
            elif candidate_edges[node]:
                candidate_edges[node].pop()
            elif path:
                candidate_edges[heads[path.pop() ^ 1]].pop()
            else:
                break
        return path

    while sink in (distances := compute_distances()):
        admissible_edges = {
            node: [
                edge
                for edge in out_edges[node]
                if distance + costs[edge] == distances.get(heads[edge])
            ]
            for node, distance in distances.items()
        }
        while path := find_augmenting_path(admissible_edges):
            bottleneck = min(residual[edge] for edge in path)
            for edge in path:
                residual[edge] -= bottleneck
                residual[edge ^ 1] += bottleneck
    return residual[1::2]
