"""Min-cost max-flow solver that `matching` runs inside a task for each connected component."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence

Route = tuple[Hashable, Hashable, int]


class Transport:
    """Computes the maximum flow from left to right nodes at minimum total cost.

    `capacities` gives each node's number of units, and a route is a left node, a right node and a
    unit cost. Uses successive shortest paths with node potentials (Edmonds and Karp, 1972). An
    augmenting path may cancel earlier flow, and each potential update serves all shortest paths.
    """

    def __init__(self, capacities: Mapping[Hashable, int], routes: Sequence[Route]):
        self.shipped = [0] * len(routes)
        self._spare = dict(capacities)
        self._steps = defaultdict(list)
        self._lefts = dict.fromkeys(left for left, _, _ in routes)
        for route_id, (left, right, cost) in enumerate(routes):
            self._steps[left].append((right, cost, route_id, 1))
            self._steps[right].append((left, -cost, route_id, -1))
        self._price = dict.fromkeys(capacities, 0)
        while sinks := self._reprice():
            while self._ship(sinks):
                pass

    def _open_steps(self, node: Hashable) -> list[tuple]:
        """Return a node's residual edges: all forward edges, and reverse edges that carry flow."""
        return [
            edge for edge in self._steps[node] if edge[3] > 0 or self.shipped[edge[2]]
        ]

    def _reprice(self) -> set[Hashable]:
        """Update potentials with Dijkstra from unsaturated left nodes; return the nearest sinks."""
        old_potentials, self._price = self._price, {}
        queue = [(0, node) for node in sorted(self._lefts) if self._spare[node]]
        while queue:
            reduced_distance, node = heapq.heappop(queue)
            if node not in self._price:
                self._price[node] = potential = old_potentials[node] + reduced_distance
                for neighbour, cost, _, _ in self._open_steps(node):
                    if neighbour not in self._price:
                        heapq.heappush(
                            queue,
                            (potential + cost - old_potentials[neighbour], neighbour),
                        )
        sinks = [
            node
            for node in self._price
            if self._spare[node] and node not in self._lefts
        ]
        min_cost = min(map(self._price.get, sinks), default=math.inf)
        return {node for node in sinks if self._price[node] == min_cost}

    def _ship(self, sinks: set[Hashable]) -> bool:
        """Augment flow along node-disjoint shortest paths. Return False if there are none."""
        predecessors, augmented = {}, False
        for start in self._lefts:
            if self._spare[start] and start not in predecessors:
                sink = self._search(start, sinks, predecessors)
                if sink is not None:
                    self._follow(start, sink, predecessors)
                    augmented = True
        return augmented

    def _search(
        self, start: Hashable, sinks: set[Hashable], predecessors: dict
    ) -> Hashable | None:
        stack = [(start, None)]
        while stack:
            node, edge = stack.pop()
            if node in predecessors:
                continue
            predecessors[node] = edge
            for neighbour, cost, route_id, direction in self._open_steps(node):
                if self._price[node] + cost == self._price[neighbour]:
                    if (
                        neighbour in sinks
                        and self._spare[neighbour]
                        and neighbour not in predecessors
                    ):
                        predecessors[neighbour] = (node, route_id, direction)
                        return neighbour
                    stack.append((neighbour, (node, route_id, direction)))
        return None

    def _follow(self, start: Hashable, sink: Hashable, predecessors: dict) -> None:
        path, node = [], sink
        while node != start:
            node, route_id, direction = predecessors[node]
            path.append((route_id, direction))
        reverse_capacities = [
            self.shipped[route_id] for route_id, direction in path if direction < 0
        ]
        bottleneck = min(self._spare[start], self._spare[sink], *reverse_capacities)
        self._spare[start] -= bottleneck
        self._spare[sink] -= bottleneck
        for route_id, direction in path:
            self.shipped[route_id] += direction * bottleneck
