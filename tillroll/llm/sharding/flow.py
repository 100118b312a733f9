"""Plan data transfers between shards as a minimum-cost flow problem.

The network has a few edges per shard and does not model rows, so it stays small regardless of data volume.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

# Cost per byte. Two moves cost more than any single move, so no extra data moves just to avoid a cross-zone transfer.
STAY, WITHIN_ZONE, ACROSS_ZONES = 0, 2, 3

Edge = tuple[Hashable, Hashable]
_SOURCE = "source"
_BACKBONE = "backbone"
_SINK = "sink"


class Transfer(NamedTuple):
    """An assignment of ``size`` bytes from old shard ``source`` to new shard ``target``, which may be the same shard."""

    source: int
    target: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Assign all bytes to shards without exceeding ``capacities``, minimizing the bytes moved between shards.

    Ties are broken by minimizing traffic between ``zones``, such as racks or regions.
    Shards missing from ``capacities`` are drained.
    """
    total, zones = sum(sizes.values()), zones or {}
    if total > sum(capacities.values()):
        raise ValueError(
            f"{total} bytes do not fit into capacities of {sum(capacities.values())}"
        )

    edges: dict[Edge, tuple[int, int]] = {}
    for shard, size in sorted(sizes.items()):
        old_node = ("old", shard)
        egress = ("leaving", zones.get(shard))
        edges[_SOURCE, old_node] = size, 0
        edges[old_node, ("new", shard)] = size, STAY
        edges[old_node, egress] = size, 0
        edges[egress, ("arriving", zones.get(shard))] = total, WITHIN_ZONE
        edges[egress, _BACKBONE] = total, ACROSS_ZONES
    for shard, capacity in sorted(capacities.items()):
        new_node = ("new", shard)
        ingress = ("arriving", zones.get(shard))
        edges[_BACKBONE, ingress] = total, 0
        edges[ingress, new_node] = capacity, 0
        edges[new_node, _SINK] = capacity, 0

    transfer_sizes = Counter()
    for (_, (_, source), *_, (_, target), _), size in _saturate_paths(
        min_cost_flow(edges)
    ):
        transfer_sizes[source, target] += size
    return [
        Transfer(source, target, size)
        for (source, target), size in sorted(transfer_sizes.items())
    ]


def min_cost_flow(edges: Mapping[Edge, tuple[int, int]]) -> dict[Edge, int]:
    """Compute the min-cost max-flow over directed ``edges`` of (capacity, cost) using successive shortest paths.

    Each pass saturates all shortest paths of equal cost and hop count, so only a few passes are needed.
    """
    residual, costs = Counter(), defaultdict(dict)
    for (tail, head), (capacity, cost) in edges.items():
        residual[tail, head], costs[tail][head], costs[head][tail] = (
            capacity,
            cost,
            -cost,
        )

    def distance_via(tail: Hashable, head: Hashable) -> tuple[int, int]:
        cost, hops = distances[tail]
        return cost + costs[tail][head], hops + 1

    while True:
        distances, queue = {_SOURCE: (0, 0)}, deque([_SOURCE])
        while queue:
            tail = queue.popleft()
            for head in costs[tail]:
                if residual[tail, head] and (
                    head not in distances or distance_via(tail, head) < distances[head]
                ):
                    distances[head] = distance_via(tail, head)
                    queue.append(head)
        if _SINK not in distances:
            return {(tail, head): residual[head, tail] for tail, head in edges}
        reachable_edges = (
            (tail, head)
            for tail in distances
            for head in costs[tail]
            if residual[tail, head]
        )
        admissible_edges = {
            edge: residual[edge]
            for edge in reachable_edges
            if distance_via(*edge) == distances[edge[1]]
        }
        for path, flow in _saturate_paths(admissible_edges):
            for tail, head in pairwise(path):
                residual[tail, head] -= flow
                residual[head, tail] += flow


def _saturate_paths(capacities: dict[Edge, int]) -> Iterator[tuple[list, int]]:
    """Yield source-to-sink paths of a DAG with their bottleneck flow, subtracting it from ``capacities`` in place."""
    adjacency = defaultdict(deque)
    for tail, head in capacities:
        adjacency[tail].append(head)
    path = [_SOURCE]
    while path:
        successors = adjacency[path[-1]]
        if path[-1] == _SINK:
            bottleneck = min(capacities[edge] for edge in pairwise(path))
            for edge in pairwise(path):
                capacities[edge] -= bottleneck
            yield path, bottleneck
            path = [_SOURCE]
        elif not successors:
            path.pop()
        elif capacities[path[-1], successors[0]] and (
            successors[0] == _SINK or adjacency[successors[0]]
        ):
            path.append(successors[0])
        else:
            successors.popleft()
