"""Shard transfer planning, solved as a minimum-cost flow on a graph with a few edges per shard."""

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Sequence
from typing import NamedTuple

from wardhouse.errors import ConfigurationError

SOURCE = "source"
SINK = "sink"
BACKBONE = "backbone"

# Per-byte cost of moving between shards, and the extra cost of crossing zones. Two moves cost more
# than one cross-zone move, so minimizing the total bytes moved takes priority.
MOVE_COST = 2
CROSS_ZONE_COST = 1


class Transfer(NamedTuple):
    """A block of bytes assigned from an old shard to a new one. It stays in place if ``source == target``."""

    source: int
    target: int
    n_bytes: int


def plan_transfers(
    sizes: Sequence[int],
    capacities: Sequence[int],
    zone_of: Callable[[int], Hashable] | None = None,
) -> list[Transfer]:
    """Plan transfers that fit old shards into new capacities, minimizing bytes moved, then cross-zone bytes.

    Flow is routed through one hub per zone to avoid an edge for each pair of shards. Transfers
    are sorted by source shard, with the in-place block first.
    """
    if min(capacities, default=-1) < 0 or sum(sizes) > sum(capacities):
        raise ConfigurationError(
            f"{sum(sizes)} bytes do not fit capacities that add up to {sum(capacities)}"
        )
    zones = [
        ("zone", zone_of and zone_of(shard))
        for shard in range(max(len(sizes), len(capacities)))
    ]
    network = _MinCostFlowNetwork()
    for shard, size in enumerate(sizes):
        network.add(SOURCE, ("old", shard), size)
        network.add(("old", shard), ("new", shard), size)
        network.add(("old", shard), zones[shard], size, MOVE_COST)
    for zone in dict.fromkeys(zones):
        network.add(zone, BACKBONE, sum(sizes), CROSS_ZONE_COST)
    for shard, capacity in enumerate(capacities):
        network.add(zones[shard], ("new", shard), capacity)
        network.add(BACKBONE, ("new", shard), capacity)
        network.add(("new", shard), SINK, capacity)
    network.fill()
    bytes_by_shard_pair = Counter()
    for path, n_bytes in network.paths():
        bytes_by_shard_pair[path[1][1], path[-2][1]] += n_bytes
    transfers = [
        Transfer(*shard_pair, n_bytes)
        for shard_pair, n_bytes in bytes_by_shard_pair.items()
    ]
    return sorted(
        transfers,
        key=lambda transfer: (
            transfer.source,
            transfer.target != transfer.source,
            transfer.target,
        ),
    )


class _MinCostFlowNetwork:
    """Successive shortest path solver that saturates all paths of equal cost and length in each phase."""

    def __init__(self):
        self._room: dict[Hashable, dict[Hashable, int]] = defaultdict(dict)
        self._cost: dict[tuple, int] = {}
        self._heads: dict[Hashable, deque] = defaultdict(deque)

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> None:
        self._room[tail][head], self._room[head][tail] = capacity, 0
        self._cost[tail, head], self._cost[head, tail] = cost, -cost
        self._heads[tail].append(head)

    def fill(self) -> None:
        """Compute the minimum-cost maximum flow from the source to the sink."""
        while SINK in (distances := self._distances()):
            level_graph = {
                tail: deque(
                    head
                    for head in self._room[tail]
                    if distances.get(head) == self._via(tail_distance, tail, head)
                )
                for tail, tail_distance in distances.items()
            }
            for path in _find_augmenting_paths(
                level_graph, lambda tail, head: self._room[tail][head]
            ):
                self._send(path)

    def paths(self) -> Iterator[tuple[list, int]]:
        """Decompose the flow into paths, yielding each path with its flow value."""
        for path in _find_augmenting_paths(
            self._heads, lambda tail, head: self._room[head][tail]
        ):
            yield path, self._send(path[::-1])

    def _send(self, path: list) -> int:
        bottleneck = min(self._room[tail][head] for tail, head in zip(path, path[1:]))
        for tail, head in zip(path, path[1:]):
            self._room[tail][head] -= bottleneck
            self._room[head][tail] += bottleneck
        return bottleneck

    def _via(
        self, tail_distance: tuple[int, int], tail: Hashable, head: Hashable
    ) -> tuple[int, int]:
        return tail_distance[0] + self._cost[tail, head], tail_distance[1] + 1

    def _distances(self) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum (cost, edge count) from the source to each reachable node in the residual graph."""
        distances = {SOURCE: (0, 0)}
        updated_nodes = [SOURCE]
        while updated_nodes:
            frontier = dict.fromkeys(updated_nodes)
            updated_nodes = []
            for tail in frontier:
                for head, residual_capacity in self._room[tail].items():
                    new_distance = self._via(distances[tail], tail, head)
                    if residual_capacity and (
                        head not in distances or new_distance < distances[head]
                    ):
                        distances[head] = new_distance
                        updated_nodes.append(head)
        return distances


def _find_augmenting_paths(
    adjacency: dict[Hashable, deque], has_capacity: Callable[[Hashable, Hashable], int]
) -> Iterator[list]:
    """Yield source-to-sink paths with residual capacity in a DAG. The caller must saturate an edge of each path."""
    path = [SOURCE]
    while path:
        successors = adjacency[path[-1]]
        if path[-1] == SINK:
            yield path
            path = [SOURCE]
        elif not successors:
            path.pop()
            if path:
                adjacency[path[-1]].popleft()
        elif has_capacity(path[-1], successors[0]):
            path.append(successors[0])
        else:
            successors.popleft()
