"""Plan shard rebalancing as a minimum-cost flow problem, moving the fewest bytes needed to reach the target sizes."""

from collections import deque
from collections.abc import Sequence
from typing import NamedTuple


class Transfer(NamedTuple):
    source: int
    target: int
    size: int


def plan_transfers(
    sizes: Sequence[int], capacities: Sequence[int], tolerances: Sequence[int] = ()
) -> list[Transfer]:
    """Return the transfers that bring each new shard to its capacity, within the given `tolerances`.

    Old shard i becomes new shard i, so bytes left in place cost 0, and old shards with no new
    counterpart are drained. Moving a byte costs 1. All transfers are routed through one hub node, which
    keeps the network size linear in the number of shards. Filling a shard above its minimum size costs
    more than a move, so no shard is left underfilled to avoid a transfer.
    """
    total_bytes = sum(sizes)
    tolerances = tolerances or [0] * len(capacities)
    source = 0
    sink = 1
    hub = 2
    old_offset = 3
    new_offset = 3 + len(sizes)
    network = FlowNetwork(new_offset + len(capacities))
    outbound_arcs, inbound_arcs = [], []
    for shard, size in enumerate(sizes):
        network.add_arc(source, old_offset + shard, size, cost=0)
        outbound_arcs.append(network.add_arc(old_offset + shard, hub, size, cost=1))
        if shard < len(capacities):
            network.add_arc(old_offset + shard, new_offset + shard, size, cost=0)
    for shard, (capacity, tolerance) in enumerate(zip(capacities, tolerances)):
        min_size = max(capacity - tolerance, 0)
        inbound_arcs.append(
            network.add_arc(hub, new_offset + shard, total_bytes, cost=0)
        )
        network.add_arc(new_offset + shard, sink, min_size, cost=0)
        network.add_arc(
            new_offset + shard, sink, capacity + tolerance - min_size, cost=2
        )
    if network.send(source, sink) < total_bytes:
        raise ValueError("The new shards cannot hold all bytes")

    transfers = []
    deficits = deque(
        [shard, network.flow(arc)]
        for shard, arc in enumerate(inbound_arcs)
        if network.flow(arc)
    )
    for shard, arc in enumerate(outbound_arcs):
        surplus = network.flow(arc)
        while surplus:
            size = min(surplus, deficits[0][1])
            transfers.append(Transfer(shard, deficits[0][0], size))
            surplus, deficits[0][1] = surplus - size, deficits[0][1] - size
            if not deficits[0][1]:
                deficits.popleft()
    return transfers


class FlowNetwork:
    """Minimum-cost maximum flow by successive shortest paths. Arc `a ^ 1` is the residual reverse of arc `a`."""

    def __init__(self, num_nodes: int):
        self._arcs_from: list[list[int]] = [[] for _ in range(num_nodes)]
        self._head: list[int] = []
        self._room: list[int] = []
        self._cost: list[int] = []

    def add_arc(self, tail: int, head: int, capacity: int, cost: int) -> int:
        """Add an arc and return its index."""
        arc = len(self._head)
        self._arcs_from[tail].append(arc)
        self._arcs_from[head].append(arc ^ 1)
        self._head += [head, tail]
        self._room += [capacity, 0]
        self._cost += [cost, -cost]
        return arc

    def flow(self, arc: int) -> int:
        """Return the current flow on the arc."""
        return self._room[arc ^ 1]

    def send(self, source: int, sink: int) -> int:
        """Push the maximum flow from `source` to `sink` at minimum cost and return its value."""
        total_flow = 0
        while sink in (distances := self._distances(source)):
            total_flow += self._saturate(source, sink, distances)
        return total_flow

    def _distances(self, source: int) -> dict[int, tuple[int, int]]:
        """Return the minimum cost to each reachable node and the fewest hops at that cost, using Bellman-Ford."""
        distances = {source: (0, 0)}
        updated_nodes = {source}
        while updated_nodes:
            frontier, updated_nodes = updated_nodes, set()
            for node in frontier:
                for arc in self._arcs_from[node]:
                    head = self._head[arc]
                    new_distance = self._beyond(distances[node], arc)
                    if self._room[arc] and (
                        head not in distances or new_distance < distances[head]
                    ):
                        distances[head] = new_distance
                        updated_nodes.add(head)
        return distances

    def _saturate(
        self, source: int, sink: int, distances: dict[int, tuple[int, int]]
    ) -> int:
        """Push a blocking flow along the shortest paths, without revisiting saturated or dead-end arcs."""
        remaining_arcs = [arcs[::-1] for arcs in self._arcs_from]
        total_flow, path = 0, []
        while remaining_arcs[source]:
            node = self._head[path[-1]] if path else source
            if node == sink:
                bottleneck = min(self._room[arc] for arc in path)
                for arc in path:
                    self._room[arc] -= bottleneck
                    self._room[arc ^ 1] += bottleneck
                total_flow, path = total_flow + bottleneck, []
            elif not remaining_arcs[node]:
                remaining_arcs[self._head[path.pop() ^ 1]].pop()
            elif self._room[arc := remaining_arcs[node][-1]] and (
                distances.get(self._head[arc]) == self._beyond(distances[node], arc)
            ):
                path.append(arc)
            else:
                remaining_arcs[node].pop()
        return total_flow

    def _beyond(self, distance: tuple[int, int], arc: int) -> tuple[int, int]:
        return distance[0] + self._cost[arc], distance[1] + 1
