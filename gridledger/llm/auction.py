"""Shortest paths through a layered lattice using the auction algorithm (Bertsekas, 1991).

Every node has a price that never exceeds an outgoing arc's cost plus the price at that arc's head. A single path is
extended from the origin along tight arcs, for which the two are equal. If no arc is tight, the last node's price is
raised and the path contracts. Once the path reaches the destination, the prices solve the dual problem: the shortest
paths are exactly those made of tight arcs, so ties between them can be broken without comparing path costs.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import inf
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition across one layer, from state `tail` to state `head`, with a non-negative integer cost."""

    tail: int
    head: int
    cost: int


Layer = Sequence[Arc]
Node = tuple[int, int]
# Maps each node to its outgoing arcs in tie-breaking order, as (index within the layer, cost, head node).
AdjacencyList = dict[Node, list[tuple[int, int, Node]]]


def find_shortest_path(
    layers: Sequence[Layer], origin: int, destination: int
) -> list[int] | None:
    """Return the shortest path as one arc index per layer, or None if there is no path.

    Ties are broken by the lexicographically smallest sequence of indices.
    """
    return dict(_find_paths_to(layers, [origin], destination)).get(origin)


def collapse_layers(layers: Sequence[Layer]) -> list[Arc]:
    """Collapse layers into one equivalent layer, with an arc for the shortest path between each pair of states.

    Arcs are sorted by their underlying paths, so collapsing does not change tie-breaking.
    """
    tails = {arc.tail for arc in layers[0]}
    heads = {arc.head for arc in layers[-1]}
    paths = sorted(
        (path, tail, head)
        for head in heads
        for tail, path in _find_paths_to(layers, tails, head)
    )
    return [
        Arc(tail, head, sum(layer[index].cost for layer, index in zip(layers, path)))
        for path, tail, head in paths
    ]


def _find_paths_to(
    layers: Sequence[Layer], origins: Iterable[int], destination: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield (origin, shortest path) for each origin that can reach `destination`.

    Prices are valid for any origin, so each auction is warm-started from the previous one.
    """
    goal = len(layers), destination
    adjacency = _build_pruned_adjacency(layers, goal)
    prices = dict.fromkeys(adjacency, 0)
    for origin in origins:
        if (start := (0, origin)) in adjacency:
            _raise_prices(adjacency, prices, start, goal)
            yield origin, _find_first_tight_path(adjacency, prices, start, goal)


def _build_pruned_adjacency(layers: Sequence[Layer], goal: Node) -> AdjacencyList:
    """Build the adjacency list, pruning nodes that cannot reach `goal` because their prices would rise without bound."""
    adjacency: AdjacencyList = {goal: []}
    for depth in reversed(range(len(layers))):
        for index, (tail, head, cost) in enumerate(layers[depth]):
            if (depth + 1, head) in adjacency:
                adjacency.setdefault((depth, tail), []).append(
                    (index, cost, (depth + 1, head))
                )
    return adjacency


def _raise_prices(
    adjacency: AdjacencyList, prices: dict[Node, int], start: Node, goal: Node
) -> None:
    """Extend and contract a path from `start` until it reaches `goal`, raising `prices` in place."""
    path = [start]
    while (node := path[-1]) != goal:
        best_price, best_head = inf, goal
        for _, cost, head in adjacency[node]:
            if cost + prices[head] < best_price:
                best_price, best_head = cost + prices[head], head
        if prices[node] == best_price or node == start:
            path.append(best_head)
        else:
            path.pop()
        prices[node] = best_price


def _find_first_tight_path(
    adjacency: AdjacencyList, prices: dict[Node, int], start: Node, goal: Node
) -> list[int]:
    """Return the arc indices of the lexicographically smallest tight path from `start` to `goal`.

    `adjacency` is in reverse layer order, so one pass finds each node's first tight arc that leads to the goal.
    """
    next_hop: dict[Node, tuple[int, Node]] = {}
    for node, arcs in adjacency.items():
        for index, cost, head in arcs:
            if prices[node] == cost + prices[head] and (
                head == goal or head in next_hop
            ):
                next_hop[node] = index, head
                break
    arc_indices, node = [], start
    while node != goal:
        index, node = next_hop[node]
        arc_indices.append(index)
    return arc_indices
