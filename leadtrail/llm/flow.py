"""Compute per-source token targets for a mixture and allocate them with minimal repetition."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pattern = tuple[Source, ...]

STEPS_PER_EPOCH = 16


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Split ``budget`` by weight, cap each source at ``max_epochs`` and redistribute the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining = Fraction(budget)
    total_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining * active_weights[source] / total_weight,
            Fraction(max_epochs) * sizes[source],
        )
        targets[source] = float(target)
        remaining = remaining - target
        total_weight = total_weight - active_weights[source]
    return targets


def min_cost_flow(
    capacity: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: float
) -> dict[Source, dict[Pattern, int]]:
    """Return the tokens allocated to each source from each pattern (source set) that includes it.

    Each pattern supplies tokens through parallel edges of increasing cost, one per epoch step, so
    the cost of repetition is convex. Quotas are filled as far as capacity allows.

    Uses the successive shortest path algorithm. Only supply edges have a cost, so the shortest
    path starts at the cheapest one that can still reach a source with unmet quota.
    """
    graph = _ResidualGraph(quotas)
    supplied = dict.fromkeys(capacity, 0)
    for step in range(1, math.ceil(max_epochs * STEPS_PER_EPOCH) + 1):
        epochs = min(step / STEPS_PER_EPOCH, max_epochs)
        for pattern, tokens in capacity.items():
            limit = math.floor(tokens * epochs)
            while supplied[pattern] < limit and (path := graph.path_from(pattern)):
                supplied[pattern] += graph.augment(path, limit - supplied[pattern])
    return {source: dict(allocation) for source, allocation in graph.drawn.items()}


class _ResidualGraph:
    """Current flow state. An augmenting path lists its forward edges, from pattern to source."""

    def __init__(self, quotas: Mapping[Source, int]):
        self.quotas, self.unmet = quotas, dict(quotas)
        self.drawn: dict[Source, dict[Pattern, int]] = {
            s: defaultdict(int) for s in quotas
        }
        # A source with no path to an unmet quota never regains one, so later searches skip it.
        self.dead_ends: set[Source] = set()

    def path_from(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path by breadth-first search, or return an empty list.

        A saturated source can accept tokens if another pattern's flow into it is rerouted.
        """
        queue, visited = deque([(start, [])]), set()
        while queue:
            pattern, path = queue.popleft()
            if unsaturated := [source for source in pattern if self.unmet[source]]:
                least_filled = max(
                    unsaturated,
                    key=lambda source: self.unmet[source] / self.quotas[source],
                )
                return [*path, (pattern, least_filled)]
            for source in pattern:
                if source not in visited and source not in self.dead_ends:
                    visited.add(source)
                    next_path = [*path, (pattern, source)]
                    queue.extend(
                        (next_pattern, next_path) for next_pattern in self.drawn[source]
                    )
        self.dead_ends |= visited
        return []

    def augment(self, path: list[tuple[Pattern, Source]], available: int) -> int:
        reverse_edges = [
            (pattern, source) for (_, source), (pattern, _) in zip(path, path[1:])
        ]
        last_source = path[-1][1]
        residual_capacities = (
            self.drawn[source][pattern] for pattern, source in reverse_edges
        )
        bottleneck = min(available, self.unmet[last_source], *residual_capacities)
        self.unmet[last_source] -= bottleneck
        for pattern, source in path:
            self.drawn[source][pattern] += bottleneck
        for pattern, source in reverse_edges:
            self.drawn[source][pattern] -= bottleneck
            if not self.drawn[source][pattern]:
                del self.drawn[source][pattern]
        return bottleneck
