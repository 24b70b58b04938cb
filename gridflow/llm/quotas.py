"""Data mix planning: allocate a quota to each source and fill it with minimal repetition.

Operates on aggregate sizes per source membership pattern, never on individual documents.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise

Source = str | None
Pattern = tuple[Source, ...]
Flow = dict[Source, dict[Pattern, int]]

# Number of times the marginal cost of a token increases during each pass over a pattern.
COST_STEPS_PER_PASS = 8


def allocate_capped_shares(
    total: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, Fraction]
) -> dict[Source, Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over a cap."""
    active_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    shares = dict.fromkeys(caps, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        shares[source] = min(
            caps[source], total * active_weights[source] / remaining_weight
        )
        total -= shares[source]
        remaining_weight -= active_weights[source]
    return shares


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> Flow:
    """Compute a min-cost max-flow from the patterns to the quotas of their sources.

    A pattern supplies up to ``max_passes`` times its size at a convex cost: the marginal cost of a
    token grows with usage. All other edges have zero cost, so any augmenting path from a pattern
    with supply left at the lowest cost is a shortest path. Releasing supply one cost step at a time
    is therefore equivalent to the successive shortest paths algorithm.
    """
    flow: Flow = defaultdict(dict)
    demand = dict(quotas)
    active_patterns = list(sizes)
    for step in range(max_passes * COST_STEPS_PER_PASS):
        # A pattern with no augmenting path cannot gain one later, so it is safe to drop.
        active_patterns = [
            pattern
            for pattern in active_patterns
            if _route_supply(
                pattern, _supply_at_step(sizes[pattern], step), flow, demand
            )
        ]
    return dict(flow)


def _supply_at_step(size: int, step: int) -> int:
    return size * (step + 1) // COST_STEPS_PER_PASS - size * step // COST_STEPS_PER_PASS


def _route_supply(
    pattern: Pattern, supply: int, flow: Flow, demand: dict[Source, int]
) -> bool:
    """Route ``supply`` to sources with unmet demand and return whether all of it was routed."""
    while supply and (path := _find_augmenting_path(pattern, flow, demand)):
        reverse_edges = [
            (next_pattern, source) for (_, source), (next_pattern, _) in pairwise(path)
        ]
        target = path[-1][1]
        amount = min(
            supply,
            demand[target],
            *(flow[source][supplier] for supplier, source in reverse_edges),
        )
        for supplier, source in path:
            flow[source][supplier] = flow[source].get(supplier, 0) + amount
        for supplier, source in reverse_edges:
            flow[source][supplier] -= amount
        demand[target] -= amount
        supply -= amount
    return not supply


def _find_augmenting_path(
    start: Pattern, flow: Flow, demand: Mapping[Source, int]
) -> list[tuple[Pattern, Source]]:
    """Find a path to a source with unmet demand by breadth-first search.

    Returns the forward edges, or an empty list if there is no path. Each edge after the first
    reroutes its pattern's flow away from the previous edge's source.
    """
    queue = deque([(start, source)] for source in start)
    visited = set(start)
    while queue:
        path = queue.popleft()
        last_source = path[-1][1]
        if demand[last_source]:
            return path
        for pattern, amount in flow[last_source].items():
            if amount:
                queue.extend(
                    [*path, (pattern, other)]
                    for other in pattern
                    if other not in visited
                )
                visited.update(pattern)
    return []
