"""Data mixture planning: compute per-source token quotas and allocate tokens across overlapping sources."""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

type Source = str | None
type Pattern = tuple[Source, ...]

# Number of increments in the marginal token cost per epoch over a pattern's documents.
COST_STEPS = 16


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap until no cap is exceeded."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A source cannot have a negative weight")
    active_weights = {
        source: Fraction(weights[source]) for source in caps if weights.get(source)
    }
    shares = dict.fromkeys(caps, 0.0)
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        share = min(remaining * active_weights[source] / remaining_weight, caps[source])
        shares[source], remaining, remaining_weight = (
            float(share),
            remaining - share,
            remaining_weight - active_weights[source],
        )
    return shares


def route_tokens(
    supplies: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, dict[Pattern, int]]:
    """Compute a min-cost max-flow and return the tokens allocated to each source from each pattern.

    A pattern is a set of sources, and its supply is the token count of the documents in exactly those sources. It can
    provide up to ``max_repeats`` times its supply across them, at an increasing marginal cost. Tokens are therefore
    repeated only when no unused tokens are available, even after reassigning another source's tokens.

    This uses the successive shortest path algorithm. Only the first edge of a path has a cost, so shortest paths
    start at the cheapest step with residual capacity. If the quotas are infeasible, some are left partly unfilled.
    """
    flows: dict[Source, dict[Pattern, int]] = defaultdict(dict)
    deficits = dict(quotas)
    saturated: set[Source] = set()
    for step in range(max_repeats * COST_STEPS):
        for pattern, supply in supplies.items():
            capacity = supply * (step + 1) // COST_STEPS - supply * step // COST_STEPS
            while capacity and (
                path := _augmenting_path(pattern, flows, deficits, saturated)
            ):
                target = path[0][2]
                bottleneck = min(
                    capacity,
                    deficits[target],
                    *(flows[from_source][via] for from_source, via, _ in path[:-1]),
                )
                for _, via, to_source in path:
                    flows[to_source][via] = flows[to_source].get(via, 0) + bottleneck
                for from_source, via, _ in path[:-1]:
                    flows[from_source][via] -= bottleneck
                capacity -= bottleneck
                deficits[target] -= bottleneck
    return flows


def _augmenting_path(
    start: Pattern,
    flows: Mapping[Source, Mapping[Pattern, int]],
    deficits: Mapping[Source, int],
    saturated: set[Source],
) -> list[tuple[Source, Pattern, Source]]:
    """Find a path from ``start`` to an unfilled quota, as (from source, pattern, to source) edges in reverse order.

    Sources that cannot reach an unfilled quota will never reach one later, so they are added to ``saturated``.
    """
    parent_edges = {
        source: (None, start, source) for source in start if source not in saturated
    }
    queue = deque(parent_edges)
    while queue:
        source = queue.popleft()
        if deficits[source]:
            path = [parent_edges[source]]
            while path[-1][2] not in start:
                path.append(parent_edges[path[-1][0]])
            return path
        for pattern, flow in flows[source].items():
            for neighbor in pattern if flow else ():
                if neighbor not in parent_edges and neighbor not in saturated:
                    parent_edges[neighbor] = (source, pattern, neighbor)
                    queue.append(neighbor)
    saturated.update(parent_edges)
    return []
