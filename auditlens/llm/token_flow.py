"""Data mixture planning from aggregate counts: per-source token targets and their allocation to membership patterns."""

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
MembershipPattern = tuple[Source, ...]

_COST_STEPS_PER_EPOCH = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: int,
) -> dict[Source, float]:
    """Split `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_tokens = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining_tokens * positive_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source], remaining_tokens, remaining_weight = (
            float(target),
            remaining_tokens - target,
            remaining_weight - positive_weights[source],
        )
    return targets


def allocate_tokens(
    capacities: Mapping[MembershipPattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
) -> dict[Source, dict[MembershipPattern, int]]:
    """Compute how many tokens each source draws from each membership pattern, using min-cost max-flow.

    Tokens flow from a supply node to the patterns, then to each pattern's sources, then to the sink,
    bounded by the quotas. Parallel edges of increasing cost, each with a capacity of 1/8 epoch, connect
    the supply node to each pattern, which makes the cost of repetition convex. All other edges have zero
    cost, so successive shortest paths reduces to adding the edges in cost order and augmenting along any
    residual path. An augmentation may reassign a source from one pattern to another.
    """
    flow: dict[Source, dict[MembershipPattern, int]] = {
        source: defaultdict(int) for source in quotas
    }
    remaining_quotas, blocked = dict(quotas), set()
    for step in range(max_epochs * _COST_STEPS_PER_EPOCH):
        for pattern, tokens in capacities.items():
            supply = (
                tokens * (step + 1) // _COST_STEPS_PER_EPOCH
                - tokens * step // _COST_STEPS_PER_EPOCH
            )
            while supply and (
                path := _find_augmenting_path(pattern, flow, remaining_quotas, blocked)
            ):
                reverse_edges = [
                    (next_pattern, source)
                    for (_, source), (next_pattern, _) in zip(path, path[1:])
                ]
                bottleneck = min(
                    supply,
                    remaining_quotas[path[-1][1]],
                    *(
                        flow[source][next_pattern]
                        for next_pattern, source in reverse_edges
                    ),
                )
                for edges, delta in ((path, bottleneck), (reverse_edges, -bottleneck)):
                    for edge_pattern, source in edges:
                        flow[source][edge_pattern] += delta
                remaining_quotas[path[-1][1]] -= bottleneck
                supply -= bottleneck
    return {
        source: {pattern: n for pattern, n in inflows.items() if n}
        for source, inflows in flow.items()
    }


def _find_augmenting_path(
    start: MembershipPattern,
    flow: Mapping[Source, Mapping[MembershipPattern, int]],
    remaining_quotas: Mapping[Source, int],
    blocked: set[Source],
) -> list[tuple[MembershipPattern, Source]]:
    """Return the forward edges of a shortest path from `start` to an unfilled quota, or an empty list.

    If there is no path, the visited sources are added to `blocked`; later augmentations cannot create one for them.
    """
    queue, visited = deque([(start, [])]), set()
    while queue:
        pattern, path = queue.popleft()
        for source in pattern:
            if source in blocked or source in visited:
                continue
            visited.add(source)
            extended_path = [*path, (pattern, source)]
            if remaining_quotas[source]:
                return extended_path
            queue.extend(
                (next_pattern, extended_path)
                for next_pattern, tokens in flow[source].items()
                if tokens
            )
    blocked |= visited
    return []
