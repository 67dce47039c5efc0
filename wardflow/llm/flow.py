"""Budget allocation across sources, and min-cost flow assignment of their shared documents.

Both operate on totals per source and per membership pattern, never on individual documents.
"""

from collections import defaultdict, deque
from collections.abc import Mapping
from itertools import pairwise

Source = str | None
Pattern = tuple[Source, ...]

# The cost per word increases with each quarter epoch.
STEPS_PER_EPOCH = 4


def allocate_capped_shares(
    budget: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``budget`` by weight to the sources in ``caps``, redistributing any excess."""
    shares = dict.fromkeys(caps, 0.0)
    active_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        fair_share = budget * weights[source] / max(remaining_weight, weights[source])
        shares[source] = float(min(caps[source], fair_share))
        budget -= shares[source]
        remaining_weight -= weights[source]
    return shares


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the words each pattern supplies to each source, as a min-cost maximum flow.

    Words flow from a supply node through the patterns to the quotas. Each pattern is fed by
    parallel arcs whose cost rises with repetition; all other arcs have zero cost. The shortest
    augmenting path therefore starts with the cheapest supply arc that can reach an unfilled quota.
    """
    network = _FlowNetwork(quotas)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        for pattern, size in sizes.items():
            low, high = (size * bound // STEPS_PER_EPOCH for bound in (step, step + 1))
            network.push(pattern, high - low)
    return {
        pattern: {
            source: network.received[source].get(pattern, 0) for source in pattern
        }
        for pattern in sizes
    }


class _FlowNetwork:
    def __init__(self, quotas: Mapping[Source, int]):
        self.received: dict[Source, dict[Pattern, int]] = defaultdict(dict)
        self._open = defaultdict(int, quotas)
        self._dead_ends: set[Source] = set()

    def push(self, pattern: Pattern, supply: int) -> None:
        """Push as much of ``supply`` as possible, rerouting other patterns' flow where needed."""
        while supply and (path := self._path_from(pattern)):
            target = path[-1][1]
            reverse_arcs = [
                (supplier, source) for (_, source), (supplier, _) in pairwise(path)
            ]
            bottleneck = min(
                supply,
                self._open[target],
                *(self.received[s][p] for p, s in reverse_arcs),
            )
            for arcs, delta in ((path, bottleneck), (reverse_arcs, -bottleneck)):
                for supplier, source in arcs:
                    self.received[source][supplier] = (
                        self.received[source].get(supplier, 0) + delta
                    )
            self._open[target] -= bottleneck
            supply -= bottleneck

    def _path_from(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Return the forward arcs of a shortest residual path to an unfilled quota, or ``[]``."""
        queue = deque([(start, [])])
        seen_patterns, seen_sources = {start}, set()
        while queue:
            pattern, path = queue.popleft()
            max_deficit_source = max(pattern, key=self._open.__getitem__, default=None)
            if pattern and self._open[max_deficit_source]:
                return [*path, (pattern, max_deficit_source)]
            for source in pattern:
                if source in seen_sources or source in self._dead_ends:
                    continue
                seen_sources.add(source)
                for supplier, flow in self.received[source].items():
                    if flow and supplier not in seen_patterns:
                        seen_patterns.add(supplier)
                        queue.append((supplier, [*path, (pattern, source)]))
        self._dead_ends |= seen_sources
        return []
