"""Quota allocation for data mixing: capped per-source targets and a min-cost flow of words to meet them."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]

STEPS_PER_REPEAT = 8


def compute_capped_targets(
    budget: float, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, float]:
    """Split ``budget`` by weight, redistributing any excess over a source's limit to the other sources."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    shares = {
        source: Fraction(weights[source]) for source in limits if weights.get(source)
    }
    budget_left = Fraction(budget)
    weight_left = sum(shares.values())
    targets = dict.fromkeys(limits, 0.0)
    for source in sorted(shares, key=lambda source: limits[source] / shares[source]):
        target = min(budget_left * shares[source] / weight_left, limits[source])
        targets[source], budget_left, weight_left = (
            float(target),
            budget_left - target,
            weight_left - shares[source],
        )
    return targets


def allocate_words(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[SourcePattern, dict]:
    """Allocate each pattern's words to its sources using min-cost max-flow.

    A pattern's supply is split into ``STEPS_PER_REPEAT`` steps per repeat, and a word in step n costs n.
    This convex cost prefers unused text over repeated text and spreads usage evenly across patterns. Only the
    supply edges have costs, so successive shortest paths exhaust each step before moving to the next.
    """
    network = _FlowNetwork(sizes, quotas)
    for step in range(max_repeats * STEPS_PER_REPEAT):
        for pattern, size in sizes.items():
            supply = (
                size * (step + 1) // STEPS_PER_REPEAT - size * step // STEPS_PER_REPEAT
            )
            while supply and (sent := network.augment(pattern, supply)):
                supply -= sent
    return network.flows


class _FlowNetwork:
    def __init__(
        self, patterns: Mapping[SourcePattern, int], quotas: Mapping[Source, int]
    ):
        self.flows = {pattern: dict.fromkeys(pattern, 0) for pattern in patterns}
        self._wanted = dict(quotas)
        self._dead_ends: set[Source] = set()
        self._patterns_of = defaultdict(list)
        for pattern in patterns:
            for source in pattern:
                self._patterns_of[source].append(pattern)

    def augment(self, start: SourcePattern, supply: int) -> int:
        """Push up to ``supply`` words along one augmenting path, rerouting flow from saturated sources if needed."""
        paths = {
            source: [(start, source, 1)]
            for source in start
            if source not in self._dead_ends
        }
        queue = deque(sorted(paths, key=self._wanted.get, reverse=True))
        while queue:
            source = queue.popleft()
            if self._wanted[source]:
                return self._send(paths[source], supply)
            for pattern in self._patterns_of[source]:
                for next_source in pattern if self.flows[pattern][source] else ():
                    if next_source not in paths and next_source not in self._dead_ends:
                        paths[next_source] = [
                            *paths[source],
                            (pattern, source, -1),
                            (pattern, next_source, 1),
                        ]
                        queue.append(next_source)
        self._dead_ends.update(paths)
        return 0

    def _send(self, path: list[tuple[SourcePattern, Source, int]], supply: int) -> int:
        receiver = path[-1][1]
        reverse_capacities = (
            self.flows[pattern][source] for pattern, source, sign in path if sign < 0
        )
        amount = min(supply, self._wanted[receiver], *reverse_capacities)
        for pattern, source, sign in path:
            self.flows[pattern][source] += sign * amount
        self._wanted[receiver] -= amount
        return amount
