"""Bin packing of a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP assigns each a fractional
count so that all pieces are covered by the fewest sequences (Gilmore and Gomory, 1961). The problem
size depends only on the sequence capacity, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# Piece lengths in descending order.
Configuration = tuple[int, ...]

_PRICING_ROUNDS = 30
_UPDATES_PER_PRICING = 60
_ROUNDING_PASSES = 3

# Exponent for weight updates; price updates use its reciprocal. Much larger values oscillate.
_WEIGHT_STEP = 3

# Maximum initial weight of a new configuration, as a fraction of the demand for its rarest length.
_TRIAL_SHARE = 0.1


@dataclass(frozen=True)
class Relaxation:
    """Fractional configuration counts and a proven lower bound on any packing's sequence count."""

    uses: dict[Configuration, float]
    lower_bound: float


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, giving every piece exactly one slot.

    ``histogram[n]`` counts the pieces of length n, from 0 to the capacity; zero-length pieces are
    not allowed. Each pass rounds the LP relaxation down and re-solves it for the residual demand.
    The last few pieces, which need less than a full copy of any configuration, are packed with
    best-fit decreasing.
    """
    remaining = histogram.astype(np.int64)
    plan = Counter()
    for _ in range(_ROUNDING_PASSES):
        if not remaining.any():
            break
        solution = solve_relaxation(remaining).uses
        for config in sorted(solution, key=solution.get, reverse=True):
            lengths, counts = np.unique(config, return_counts=True)
            copies = min(
                int(solution[config] + 0.25), int((remaining[lengths] // counts).min())
            )
            if copies:
                remaining[lengths] -= copies * counts
                plan[config] += copies
    return best_fit_decreasing(remaining, plan)


def solve_relaxation(histogram: np.ndarray) -> Relaxation:
    """Solve the LP relaxation using multiplicative weights and knapsack-based column generation.

    Each length has a dual price and each configuration has a weight. A weight increases while the
    prices of the configuration's pieces sum to more than 1, and decreases otherwise. A price rises
    while the weights do not cover the demand for that length. Each pricing round solves a knapsack
    problem to add the most valuable configurations at the current prices.
    """
    capacity = len(histogram) - 1
    has_demand = histogram > 0
    prices = np.arange(capacity + 1) / capacity * has_demand
    solution = {
        config: float(n) for config, n in best_fit_decreasing(histogram).items()
    }
    lower_bound = 0.0
    for pricing_round in range(_PRICING_ROUNDS):
        best_value, candidates = best_configurations(prices, np.flatnonzero(has_demand))
        lower_bound = max(lower_bound, float(histogram @ prices) / best_value)
        for config in candidates:
            min_demand = histogram[list(config)].min()
            solution.setdefault(config, min_demand * _TRIAL_SHARE / (pricing_round + 1))
        solution, prices = _update_weights(solution, prices, histogram)
    return Relaxation(solution, lower_bound)


def best_configurations(
    prices: np.ndarray, lengths: Sequence[int]
) -> tuple[float, list[Configuration]]:
    """Solve the unbounded knapsack for the maximum value and each length's best configuration."""
    capacity = len(prices) - 1
    item_values = np.full(capacity + 1, -np.inf)
    item_values[lengths] = prices[lengths]
    values = np.zeros(capacity + 1)
    configs = [()] * (capacity + 1)
    for space in range(min(lengths), capacity + 1):
        totals = item_values[space:0:-1] + values[:space]
        residual = int(totals.argmax())
        values[space], configs[space] = totals[residual], (
            space - residual,
            *configs[residual],
        )
    return values[-1], [
        _to_configuration([n, *configs[capacity - n]]) for n in map(int, lengths)
    ]


def best_fit_decreasing(
    histogram: np.ndarray, initial_plan: Counter[Configuration] | None = None
) -> Counter[Configuration]:
    """Pack pieces, longest first, into the fullest sequence they fit, or else into a new one."""
    capacity = len(histogram) - 1
    bins_by_space: list[Counter[Configuration]] = [
        Counter() for _ in range(capacity + 1)
    ]
    for config, copies in (initial_plan or {}).items():
        bins_by_space[capacity - sum(config)][config] += copies
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining, space = int(histogram[length]), length
        bins_by_space[capacity] = Counter({(): remaining})
        while remaining:
            while not bins_by_space[space]:
                space += 1
            config, available = bins_by_space[space].popitem()
            per_bin = min(space // length, remaining)
            copies = min(available, remaining // per_bin)
            bins_by_space[space - per_bin * length][
                _to_configuration([*config, *[length] * per_bin])
            ] += copies
            if copies < available:
                bins_by_space[space][config] = available - copies
            remaining -= copies * per_bin
    return Counter({c: n for bins in bins_by_space[:capacity] for c, n in bins.items()})


def _update_weights(
    solution: dict[Configuration, float], prices: np.ndarray, histogram: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    sizes = np.array([len(config) for config in solution])
    lengths = np.concatenate(list(solution))
    config_idx = np.repeat(np.arange(len(solution)), sizes)
    weights = np.array(list(solution.values()))
    demand = np.maximum(histogram, 1e-9)
    for _ in range(_UPDATES_PER_PRICING):
        coverage = np.bincount(lengths, weights[config_idx], len(histogram)) + 1e-9
        multiplier = (demand / coverage) ** (1 / _WEIGHT_STEP)
        prices = prices * multiplier
        # Update weights from prices extrapolated one step ahead to damp oscillation.
        weights *= (
            np.bincount(config_idx, (prices * multiplier)[lengths]) ** _WEIGHT_STEP
        )
    min_demand = np.minimum.reduceat(demand[lengths], np.cumsum(sizes) - sizes)
    active = weights > 1e-4 * min_demand / sizes
    return {
        c: w
        for c, w, keep in zip(solution, weights.tolist(), active, strict=True)
        if keep
    }, prices


def _to_configuration(lengths: Iterable[int]) -> Configuration:
    return tuple(sorted(lengths, reverse=True))
