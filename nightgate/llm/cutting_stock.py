"""Cutting-stock solver for a histogram of item sizes, using column generation (Gilmore and Gomory, 1961).

The problem size depends only on the bin capacity, not on the item count, so it is solved in the calling process.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

type Pattern = tuple[int, ...]

_TOLERANCE = 1e-9
_PRICINGS_PER_SIZE = 4


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int, gap: float = 5e-4
) -> Counter[Pattern]:
    """Return the bin count per pattern (a tuple of sizes) that packs exactly `demand[size]` items of each size.

    The LP relaxation is solved to within `gap` of its optimum and rounded down. That leaves at most one bin's
    worth of items per size, which are packed by first-fit decreasing.
    """
    if not demand:
        return Counter()
    sizes = np.array(sorted(demand, reverse=True))
    remaining = np.array([demand[size] for size in sizes.tolist()])
    patterns, bin_counts = solve_lp_relaxation(sizes, remaining, capacity, gap)

    bins: Counter[Pattern] = Counter()

    def fill_bins(pattern: np.ndarray, max_bins: float) -> None:
        in_pattern = pattern > 0
        if num_bins := int(
            min(max_bins, (remaining[in_pattern] // pattern[in_pattern]).min())
        ):
            bins[tuple(np.repeat(sizes, pattern).tolist())] += num_bins
            remaining[:] -= num_bins * pattern

    for pattern, bin_count in zip(patterns, bin_counts):
        fill_bins(pattern, max(bin_count, 0) + 1e-6)
    while remaining.any():
        fill_bins(_build_first_fit_pattern(sizes, remaining, capacity), np.inf)
    return bins


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one row of item counts each) and their fractional bin counts.

    Runs the revised simplex method from a first-fit decreasing basis. A knapsack over the dual prices generates
    entering patterns until the Farley (1990) lower bound shows that the solution is within `gap` of optimal.
    """
    # Perturb the demands so that the simplex doesn't stall on degenerate pivots.
    basis, bin_counts = _build_greedy_basis(
        sizes, demand + np.random.default_rng(0).uniform(0, 1e-5, len(sizes)), capacity
    )
    basis_inverse = np.linalg.inv(basis.T)
    lower_bound = demand @ sizes / capacity
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound, bin_counts.sum() / (candidates @ dual_prices).max()
        )
        if bin_counts.sum() <= lower_bound * (1 + gap):
            break
        while (gains := candidates @ dual_prices - 1).max() > gap / 2:
            entering = candidates[gains.argmax()]
            nonzero_indices = np.flatnonzero(entering)
            direction = basis_inverse[:, nonzero_indices] @ entering[nonzero_indices]
            ratios = np.divide(
                bin_counts,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > _TOLERANCE,
            )
            leaving = ratios.argmin()

            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            bin_counts -= direction * ratios[leaving]
            dual_prices -= gains.max() * pivot_row
            basis[leaving], basis_inverse[leaving], bin_counts[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )
    return basis, bin_counts


def _build_greedy_basis(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial feasible basis. Each pattern is used until a size is exhausted, so the basis is triangular."""
    basis = np.zeros((len(sizes), len(sizes)), int)
    bin_counts = np.zeros(len(sizes))
    has_demand = np.ones(len(sizes), bool)
    for row in range(len(sizes)):
        basis[row] = _build_first_fit_pattern(sizes, has_demand * capacity, capacity)
        ratios = np.divide(
            remaining, basis[row], out=np.full(len(sizes), np.inf), where=basis[row] > 0
        )
        bin_counts[row], has_demand[ratios.argmin()] = ratios.min(), False
        remaining = np.maximum(remaining - bin_counts[row] * basis[row], 0)
    return basis, bin_counts


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    for sub_capacity in range(sizes.min(), capacity + 1):
        candidate_values = np.where(
            sizes <= sub_capacity, values[sub_capacity - sizes] + dual_prices, 0
        )
        best = candidate_values.argmax()
        values[sub_capacity], patterns[sub_capacity] = (
            values[sub_capacity - 1],
            patterns[sub_capacity - 1],
        )
        if candidate_values[best] > values[sub_capacity]:
            values[sub_capacity], patterns[sub_capacity] = (
                candidate_values[best],
                patterns[sub_capacity - sizes[best]],
            )
            patterns[sub_capacity, best] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))


def _build_first_fit_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    for item in np.flatnonzero(remaining):
        pattern[item] = min(remaining[item], capacity // sizes[item])
        capacity -= pattern[item] * sizes[item]
    return pattern
