"""Cutting-stock solver that packs a histogram of item lengths into the fewest bins.

Uses column generation (Gilmore and Gomory, 1961). Running time depends on the bin capacity,
not on the number of items.
"""

from __future__ import annotations

import numpy as np

_MAX_PIVOTS_PER_SIZE = 100


def plan_patterns(
    demand: np.ndarray, tolerance: float = 1e-4
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, n_bins)`` pairs that pack exactly ``demand[s]`` items of each size s.

    The bin capacity is the last index of ``demand``, and patterns also index item counts by size.
    The LP relaxation is solved to within a relative ``tolerance`` of its optimum and rounded down.
    The few remaining items are packed greedily, largest first.
    """
    remaining, plan = demand.astype(np.int64), []

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        in_pattern = pattern > 0
        n_bins = int(
            min(max_bins, (remaining[in_pattern] // pattern[in_pattern]).min())
        )
        if n_bins > 0:
            remaining[:] -= n_bins * pattern
            plan.append((pattern, n_bins))

    for pattern, bin_count in zip(*solve_lp_relaxation(demand, tolerance)):
        allocate_bins(pattern, bin_count + 1e-3)
    while remaining.any():
        allocate_bins(_largest_first_pattern(remaining), np.inf)
    return plan


def pattern_waste(pattern: np.ndarray) -> int:
    """Return the unused capacity of a bin packed with this pattern."""
    return len(pattern) - 1 - int(pattern @ np.arange(len(pattern)))


def bins_to_empty(plan: list[tuple[np.ndarray, int]], max_waste: float) -> list[int]:
    """Return how many bins to empty per pattern so their items can be split to fill the other bins.

    The count is 0 unless the waste ratios of both the pattern and the plan exceed ``max_waste``.
    """
    waste_ratios = np.array(
        [pattern_waste(pattern) / (len(pattern) - 1) for pattern, _ in plan]
    )
    n_bins = np.array([n_bins for _, n_bins in plan])
    is_wasteful = (waste_ratios > max_waste) & (
        waste_ratios @ n_bins > max_waste * n_bins.sum()
    )
    # A piece split for a small gap also fits a larger one, so fractional bins carry over to
    # patterns with less waste.
    waste_order = np.argsort(-waste_ratios, kind="stable")
    cumulative_bins = np.cumsum(
        (waste_ratios * n_bins * is_wasteful)[waste_order]
    ).astype(np.int64)
    return np.diff(cumulative_bins, prepend=0)[np.argsort(waste_order)].tolist()


def solve_lp_relaxation(
    demand: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and their fractional bin counts, using the revised simplex method.

    The basis has one pattern per size with nonzero demand. Each iteration prices the sizes by their
    dual values. The highest-value pattern enters the basis as long as its value exceeds the cost
    of one bin.
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    patterns = np.zeros((len(sizes), capacity + 1), np.int64)
    patterns[np.arange(len(sizes)), sizes] = capacity // sizes
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demand to break degenerate ties that could make the simplex method cycle.
    n_bins = basis_inv @ (
        demand[sizes] + np.random.default_rng(0).uniform(0, 1e-6, len(sizes))
    )
    lower_bound = demand[sizes] @ (sizes / capacity)
    prices = np.zeros(capacity + 1)
    # Every basis is feasible, so stopping early may use extra bins but never drops items.
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        prices[sizes] = basis_inv.sum(axis=0)
        entering = solve_knapsack(prices)
        lower_bound = max(lower_bound, n_bins.sum() / (prices @ entering))
        if n_bins.sum() <= lower_bound * (1 + tolerance):
            break
        direction = basis_inv @ entering[sizes]
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(n_bins[candidates] / direction[candidates])]
        row = basis_inv[leaving] / direction[leaving]
        step = n_bins[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, row)
        n_bins = np.maximum(n_bins - step * direction, 0)
        patterns[leaving], basis_inv[leaving], n_bins[leaving] = entering, row, step
    return patterns, n_bins


def solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Return the highest-value pattern by solving an unbounded knapsack problem.

    An item of size s has value ``prices[s]``. Sizes without a positive price represent unused
    capacity.
    """
    item_values = np.maximum(prices, 0)
    best_value = np.zeros(len(prices))
    last_size = [0] * len(prices)
    for capacity in range(1, len(prices)):
        candidates = best_value[:capacity] + item_values[capacity:0:-1]
        remaining = int(candidates.argmax())
        best_value[capacity], last_size[capacity] = (
            candidates[remaining],
            capacity - remaining,
        )
    pattern = np.zeros(len(prices), np.int64)
    capacity = len(prices) - 1
    while capacity:
        pattern[last_size[capacity]] += 1
        capacity -= last_size[capacity]
    return pattern * (item_values > 0)


def _largest_first_pattern(demand: np.ndarray) -> np.ndarray:
    pattern = np.zeros_like(demand)
    remaining_capacity = len(demand) - 1
    for size in np.flatnonzero(demand)[::-1]:
        pattern[size] = min(demand[size], remaining_capacity // size)
        remaining_capacity -= size * pattern[size]
    return pattern
