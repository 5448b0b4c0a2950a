"""Bin packing of a single shard using linear grouping (Fernandez de la Vega and Lueker, 1981).

Large items are sorted by length, split into groups of equal cardinality and rounded up to their group's maximum. With
so few distinct sizes, the optimal mix of bin configurations can be found by a small linear program (LP). The resulting
bins are filled with the actual items, and the remaining items are placed by best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np

_TOLERANCE = 1e-9
# Relative optimality gap for the LP, far smaller than the loss from rounding up the lengths.
_OPTIMALITY_GAP = 1e-3
_PIVOTS_PER_SIZE = 20


def round_up_lengths(
    lengths: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round each length up to its group's maximum and return the distinct sizes, ascending, with their counts."""
    descending = np.sort(lengths)[::-1]
    group_size = -(-len(lengths) // n_groups)
    return np.unique(
        descending[np.arange(len(lengths)) // group_size * group_size],
        return_counts=True,
    )


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem for one bin and return the item count for each size."""
    best_value = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        while price > 0 and size <= capacity:
            np.maximum(
                best_value[size:], best_value[:-size] + price, out=best_value[size:]
            )
            size, price = 2 * size, 2 * price
    configuration = np.zeros(len(sizes))
    free_space = capacity
    while best_value[free_space] > _TOLERANCE:
        n_fitting = np.searchsorted(sizes, free_space, "right")
        best_index = np.argmax(
            best_value[free_space - sizes[:n_fitting]] + prices[:n_fitting]
        )
        configuration[best_index] += 1
        free_space -= sizes[best_index]
    return configuration


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize the total bin count; return the configurations (rows of counts per size) and fractional bins of each.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    configurations = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = basis_inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, prices, capacity)
        if entering @ prices <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            np.argmin((basis_inverse @ demands)[candidates] / direction[candidates])
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], configurations[leaving] = pivot_row, entering
    return configurations, np.maximum(basis_inverse @ demands, 0)


def _fill_bin_slots(
    slots: list[int], unassigned: list[tuple[int, int]], capacity: int
) -> tuple[list[int], int]:
    """Pop items for one bin's slots from the sorted (length, item) pairs; return them and the bin's free space.

    Each slot gets the longest item that leaves room for the later slots. This reclaims space lost to rounding, and
    the remaining items are never longer than the LP solution assumed.
    """
    items = []
    free_space = capacity
    reserved = sum(slots)
    for slot in slots:
        reserved -= slot
        if n_fitting := bisect_right(unassigned, (free_space - reserved + 1,)):
            length, item = unassigned.pop(n_fitting - 1)
            items.append(item)
            free_space -= length
    return items, free_space


def assign_bins(
    lengths: np.ndarray, capacity: int, n_groups: int, small_share: float
) -> np.ndarray:
    """Return a zero-based bin ID for each length. Lengths up to ``small_share * capacity`` count as small."""
    bin_ids = np.zeros(len(lengths), np.int64)
    open_bins = []
    sorted_items = sorted(zip(lengths.tolist(), range(len(lengths))))
    is_large = lengths > small_share * capacity
    small_items = sorted_items[: np.sum(~is_large)]
    large_items = sorted_items[np.sum(~is_large) :]
    if large_items:
        sizes, demands = round_up_lengths(lengths[is_large], n_groups)
        configurations, bin_counts = solve_configuration_lp(sizes, demands, capacity)
        plans = [
            (np.repeat(sizes, counts)[::-1].tolist(), n_bins)
            for counts, n_bins in zip(configurations, bin_counts)
        ]
        for slots, n_bins in sorted(plans, reverse=True):
            for _ in range(int(n_bins + _TOLERANCE)):
                items, free_space = _fill_bin_slots(slots, large_items, capacity)
                if items:
                    bin_ids[items] = len(open_bins)
                    open_bins.append((free_space, len(open_bins)))
    # Best-fit decreasing: first the large items left over from the LP's fractional bins, then the small items.
    open_bins.sort()
    for length, item in reversed(small_items + large_items):
        best_fit = bisect_left(open_bins, (length,))
        free_space, bin_id = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, len(open_bins))
        )
        bin_ids[item] = bin_id
        insort(open_bins, (free_space - length, bin_id))
    return bin_ids
