"""Plan sequence packing from a length histogram by solving the cutting-stock problem (Gilmore and Gomory, 1961).

Running time depends only on the sequence length, not on the number of documents in the histogram.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# The linear program has converged when no plan can save more than this fraction of the sequences, or half a sequence.
_OPTIMALITY_GAP = 2e-4
_SMOOTHING = 0.95


class Pattern(NamedTuple):
    """The item lengths packed into one sequence, and the number of sequences that use this pattern."""

    lengths: tuple[int, ...]
    count: int


def plan_patterns(histogram: np.ndarray, length_classes: int = 256) -> list[Pattern]:
    """Return patterns that pack each of the ``histogram[n]`` items of length ``n`` once. The last index is the capacity.

    Lengths are rounded up into classes, with one linear program constraint per class. Any capacity left in a pattern
    by the exact lengths is filled with additional items. The fractional solution is rounded down, and the few remaining
    items are packed using first-fit decreasing.
    """
    capacity = len(histogram) - 1
    stock = histogram.tolist()
    class_width = -(-capacity // length_classes)
    demand = (
        histogram[1 : capacity // class_width * class_width + 1]
        .reshape(-1, class_width)
        .sum(axis=1)
    )
    sizes = np.flatnonzero(demand) + 1
    patterns = []
    if len(sizes):
        columns, amounts = solve_relaxation(
            sizes, demand[sizes - 1], capacity // class_width
        )
        for column, amount in zip(columns, amounts):
            classes = [
                range(size * class_width, (size - 1) * class_width, -1)
                for size in np.repeat(sizes, column)[::-1].tolist()
            ]
            patterns += _expand_class_pattern(classes, int(amount + 1e-3), stock)
    while any(stock):
        patterns.append(
            _repeat_pattern(_fill_greedily(stock, capacity), stock, sum(stock) + 1)
        )
    return patterns


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (rows of counts per size) and fractional amounts that meet demand with the fewest sequences.

    Solves the LP relaxation using the revised simplex method with column generation. ``sizes`` must be ascending.
    """
    # Perturb the demand slightly to prevent cycling among degenerate bases.
    demand = demand + 1e-4 * np.random.default_rng(0).random(len(sizes))
    basis = _SimplexBasis(capacity // sizes, demand)
    lower_bound = float(sizes @ demand) / capacity
    while basis.costs @ basis.amounts - lower_bound > max(
        0.5, _OPTIMALITY_GAP * lower_bound
    ):
        duals = basis.prices()
        # Dual prices oscillate widely. Smoothing them towards size / capacity favours zero-waste patterns, and
        # the true duals are needed only when those patterns give no improvement (Wentges, 1997).
        smoothed_duals = _SMOOTHING * sizes / capacity + (1 - _SMOOTHING) * duals
        if basis.improve(_solve_knapsack(sizes, smoothed_duals, capacity)):
            continue
        candidates = _solve_knapsack(sizes, duals, capacity)
        # Farley's bound: dividing the duals by the best pattern's value gives a feasible dual solution.
        lower_bound = max(
            lower_bound, duals @ demand / max(1.0, _matvec(candidates, duals).max())
        )
        if not basis.improve(candidates):
            break
    return (
        basis.columns[basis.costs > 0].astype(np.int64),
        basis.amounts[basis.costs > 0],
    )


class _SimplexBasis:
    """The basic columns with their costs, amounts and basis inverse. Starts with one homogeneous pattern per size."""

    def __init__(self, max_counts: np.ndarray, demand: np.ndarray):
        self.columns = np.diag(max_counts * 1.0)
        self.inverse = np.diag(1 / max_counts)
        self.costs = np.ones(len(max_counts))
        self.amounts = demand / max_counts

    def prices(self) -> np.ndarray:
        return _matvec(self.inverse.T, self.costs)

    def improve(self, candidates: np.ndarray) -> bool:
        """Pivot candidates into the basis until new columns would gain much more. Return False if none improves it."""
        min_gain = _OPTIMALITY_GAP
        for num_pivots in range(len(self.costs)):
            duals = self.prices()
            gains = _matvec(candidates, duals) - 1
            if (gain := max(gains.max(), -duals.min())) <= min_gain:
                return num_pivots > 0
            if num_pivots == 0:
                min_gain = max(_OPTIMALITY_GAP, gain / 4)
            if gain == gains.max():
                self._pivot(candidates[gains.argmax()], cost=1.0)
            else:
                # Pivot in the surplus variable for a size with a negative dual price. Surplus slots stay empty.
                self._pivot(-1.0 * (np.arange(len(duals)) == duals.argmin()), cost=0.0)
        return True

    def _pivot(self, column: np.ndarray, cost: float) -> None:
        direction = _matvec(self.inverse, column)
        eligible_rows = np.flatnonzero(direction > 1e-6)
        row = eligible_rows[
            np.argmin(self.amounts[eligible_rows] / direction[eligible_rows])
        ]
        step = self.amounts[row] / direction[row]
        pivot_row = self.inverse[row] / direction[row]
        nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-13)
        self.amounts = np.maximum(self.amounts - step * direction, 0)
        self.inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        self.columns[row], self.costs[row], self.amounts[row], self.inverse[row] = (
            column,
            cost,
            step,
            pivot_row,
        )


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Multiply a matrix by a vector without BLAS, whose threads stall thousands of small products on a busy machine."""
    return np.einsum("ij,j->i", matrix, vector)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for limit in range(sizes[0], capacity + 1):
        num_feasible = np.searchsorted(sizes, limit, "right")
        values = best_values[limit - sizes[:num_feasible]] + prices[:num_feasible]
        best = num_feasible - 1 - values[::-1].argmax()
        if values[best] > 0:
            best_values[limit], best_patterns[limit] = (
                values[best],
                best_patterns[limit - sizes[best]],
            )
            best_patterns[limit, best] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _expand_class_pattern(
    classes: list[range], count: int, stock: list[int]
) -> Iterator[Pattern]:
    """Fill up to ``count`` sequences with the longest available item of each class, then with any items that still fit."""
    while count > 0:
        lengths = [
            length
            for candidates in classes
            if (length := _take_from_stock(candidates, stock))
        ]
        if not lengths:
            return
        pattern = _repeat_pattern(
            lengths + _fill_greedily(stock, len(stock) - 1 - sum(lengths)), stock, count
        )
        count -= pattern.count
        yield pattern


def _fill_greedily(stock: list[int], remaining_capacity: int) -> list[int]:
    lengths = []
    while length := _take_from_stock(
        range(min([remaining_capacity, *lengths[-1:]]), 0, -1), stock
    ):
        lengths.append(length)
        remaining_capacity -= length
    return lengths


def _take_from_stock(candidates: Iterable[int], stock: list[int]) -> int | None:
    length = next((length for length in candidates if stock[length]), None)
    if length:
        stock[length] -= 1
    return length


def _repeat_pattern(lengths: list[int], stock: list[int], max_count: int) -> Pattern:
    """Repeat a pattern up to ``max_count`` times as ``stock`` allows. The first copy's items must already be deducted."""
    quantities = Counter(lengths)
    extra_copies = min(
        max_count - 1,
        *[stock[length] // quantity for length, quantity in quantities.items()],
    )
    for length, quantity in quantities.items():
        stock[length] -= extra_copies * quantity
    return Pattern(tuple(lengths), extra_copies + 1)
