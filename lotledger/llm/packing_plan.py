"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) on a length histogram.

1. Split large pieces by length into equal-sized groups, rounding up to each group's maximum.
2. Solve the configuration linear program, which is tractable with so few distinct sizes.
3. Replace the rounded pieces with the actual ones, which leaves free space in most sequences.
4. Pack the small pieces and the few remaining large ones using best-fit decreasing.

Identically filled sequences are processed as a single run, so runtime and plan size depend on the
capacity and the number of groups rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# Stop solving the linear program once its bound shows it is within this gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 50


class Placement(NamedTuple):
    """Maps consecutively ranked pieces of one length to consecutive sequences, `each` per sequence."""

    length: int
    first_rank: int
    n_pieces: int
    each: int
    first_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, small_fraction: float
) -> list[Placement]:
    """Compute placements for all pieces from a histogram of lengths between 1 and `capacity`."""
    state, remaining = _PackingState(capacity), Counter(histogram)
    # Exclude full-length pieces: they pack trivially and would only waste groups.
    large_counts = {
        size: n
        for size, n in remaining.items()
        if small_fraction * capacity < size < capacity
    }
    remaining -= Counter(large_counts)
    size_classes = linear_groups(large_counts, groups)
    queues = list(size_classes.values())
    demands = np.array([sum(count for _, count in queue) for queue in queues])
    for pattern, n_sequences in solve_configurations(
        np.array(list(size_classes), int), demands, capacity
    ):
        runs = [state.open(n_sequences)]
        for index in np.repeat(np.arange(len(pattern)), pattern):
            runs = [
                sub_run
                for run in runs
                for sub_run in state.substitute(run, queues[index])
            ]
        state.offer(*runs)
    for queue in queues:
        for length, count in queue:
            remaining[length] += count
    for length, count in sorted(remaining.items(), reverse=True):
        state.best_fit(length, count)
    return state.placements


def linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to a queue of its actual [length, count] pairs, longest first."""
    group_size = -(-sum(histogram.values()) // groups)
    free_slots = 0
    size_classes = {}
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                members = size_classes.setdefault(length, deque())
                free_slots = group_size
            n_assigned = min(count, free_slots)
            members.append([length, n_assigned])
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return size_classes


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return packing patterns (piece counts by size) and their usage counts, rounded down.

    Uses column generation (Gilmore and Gomory, 1961): each simplex pivot adds the pattern with the
    highest value at the current dual prices. The solution remains feasible after every pivot.
    """
    if not len(sizes):
        return []
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Equal demands make most pivots degenerate, so perturb them slightly to avoid stalling.
    usage = basis_inverse @ (
        demands + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    )
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inverse @ entering
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(usage[candidate_rows] / direction[candidate_rows])
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step = usage[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        usage -= step * direction
        basis_inverse[leaving], usage[leaving], patterns[leaving] = (
            pivot_row,
            step,
            entering,
        )
    selected_patterns = []
    unmet_demand = demands.copy()
    for pattern, fractional_count in zip(patterns, usage):
        count = min(
            int(fractional_count),
            int((unmet_demand[pattern > 0] // pattern[pattern > 0]).min()),
        )
        if count > 0:
            selected_patterns.append((pattern, count))
            unmet_demand -= count * pattern
    return selected_patterns


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve unbounded knapsack by dynamic programming over capacity. `sizes` must be descending."""
    best_value = np.zeros(capacity + 1)
    for size, price in zip(sizes[::-1].tolist(), prices[::-1].tolist()):
        if price > best_value[size] + _TOLERANCE:
            while size <= capacity:
                np.maximum(
                    best_value[size:], best_value[:-size] + price, out=best_value[size:]
                )
                size, price = 2 * size, 2 * price
    pattern = np.zeros(len(sizes), int)
    free_capacity = capacity
    while best_value[free_capacity] > 0:
        candidates = np.flatnonzero(sizes <= free_capacity)
        best_index = candidates[
            np.argmax(
                best_value[free_capacity - sizes[candidates]] + prices[candidates]
            )
        ]
        pattern[best_index] += 1
        free_capacity -= sizes[best_index]
    return pattern


class _PackingState:
    """Tracks allocated sequences, their placements, and the runs that still have free capacity."""

    def __init__(self, capacity: int) -> None:
        self.placements: list[Placement] = []
        self._capacity, self._opened = capacity, 0
        self._placed, self._gaps = Counter(), []

    def open(self, count: int) -> _SequenceRun:
        self._opened += count
        return _SequenceRun(self._capacity, self._opened - count, count)

    def offer(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.room and run.count:
                insort(self._gaps, run)

    def substitute(
        self, run: _SequenceRun, queue: deque[list[int]]
    ) -> Iterator[_SequenceRun]:
        """Add the group's next actual piece to each sequence, splitting the run at each new length."""
        while run.count:
            length, count = queue[0]
            filled, run = self._fill(run, min(count, run.count), length, 1)
            queue[0][1] -= filled.count
            if not queue[0][1]:
                queue.popleft()
            yield filled

    def best_fit(self, length: int, count: int) -> None:
        """Place pieces by best fit. A chosen sequence stays the best fit until no more pieces fit."""
        while count:
            index = bisect_left(self._gaps, (length,))
            if index < len(self._gaps):
                run = self._gaps.pop(index)
            else:
                run = self.open(max(count // (self._capacity // length), 1))
            per_sequence = min(run.room // length, count)
            filled, remainder = self._fill(
                run, min(count // per_sequence, run.count), length, per_sequence
            )
            self.offer(filled, remainder)
            count -= filled.count * per_sequence

    def _fill(
        self, run: _SequenceRun, count: int, length: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add `per_sequence` pieces to the first `count` sequences; return (filled, remainder)."""
        rank = self._placed[length]
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length, rank, count * per_sequence, per_sequence, run.first, offset
            )
        )
        self._placed[length] += count * per_sequence
        remainder = _SequenceRun(run.room, run.first + count, run.count - count)
        return (
            _SequenceRun(run.room - per_sequence * length, run.first, count),
            remainder,
        )
