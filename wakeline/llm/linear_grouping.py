"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Large lengths are rounded up within groups of equal cardinality, leaving few distinct sizes. A linear program chooses
how often to use each configuration of those sizes. Actual lengths then replace the rounded ones, and small items fill
the gaps by best fit. Identical bins are processed as one group, so the cost does not depend on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_PIVOTS_PER_SIZE = 30
_TOLERANCE = 1e-9


class BinGroup(NamedTuple):
    """A group of `bins` identical bins, each with `free` remaining capacity and `contents` as (length, count) pairs."""

    free: int
    bins: int
    contents: tuple[tuple[int, int], ...]


def round_up_in_groups(histogram: Mapping[int, int], groups: int) -> Counter:
    """Split the sorted items into equal-sized groups and return the histogram rounded up to each group's maximum."""
    lengths = sorted(histogram, reverse=True)
    cumulative_counts = np.cumsum([histogram[length] for length in lengths])
    n_items = sum(histogram.values())
    rounded = Counter()
    for group in range(groups):
        start = n_items * group // groups
        end = n_items * (group + 1) // groups
        if end > start:
            rounded[
                lengths[np.searchsorted(cumulative_counts, start, side="right")]
            ] += (end - start)
    return rounded


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the item count per size that maximizes one bin's total price.

    Solves an unbounded knapsack by dynamic programming, vectorized over blocks of capacities.
    """
    value = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
    min_size = sizes.min()
    for start in range(capacity + min_size, len(value), min_size):
        windows = np.lib.stride_tricks.sliding_window_view(
            value, min(min_size, len(value) - start)
        )
        value[start : start + min_size] = (
            windows[start - sizes] + prices[:, None]
        ).max(axis=0, initial=0)
    counts = np.zeros(len(sizes))
    position = len(value) - 1
    while value[position] > 0:
        best_idx = (value[position - sizes] + prices).argmax()
        counts[best_idx] += 1
        position -= sizes[best_idx]
    return counts


def choose_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], float]]:
    """Return bin configurations, longest first, and fractional counts that cover the demand with the fewest bins.

    Uses the simplex method with knapsack column generation (Gilmore and Gomory, 1961). Every iteration is feasible, so
    reaching the pivot limit may use extra bins but still covers the demand.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    demand_vector = np.array([demand[size] for size in sizes], float)
    # Perturb the demands to avoid degeneracy: equal demands would tie at nearly every pivot.
    perturbed_demand = demand_vector * (
        1 + 1e-7 * np.random.default_rng(0).random(len(sizes))
    )
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / (capacity // sizes))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if entering @ prices <= 1 + 1e-5:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            ((inverse @ perturbed_demand)[candidates] / direction[candidates]).argmin()
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[:, leaving] = pivot_row, entering
    solution = zip(basis.T.astype(int), inverse @ demand_vector)
    return sorted(
        (
            (np.repeat(sizes, counts).tolist(), n_bins)
            for counts, n_bins in solution
            if n_bins > 0
        ),
        reverse=True,
    )


class _RemainingItems:
    """The items not yet assigned to a bin, counted by length."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = Counter(histogram)
        self._lengths = sorted(histogram)

    def take(self, length: int, n_items: int) -> None:
        self.counts[length] -= n_items
        if n_items and not self.counts[length]:
            self._lengths.remove(length)

    def longest_within(self, max_length: int) -> int | None:
        idx = bisect_right(self._lengths, max_length)
        return self._lengths[idx - 1] if idx else None


def _fill_configuration(
    sizes: list[int], n_bins: int, remaining: _RemainingItems, capacity: int
) -> Iterator[BinGroup]:
    """Fill bins of one configuration. Each slot takes the longest item that fits its size plus any slack so far."""
    while n_bins:
        contents, free = Counter(), capacity - sum(sizes)
        for size in sizes:
            free += size
            if length := remaining.longest_within(free):
                remaining.take(length, 1)
                contents[length] += 1
                free -= length
        if not contents:
            return
        n_copies = min(
            n_bins - 1,
            *(
                remaining.counts[length] // per_bin
                for length, per_bin in contents.items()
            ),
        )
        for length, per_bin in contents.items():
            remaining.take(length, n_copies * per_bin)
        n_bins -= 1 + n_copies
        yield BinGroup(free, 1 + n_copies, tuple(contents.items()))


def _best_fit(
    bin_groups: list[BinGroup], length: int, n_items: int, capacity: int
) -> None:
    """Pack equal-length items by best fit, updating the sorted `bin_groups` in place and opening bins as needed."""
    while n_items:
        idx = bisect_left(bin_groups, (length,))
        is_new = idx == len(bin_groups)
        group = BinGroup(capacity, n_items, ()) if is_new else bin_groups.pop(idx)
        per_bin = min(n_items, group.free // length)
        n_filled = min(group.bins, n_items // per_bin)
        n_items -= n_filled * per_bin
        insort(
            bin_groups,
            BinGroup(
                group.free - per_bin * length,
                n_filled,
                (*group.contents, (length, per_bin)),
            ),
        )
        if n_filled < group.bins and not is_new:
            insort(bin_groups, group._replace(bins=group.bins - n_filled))


def plan_bins(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[BinGroup]:
    """Return bin groups holding exactly the histogram's items. Lengths up to `small_share * capacity` count as small."""
    large = {
        length: n_items
        for length, n_items in histogram.items()
        if small_share * capacity < length < capacity
    }
    remaining, bin_groups = _RemainingItems(large), []
    for sizes, n_bins in choose_configurations(
        round_up_in_groups(large, groups), capacity
    ):
        bin_groups += _fill_configuration(
            sizes, int(n_bins + 1e-6), remaining, capacity
        )
    bin_groups.sort()
    # Items left over after rounding the LP solution down to whole bins are packed along with the small items.
    for length, n_items in sorted(
        {**histogram, **remaining.counts}.items(), reverse=True
    ):
        _best_fit(bin_groups, length, n_items, capacity)
    return bin_groups
