"""Bin packing for a bounded set of items: best-fit decreasing followed by swap-based local search.

The search increases the sum of squared bin loads. Each step shifts load towards a fuller bin, which
concentrates the free capacity in a few bins until some become empty.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Bin = list[int]


def pack(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Return the item indices assigned to each bin. Sizes must be between 1 and ``capacity``."""
    return improve_by_swaps(best_fit_decreasing(sizes, capacity), sizes, capacity)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the bin with the least free capacity that still fits it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit = bisect_left(open_bins, (sizes[item], 0))
        if best_fit < len(open_bins):
            free_capacity, bin_index = open_bins.pop(best_fit)
        else:
            free_capacity, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(item)
        if free_capacity > sizes[item]:
            insort(open_bins, (free_capacity - sizes[item], bin_index))
    return bins


def improve_by_swaps(
    bins: list[Bin], sizes: Sequence[int], capacity: int, patience: int = 8
) -> list[Bin]:
    """Sweep over the underfull bins, moving or swapping up to two items per bin at a time.

    Stops when the bin count reaches its lower bound, no swap improves the objective, or ``patience``
    consecutive sweeps fail to empty a bin.
    """
    bins = [list(items) for items in bins]
    min_bins = -(-sum(sizes) // capacity)
    stalled_sweeps = 0
    while (
        len(bins) > min_bins
        and stalled_sweeps < patience
        and _SwapSweep(bins, sizes, capacity).run()
    ):
        stalled_sweeps = stalled_sweeps + 1 if all(bins) else 0
        bins = [items for items in bins if items]
    return bins


class _SwapSweep:
    """Applies the swap with the largest squared-load gain to each underfull bin, fullest first."""

    def __init__(self, bins: list[Bin], sizes: Sequence[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.underfull = sorted(
            (items for items in bins if self.fill(items) < capacity),
            key=self.fill,
            reverse=True,
        )
        # Swap candidates keyed by total size, with those from the least-loaded bin last.
        self.offers: dict[int, list[tuple[Bin, tuple[int, ...]]]] = defaultdict(list)
        self.donor_fill = np.full(capacity + 1, np.inf)
        for donor in self.underfull:
            load = self.fill(donor)
            for size, items in self.handfuls(donor).items():
                self.offers[size].append((donor, items))
                self.donor_fill[size] = load

    def fill(self, items: Sequence[int]) -> int:
        return sum(self.sizes[item] for item in items)

    def handfuls(self, items: Bin) -> dict[int, tuple[int, ...]]:
        """Map each total size achievable with one or two of the bin's items to one such subset."""
        first_by_size = {self.sizes[item]: item for item in reversed(items)}
        last_by_size = {self.sizes[item]: item for item in items}
        pairs = combinations(
            sorted({*first_by_size.values(), *last_by_size.values()}), 2
        )
        return {self.fill(pair): pair for pair in pairs} | {
            size: (item,) for size, item in first_by_size.items()
        }

    def run(self) -> bool:
        """Run one sweep and return whether any swap was made."""
        return sum(self.top_up(receiver) for receiver in self.underfull if receiver) > 0

    def top_up(self, receiver: Bin) -> bool:
        load = self.fill(receiver)
        if load == self.capacity:
            return False
        outgoing_by_size = {0: (), **self.handfuls(receiver)}
        deltas = np.arange(1, self.capacity - load + 1)
        incoming_sizes = np.array(list(outgoing_by_size))[:, None] + deltas
        while True:
            half_gains = deltas * (load + deltas - self.donor_fill[incoming_sizes])
            row, column = np.unravel_index(half_gains.argmax(), incoming_sizes.shape)
            if half_gains[row, column] <= 0:
                return False
            size = int(incoming_sizes[row, column])
            delta = int(deltas[column])
            donor, incoming = self.take_offer(size)
            if (
                donor is not receiver
                and set(incoming) <= set(donor)
                and load + delta > self.fill(donor)
            ):
                outgoing = outgoing_by_size[size - delta]
                receiver[:] = [
                    item for item in receiver if item not in outgoing
                ] + list(incoming)
                donor[:] = [item for item in donor if item not in incoming] + list(
                    outgoing
                )
                return True

    def take_offer(self, size: int) -> tuple[Bin, tuple[int, ...]]:
        """Pop the best swap candidate of the given size. It may be stale after an earlier swap."""
        candidates = self.offers[size]
        candidate = candidates.pop()
        self.donor_fill[size] = self.fill(candidates[-1][0]) if candidates else np.inf
        return candidate
