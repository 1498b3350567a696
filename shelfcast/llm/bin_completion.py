"""Bin packing within one task: best-fit decreasing, improved by bin completion (Korf 2002).

Bin completion fills one bin at a time. It takes the largest remaining item, branches over the
undominated completions of its bin, and prunes a branch once the accumulated waste rules out
improving on the best known packing.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bins = list[list[int]]

# Completions that leave free space are buffered for this many steps, then tried in order of increasing waste.
_STEPS_PER_BATCH = 300


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack the sizes, each between 1 and ``capacity``, into the fewest bins the search can find.

    Best-fit decreasing provides the initial solution. Its partially filled bins are searched first, as
    they are a much smaller problem, followed by all items. Each search is limited to ``max_steps``;
    if the final search finishes within that limit, the packing is optimal.
    """
    bins = best_fit_decreasing(sizes, capacity)
    full_bins = [items for items in bins if sum(items) == capacity]
    partial_bins = [items for items in bins if sum(items) < capacity]
    return improve_packing(
        full_bins + improve_packing(partial_bins, capacity, max_steps),
        capacity,
        max_steps,
    )


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Place each item, in descending order of size, in the fullest bin that can hold it."""
    bins = []
    bins_by_load = defaultdict(list)
    loads = _SizeMultiset(())
    for size in sorted(sizes, reverse=True):
        if load := loads.largest(capacity - size):
            loads.take([load])
            items = bins_by_load[load].pop()
        else:
            bins.append(items := [])
        items.append(size)
        bins_by_load[load + size].append(items)
        loads.give([load + size])
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute the Martello-Toth lower bound: items that leave no room for size s need their own bins."""
    counts = np.bincount(np.array(sizes, np.int64), minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_volume = np.cumsum(counts * np.arange(capacity + 1))
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    dedicated_bins = cum_counts[-1] - cum_counts[capacity - thresholds]
    shared_bins = -(
        -(cum_volume[capacity - thresholds] - cum_volume[thresholds - 1]) // capacity
    )
    return int(
        max(
            (dedicated_bins + shared_bins).max(),
            cum_counts[-1] - cum_counts[capacity // 2],
        )
    )


def improve_packing(incumbent: Bins, capacity: int, max_steps: int) -> Bins:
    """Repack into fewer bins by branch and bound, or return the incumbent if ``max_steps`` yields no improvement."""
    sizes = [size for items in incumbent for size in items]
    search = _BinCompletionSearch(_SizeMultiset(sizes), capacity, max_steps)
    volume = sum(sizes)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    while len(incumbent) > lower_bound and (
        improved := search.packing((len(incumbent) - 1) * capacity - volume)
    ):
        incumbent = improved
    return incumbent


class _SizeMultiset:
    """A multiset of sizes that tracks which sizes are present in an integer bitset."""

    def __init__(self, sizes: Iterable[int]):
        self.counts = Counter(sizes)
        self.present = sum(1 << size for size in self.counts)

    def largest(self, limit: int) -> int:
        """Return the largest size not exceeding ``limit``, or 0 if there is none."""
        return (self.present & ((2 << limit) - 1) | 1).bit_length() - 1

    def take(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.present ^= 1 << size

    def give(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            if not self.counts[size]:
                self.present ^= 1 << size
            self.counts[size] += 1

    def can_better(self, completion: Sequence[int], slack: int) -> bool:
        """Check if a completion is dominated: a remaining item could replace some of its items or fit in the slack."""
        single_sizes = subset_sums = 0
        for size in completion:
            subset_sums |= (single_sizes | subset_sums) << size
            single_sizes |= 1 << size
        return bool(
            self.present
            & (
                _dilate_bits(subset_sums, slack + 1)
                | _dilate_bits((single_sizes | 1) << 1, slack)
            )
        )


def _dilate_bits(bits: int, width: int) -> int:
    """Extend each set bit toward the high end into a run of ``width`` set bits."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        bits = bits | bits << step
        covered = covered + step
    return bits if width else 0


class _BinCompletionSearch:
    """Depth-first search over bin completions. All calls share a single step budget."""

    def __init__(self, pool: _SizeMultiset, capacity: int, steps: int):
        self.pool = pool
        self.capacity = capacity
        self.steps = steps

    def packing(self, max_waste: int) -> Bins | None:
        """Return a packing of the whole pool with at most ``max_waste`` unused space, or None if none is found."""
        path, stack = [], [self._completions(max_waste)]
        while stack and self.pool.present:
            if items := next(stack[-1], None):
                self.pool.take(items)
                path.append(items)
                max_waste -= self.capacity - sum(items)
                stack.append(self._completions(max_waste))
            else:
                stack.pop()
                if path:
                    self.pool.give(items := path.pop())
                    max_waste += self.capacity - sum(items)
        self.pool.give(size for items in path for size in items)
        return path or None

    def _completions(self, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bins that contain the largest item. The pool is restored before each yield."""
        pool, selected, candidates, batch_end = (
            self.pool,
            [],
            [],
            self.steps - _STEPS_PER_BATCH,
        )
        slack = max_size = self.capacity
        while self.steps > 0:
            depth = len(selected)
            while size := pool.largest(min(max_size, slack)):
                pool.take([size])
                selected.append(size)
                slack, max_size = slack - size, size
            self.steps -= 1 + len(selected) - depth
            if (
                len(selected) > depth
                and slack <= max_waste
                and not pool.can_better(selected[1:], slack)
            ):
                candidates.append((slack, selected.copy()))
            if candidates and (
                not slack or len(selected) == 1 or self.steps < batch_end
            ):
                pool.give(selected)
                yield from (
                    items
                    for _, items in sorted(
                        candidates, key=lambda candidate: candidate[0]
                    )
                )
                pool.take(selected)
                candidates, batch_end = [], self.steps - _STEPS_PER_BATCH
            if len(selected) == 1:
                break
            pool.give([size := selected.pop()])
            slack, max_size = slack + size, size - 1
        pool.give(selected)
