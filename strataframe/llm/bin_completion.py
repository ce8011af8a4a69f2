"""Bin packing by bin completion (Korf, 2002 and 2003), for the chunks within a single task.

The branch-and-bound search fills one bin at a time, starting from the largest remaining item. It
branches only on undominated completions and prunes a branch once its wasted space rules out
improving on the incumbent solution. Best-fit decreasing provides the initial incumbent.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]


def pack_bins(lengths: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of length 1 to `capacity` into bins, returning the item lengths in each bin.

    The bin count is optimal if the search finishes within `steps` steps, and never worse than
    best-fit decreasing.
    """
    return _BinCompletionSearch(lengths, capacity, steps).improve(
        best_fit_decreasing(lengths, capacity)
    )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            free_space = free_spaces[index]
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        target_bin.append(length)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(target_bin)
    return [tuple(items) for items in bins]


def bin_count_lower_bound(lengths: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    Free space next to large items counts as waste when small items cannot fill it.
    """
    sorted_lengths = sorted(lengths)
    num_small = bisect_right(sorted_lengths, capacity // 2)
    waste = carryover = num_used = 0
    for large_length in reversed(sorted_lengths[num_small:]):
        free_space = capacity - large_length
        while num_used < num_small and sorted_lengths[num_used] <= free_space:
            carryover += sorted_lengths[num_used]
            num_used += 1
        waste += max(0, free_space - carryover)
        carryover = max(0, carryover - free_space)
    return -(-(sum(sorted_lengths) + waste) // capacity)


class _BinCompletionSearch:
    """Search state for the unpacked items. Sets of lengths and subset sums are integer bitsets."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.total = sum(lengths)
        self.bound = bin_count_lower_bound(lengths, capacity)
        self.counts = Counter(lengths)
        self.distinct = sorted(self.counts)
        self.present = sum(1 << length for length in self.distinct)

    def improve(self, incumbent: list[Bin]) -> list[Bin]:
        """Run a depth-first search for packings with fewer bins than the incumbent."""
        path: list[Bin] = []
        branches: list[Iterator[Bin]] = []
        # Remaining waste budget for a packing with one bin fewer than the incumbent.
        self.allowance = (len(incumbent) - 1) * self.capacity - self.total
        while len(incumbent) > self.bound and self.steps > 0:
            if not self.distinct:
                self.allowance -= (len(incumbent) - len(path)) * self.capacity
                incumbent = list(path)
                self._put_back(path.pop())
                continue
            if len(branches) == len(path):
                branches.append(self._fillings())
            if completion := next(branches[-1], None):
                self._take(completion)
                path.append(completion)
            elif path:
                branches.pop()
                self._put_back(path.pop())
            else:
                break
        return incumbent

    def _take(self, completion: Bin) -> None:
        self.allowance -= self.capacity - sum(completion)
        for length in completion:
            self.counts[length] -= 1
            if not self.counts[length]:
                del self.distinct[bisect_left(self.distinct, length)]
                self.present ^= 1 << length

    def _put_back(self, completion: Bin) -> None:
        self.allowance += self.capacity - sum(completion)
        for length in completion:
            if not self.counts[length]:
                insort(self.distinct, length)
                self.present ^= 1 << length
            self.counts[length] += 1

    def _fillings(self) -> Iterator[Bin]:
        """Yield undominated completions for the largest item within the waste budget, fullest first."""
        largest = self.distinct[-1]
        free_space = self.capacity - largest
        self.steps -= 1
        if not free_space or self.counts[free_space] > (free_space == largest):
            # A single item that exactly fills the free space dominates all other completions.
            if self.allowance >= 0:
                yield (largest, free_space) if free_space else (largest,)
            return
        waste = 0
        while waste <= min(free_space, self.allowance) and self.steps > 0:
            for subset in self._subsets(free_space - waste, largest):
                if waste > self.allowance:
                    return
                if not self._is_dominated(largest, subset, waste):
                    yield (largest, *subset)
            waste += 1

    def _subsets(
        self, target_sum: int, largest: int, exclusive_min: int = 0
    ) -> Iterator[Bin]:
        """Yield subsets of items longer than `exclusive_min` that add up to `target_sum`.

        One copy of `largest` is excluded because it is already in the bin. Subsets are yielded in
        descending order of their shortest item, which saves short items for later bins.
        """
        if not target_sum:
            yield ()
            return
        longer_sums, sum_mask = 1, (2 << target_sum) - 1
        for index in range(bisect_right(self.distinct, target_sum) - 1, -1, -1):
            shortest = self.distinct[index]
            if shortest <= exclusive_min or self.steps <= 0:
                return
            reachable_sums = longer_sums
            max_copies = min(
                self.counts[shortest] - (shortest == largest), target_sum // shortest
            )
            for copies in range(1, max_copies + 1):
                remainder = target_sum - copies * shortest
                if longer_sums >> remainder & 1:
                    self.steps -= 1
                    for longer_items in self._subsets(remainder, largest, shortest):
                        yield longer_items + (shortest,) * copies
                reachable_sums |= longer_sums << copies * shortest
            longer_sums = reachable_sums & sum_mask

    def _is_dominated(self, largest: int, subset: Bin, waste: int) -> bool:
        """Return whether an unpacked item could be added to the bin or replace part of `subset`."""
        excluded_lengths = self.present
        for length, copies in Counter((largest, *subset)).items():
            if copies == self.counts[length]:
                excluded_lengths ^= 1 << length
        single_item_sums = multi_item_sums = 0
        for length in subset:
            multi_item_sums |= (multi_item_sums | single_item_sums) << length
            single_item_sums |= 1 << length
        subset_sums = multi_item_sums | single_item_sums | 1
        return bool(multi_item_sums & excluded_lengths) or any(
            subset_sums << gain & excluded_lengths for gain in range(1, waste + 1)
        )
