"""Bin packing using Korf's bin completion algorithm (AAAI 2002, IJCAI 2003).

Best-fit decreasing provides the initial incumbent. A depth-first search then fills one bin at a time, starting from
the largest remaining item. It tries only undominated completions, in order of increasing waste, and backtracks once
the accumulated waste rules out improving on the incumbent. Items of equal size are interchangeable, so bins are lists
of sizes, and sets of sizes or subset sums are stored as integer bitsets.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _mask_bits_up_to(bits: int, limit: int) -> int:
    return bits & ((2 << limit) - 1)


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack items in descending size order, placing each in the fullest bin that can hold it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_bits = 0
    for size in sorted(sizes, reverse=True):
        if residual_bits >> size:
            residual = size + _lowest_set_bit(residual_bits >> size)
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bits ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_bits |= 1 << (residual - size)
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return the wasted-space lower bound on the number of bins.

    Each item over half the capacity needs its own bin, and only items that fit the remaining gap can share it.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    lengths = np.arange(capacity + 1)
    gaps = np.where(2 * lengths < capacity, counts[::-1], 0)
    waste = max(0, np.cumsum(lengths * (gaps - counts)).max())
    return max(int(gaps.sum()), -(-int(counts @ lengths + waste) // capacity))


class _SearchState:
    """Tracks the unpacked items and the remaining step budget."""

    def __init__(self, sizes: Iterable[int], steps: int):
        self.counts = Counter()
        self.sizes = 0
        self.steps = steps
        self.put_back(sizes)

    def put_back(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self.counts[size] += 1
            self.sizes |= 1 << size

    def take(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.sizes ^= 1 << size

    def completions(self, capacity: int, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bins containing the largest unpacked item, fullest first.

        A yielded bin's items stay out of the unpacked set until the generator resumes.
        """
        largest = self.sizes.bit_length() - 1
        self.take([largest])
        for completion in self._fillings(capacity - largest, max_waste):
            self.take(completion)
            if not self._dominated(completion, capacity - largest - sum(completion)):
                yield [largest, *completion]
            self.put_back(completion)
        self.put_back([largest])

    def _dominated(self, completion: list[int], waste: int) -> bool:
        """Return whether one unpacked item fits in place of a subset of ``completion`` and is at least as large."""
        single_sizes = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (single_sizes | multi_item_sums) << size
            single_sizes |= 1 << size
        larger_sizes = (1 | single_sizes | multi_item_sums) << 1 if waste else 0
        span = 1
        while span < waste:
            larger_sizes |= larger_sizes << min(span, waste - span)
            span *= 2
        return bool((multi_item_sums | larger_sizes) & self.sizes)

    def _fillings(self, residual: int, max_waste: int) -> Iterator[list[int]]:
        if not residual or self.sizes >> residual & 1:
            # A single item that fits exactly dominates every other completion.
            yield [residual] if residual else []
            return
        # Compute the subset sums of the items up to each size. Once every sum is reachable, larger sizes need no entry.
        all_sums = _mask_bits_up_to(-1, residual)
        sums_up_to = defaultdict(lambda: all_sums)
        sums = 1
        pending_sizes = _mask_bits_up_to(self.sizes, residual)
        while pending_sizes and sums != all_sums:
            size = _lowest_set_bit(pending_sizes)
            pending_sizes ^= 1 << size
            for _ in range(min(self.counts[size], residual // size)):
                sums |= sums << size
            sums = sums_up_to[size] = sums & all_sums
            self.steps -= 1
        while sums and (target := sums.bit_length() - 1) >= residual - max_waste:
            sums ^= 1 << target
            yield from self._adding_up_to(target, sums_up_to)

    def _adding_up_to(
        self, target: int, sums_up_to: dict[int, int]
    ) -> Iterator[list[int]]:
        """Yield each descending list of unpacked item sizes that sums to ``target``, trying larger items first."""
        if not target:
            yield []
        selected = []
        candidate_stack = [_mask_bits_up_to(self.sizes, target)]
        while candidate_stack and self.steps > 0:
            self.steps -= 1
            if not candidate_stack[-1]:
                candidate_stack.pop()
                target += selected.pop() if selected else 0
                continue
            size = candidate_stack[-1].bit_length() - 1
            candidate_stack[-1] ^= 1 << size
            if (
                selected.count(size) == self.counts[size]
                or not sums_up_to[size] >> (target - size) & 1
            ):
                continue
            if size == target:
                yield [*selected, size]
            else:
                selected.append(size)
                target -= size
                candidate_stack.append(_mask_bits_up_to(self.sizes, min(size, target)))


def _branch_and_bound(
    incumbent: list[list[int]], capacity: int, steps: int
) -> list[list[int]]:
    """Return the best packing of the incumbent's items that branch and bound finds within ``steps``."""
    sizes = list(chain(*incumbent))
    lower_bound = bin_count_lower_bound(sizes, capacity)
    state = _SearchState(sizes, steps)
    total_size = sum(sizes)
    bins, waste = [], 0

    def get_waste_budget() -> int:
        """Return the waste still allowed in a packing with one bin fewer than the incumbent."""
        return (len(incumbent) - 1) * capacity - total_size - waste

    branches = [state.completions(capacity, get_waste_budget())]
    while branches and len(incumbent) > lower_bound and state.steps > 0:
        state.steps -= 1
        if len(bins) == len(branches):
            waste -= capacity - sum(bins.pop())
        bin_items = next(branches[-1], None)
        if bin_items is None:
            branches.pop()
            continue
        bins.append(bin_items)
        waste += capacity - sum(bin_items)
        if get_waste_budget() >= 0 and state.sizes:
            branches.append(state.completions(capacity, get_waste_budget()))
        elif get_waste_budget() >= 0:
            incumbent = list(bins)
    return incumbent


def _sample_neighbourhoods(
    bins: list[list[int]], capacity: int, slack_bins: int
) -> Iterator[list[list[int]]]:
    """Randomly partition the bins into groups that might be repacked into fewer bins.

    Each group, except possibly the last, wastes at least ``slack_bins * capacity``.
    """
    group, waste = [], 0
    for bin_items in random.Random(slack_bins).sample(bins, len(bins)):
        group.append(bin_items)
        waste += capacity - sum(bin_items)
        if waste >= slack_bins * capacity:
            yield group
            group, waste = [], 0
    if group:
        yield group


def complete_bins(sizes: Sequence[int], capacity: int, steps: int) -> list[list[int]]:
    """Pack items with sizes from 1 to ``capacity`` into bins.

    The result is optimal given enough ``steps``, and never worse than best-fit decreasing. A search thousands of
    bins deep can only backtrack over its last few choices, so the incumbent is first optimised in neighbourhoods
    small enough to search effectively, and then globally.
    """
    bins = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    slack_schedule = (1, 2, 4, len(sizes) + 4)
    for slack_bins in slack_schedule:
        # Skip passes where one group needs most of the total waste, as they would only duplicate the final pass.
        can_partition = len(bins) * capacity - sum(sizes) >= 2 * slack_bins * capacity
        if len(bins) > lower_bound and (
            can_partition or slack_bins == slack_schedule[-1]
        ):
            groups = _sample_neighbourhoods(bins, capacity, slack_bins)
            steps_per_bin = steps // len(slack_schedule) // len(bins)
            bins = [
                bin_items
                for group in groups
                for bin_items in _branch_and_bound(
                    group, capacity, steps_per_bin * len(group)
                )
            ]
    return sorted(bins, reverse=True)
