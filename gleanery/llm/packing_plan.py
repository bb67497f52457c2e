"""Build a bin-packing plan from a histogram of chunk lengths.

Runtime depends on the sequence capacity rather than the number of chunks, because each step
repeats one combination of lengths as many times as the counts allow.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT = 3


class PackingPattern(NamedTuple):
    """The ordered chunk lengths in a sequence, and the number of sequences with that layout."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack all chunks in the histogram into a small number of sequences of ``capacity`` tokens.

    Gaps are filled exactly where possible, and the remaining chunks are packed by best fit. With
    few chunks per length, pairs and triples can consume chunks that nearly fill other gaps, so a
    plan is built for each maximum complement size and the one with the fewest sequences is used.
    """
    plans = (
        _plan_exact_fits(histogram, capacity, max_size)
        for max_size in range(MAX_COMPLEMENT, 0, -1)
    )
    return min(plans, key=count_sequences)


def count_sequences(patterns: list[PackingPattern]) -> int:
    return sum(pattern.repeats for pattern in patterns)


def _plan_exact_fits(
    histogram: Mapping[int, int], capacity: int, max_size: int
) -> list[PackingPattern]:
    """Fill gaps, longest chunk first. Single-chunk complements are always optimal, so go first."""
    inventory = LengthInventory(histogram, capacity)
    patterns = []
    for sizes in ((0, 1), range(2, max_size + 1)):
        for length in sorted(histogram, reverse=True):
            for size in sizes:
                while pattern := inventory.take_full_sequences(length, size):
                    patterns.append(pattern)
    return patterns + best_fit_decreasing(inventory.counts, capacity)


class LengthInventory:
    """Counts of unassigned chunks by length, with an index of reachable length sums.

    ``_ways[n][total]`` counts the ordered ``n``-tuples of available lengths summing to ``total``,
    so one lookup determines whether a gap has a single, pair or triple complement.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = +Counter(histogram)
        self._capacity = capacity
        available = np.bincount(
            np.fromiter(self.counts, np.int64), minlength=capacity + 1
        )
        self._ways = [np.bincount([0], minlength=capacity + 1)]
        for _ in range(MAX_COMPLEMENT):
            self._ways.append(np.convolve(self._ways[-1], available)[: capacity + 1])

    def take_full_sequences(self, length: int, size: int) -> PackingPattern | None:
        """Consume an exact fit of ``length`` plus ``size`` chunks, as often as the counts allow."""
        if not self.counts[length]:
            return None
        for complement in self._complements(
            self._capacity - length, size, self._capacity
        ):
            required = Counter((length, *complement))
            if repeats := min(
                self.counts[chunk_length] // count
                for chunk_length, count in required.items()
            ):
                for chunk_length, count in required.items():
                    self._consume(chunk_length, count * repeats)
                return PackingPattern((length, *complement), repeats)
        return None

    def _complements(
        self, gap: int, size: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield descending lengths summing to ``gap``, even splits first to save short chunks."""
        if not self._ways[size][gap]:
            return
        if not size:
            yield ()
            return
        candidates = np.arange(-(-gap // size), min(gap, max_length) + 1)
        is_feasible = (self._ways[1][candidates] > 0) & (
            self._ways[size - 1][gap - candidates] > 0
        )
        for first in candidates[is_feasible].tolist():
            for rest in self._complements(gap - first, size - 1, first):
                yield (first, *rest)

    def _consume(self, length: int, n_chunks: int) -> None:
        self.counts[length] -= n_chunks
        if self.counts[length]:
            return
        # Subtract the tuples containing this exhausted length, counted by the positions it takes.
        for size in range(1, MAX_COMPLEMENT + 1):
            for occurrences in range(1, min(size, self._capacity // length) + 1):
                remainder_ways = self._ways[size - occurrences][: -occurrences * length]
                self._ways[size][occurrences * length :] -= (
                    math.comb(size, occurrences) * remainder_ways
                )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each chunk, longest first, to the fullest sequence with enough free space."""
    bins: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(bins, (length,))
            is_new_bin = best_index == len(bins)
            gap, (lengths, repeats) = (
                (capacity, ((), remaining)) if is_new_bin else bins.pop(best_index)
            )
            per_bin = min(remaining, gap // length)
            n_bins = min(repeats, remaining // per_bin)
            insort(
                bins,
                (
                    gap - per_bin * length,
                    PackingPattern(lengths + (length,) * per_bin, n_bins),
                ),
            )
            if n_bins < repeats and not is_new_bin:
                insort(bins, (gap, PackingPattern(lengths, repeats - n_bins)))
            remaining -= n_bins * per_bin
    return [pattern for _, pattern in bins]
