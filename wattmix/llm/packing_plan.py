"""Plan which piece lengths to pack into each sequence, using exact-complement hashing.

Planning needs only the length histogram, so its cost scales with sequence capacity rather than
corpus size. Each pattern is applied in bulk, as many times as the remaining counts allow.
"""

import bisect
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_PARTS = 3


class PackingPattern(NamedTuple):
    """Piece counts by length (``pieces``) and the number of ``sequences`` with that layout."""

    pieces: Counter[int]
    sequences: int


class _PiecePool:
    """The unassigned pieces, with a subset-sum index over combinations of up to three pieces.

    ``_ways[k][s]`` is the number of ways to choose k pieces whose lengths sum to s. A combination
    uses at most three pieces, so at most three of each length are indexed.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_PARTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Add ``delta`` pieces of the given length, or remove them if ``delta`` is negative."""
        indexed_before = min(self.counts[length], _MAX_PARTS)
        self.counts[length] += delta
        indexed_delta = min(self.counts[length], _MAX_PARTS) - indexed_before
        for _ in range(indexed_delta):
            for num_parts in range(_MAX_PARTS, 0, -1):
                self._ways[num_parts, length:] += self._ways[num_parts - 1, :-length]
        for _ in range(-indexed_delta):
            for num_parts in range(1, _MAX_PARTS + 1):
                self._ways[num_parts, length:] -= self._ways[num_parts - 1, :-length]

    def longest(self, max_length: int) -> int:
        """Return the longest available length up to ``max_length``, or 0 if there is none."""
        available = np.flatnonzero(self.counts[: max_length + 1])
        return int(available[-1]) if len(available) else 0

    def _pick(self, num_parts: int, gap: int) -> list[int]:
        """Return ``num_parts`` available lengths summing to ``gap`` (preferring common ones), or []."""
        if not self._ways[num_parts, gap]:
            return []
        if num_parts == 1:
            return [gap]
        # Choose the shortest part first. Short pieces fit most gaps, so save them for last.
        shortest_lengths = np.arange(1, gap // num_parts + 1)
        usable_counts = self.counts[shortest_lengths] * (
            self._ways[num_parts - 1, gap - shortest_lengths] > 0
        )
        if num_parts == 2:
            usable_counts = np.minimum(
                usable_counts, self.counts[gap - shortest_lengths]
            )
        candidates = shortest_lengths[usable_counts > 0]
        for length in candidates[
            np.argsort(
                -(usable_counts * shortest_lengths)[usable_counts > 0], kind="stable"
            )
        ].tolist():
            self.change(length, -1)
            rest = self._pick(num_parts - 1, gap - length)
            self.change(length, 1)
            if rest:
                return [length, *rest]
        return []

    def complement(self, gap: int) -> list[int]:
        """Return the fewest available lengths (at most three) that sum to ``gap``, or []."""
        combinations = (
            self._pick(num_parts, gap) for num_parts in range(1, _MAX_PARTS + 1)
        )
        return next(filter(None, combinations), [])


def _fill_exactly(
    pool: _PiecePool, first_length: int, capacity: int
) -> Counter[int] | None:
    """Greedily add the longest fit until an exact complement fills the sequence; None on failure."""
    selected: Counter[int] = Counter()
    gap, lengths = capacity, [first_length]
    while lengths:
        for length in lengths:
            pool.change(length, -1)
        selected.update(lengths)
        gap -= sum(lengths)
        longest = pool.longest(gap)
        lengths = (pool.complement(gap) or [longest]) if longest else []
    for length, count in selected.items():
        pool.change(length, count)
    return None if gap else selected


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing identical sequences in batches."""
    patterns_by_gap: defaultdict[int, list[PackingPattern]] = defaultdict(list)
    gaps: list[int] = []

    def add_pattern(pattern: PackingPattern, gap: int) -> None:
        if pattern.sequences:
            patterns_by_gap[gap].append(pattern)
            bisect.insort(gaps, gap)

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit_idx = bisect.bisect_left(gaps, length)
            is_new = best_fit_idx == len(gaps)
            gap = capacity if is_new else gaps.pop(best_fit_idx)
            piece_counts, num_sequences = (
                PackingPattern(Counter(), remaining)
                if is_new
                else patterns_by_gap[gap].pop()
            )
            per_sequence = min(gap // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            add_pattern(
                PackingPattern(
                    piece_counts + Counter({length: per_sequence}), num_filled
                ),
                gap - per_sequence * length,
            )
            if not is_new:
                add_pattern(
                    PackingPattern(piece_counts, num_sequences - num_filled), gap
                )
            remaining -= num_filled * per_sequence
    return [
        pattern for gap in sorted(patterns_by_gap) for pattern in patterns_by_gap[gap]
    ]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every piece once: exact fits first, then best fit for the rest."""
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must hold from 1 to {capacity} ids")
    pool = _PiecePool(counts, capacity)
    full_patterns: list[PackingPattern] = []
    residual: dict[int, int] = {}
    while first_length := pool.longest(capacity):
        piece_counts = _fill_exactly(pool, first_length, capacity)
        if piece_counts is None:
            residual[first_length] = int(pool.counts[first_length])
            pool.change(first_length, -residual[first_length])
            continue
        num_sequences = min(
            int(pool.counts[length]) // per_sequence
            for length, per_sequence in piece_counts.items()
        )
        for length, per_sequence in piece_counts.items():
            pool.change(length, -per_sequence * num_sequences)
        full_patterns.append(PackingPattern(piece_counts, num_sequences))
    return full_patterns + _best_fit_decreasing(residual, capacity)
