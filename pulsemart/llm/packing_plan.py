"""Bin packing of piece lengths into sequences: exact fits first, then best-fit decreasing for the rest.

The plan is built from the piece count per length. Its size and cost depend on the
sequence capacity, not on the size of the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

_MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A layout shared by ``copies`` sequences, given as ordered ``runs`` of (piece length, piece count)."""

    runs: tuple[tuple[int, int], ...]
    copies: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that exactly cover ``counts``, the number of pieces of each length from 1 to ``capacity``.

    In descending length order, each piece is combined with one, two or three others (fewest first) that fill the
    sequence exactly, as many times as the counts allow. The remaining pieces are packed by best-fit decreasing.
    When short pieces are scarce, using them in pairs and triples can leave larger gaps later, so plans that
    use them more sparingly are also evaluated and are chosen if they need fewer sequences.
    """
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens")
    return min(_candidate_plans(counts, capacity), key=sequence_count)


def sequence_count(patterns: list[PackingPattern]) -> int:
    """Return the total number of sequences that the patterns produce."""
    return sum(pattern.copies for pattern in patterns)


def _candidate_plans(
    counts: Mapping[int, int], capacity: int
) -> Iterator[list[PackingPattern]]:
    long_lengths = sorted(
        (length for length in counts if 2 * length > capacity), reverse=True
    )
    short_lengths = sorted(counts.keys() - long_lengths, reverse=True)
    for max_long_complement_size in range(_MAX_COMPLEMENT_PIECES, 0, -1):
        inventory = _PieceInventory(counts)
        exact_patterns = []
        for lengths, max_complement_size in (
            (long_lengths, max_long_complement_size),
            (short_lengths, _MAX_COMPLEMENT_PIECES),
        ):
            exact_patterns += inventory.fill_exactly(
                lengths, capacity, max_complement_size
            )
            yield exact_patterns + _best_fit_decreasing(inventory.left, capacity)


class _PieceInventory:
    """Counts of unassigned pieces, indexed by the sums of one, two and three lengths.

    For each sum, the index stores the shortest length of each combination. Entries are built lazily and pruned
    as lengths run out. Even splits are tried first, which saves short pieces for small gaps.
    """

    def __init__(self, counts: Mapping[int, int]):
        self.left = Counter(counts)
        self._shortest_members: dict[tuple[int, int], deque[int]] = {}

    def fill_exactly(
        self, lengths: list[int], capacity: int, max_complement_size: int
    ) -> list[PackingPattern]:
        """Remove and return all exact fits of one piece from ``lengths`` and up to ``max_complement_size`` others."""
        patterns = []
        for length in lengths:
            while self.left[length] and (
                pattern := self._completed(
                    length, capacity - length, max_complement_size
                )
            ):
                self.left.subtract(
                    {
                        piece_length: repeats * pattern.copies
                        for piece_length, repeats in pattern.runs
                    }
                )
                patterns.append(pattern)
        return patterns

    def _completed(
        self, length: int, gap: int, max_complement_size: int
    ) -> PackingPattern | None:
        complements = (
            chain.from_iterable(
                self._summing_to(gap, size + 1) for size in range(max_complement_size)
            )
            if gap
            else [()]
        )
        for complement in complements:
            required_counts = Counter([length, *complement])
            if copies := min(
                self.left[piece_length] // repeats
                for piece_length, repeats in required_counts.items()
            ):
                return PackingPattern(tuple(required_counts.items()), copies)
        return None

    def _summing_to(self, total: int, size: int) -> Iterator[tuple[int, ...]]:
        if size == 1:
            if self.left.get(total):
                yield (total,)
            return
        if (total, size) not in self._shortest_members:
            self._shortest_members[total, size] = deque(
                filter(self.left.get, range(total // size, 0, -1))
            )
        candidates = self._shortest_members[total, size]
        while candidates and not (
            self.left[candidates[0]]
            and any(self._summing_to(total - candidates[0], size - 1))
        ):
            candidates.popleft()
        for length in filter(self.left.get, candidates):
            yield from (
                (*other_lengths, length)
                for other_lengths in self._summing_to(total - length, size - 1)
            )


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces by best-fit decreasing, updating the sequences that share a pattern in bulk."""
    patterns_by_gap: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_index = bisect_left(patterns_by_gap, (length,))
            gap, (runs, copies) = (
                patterns_by_gap.pop(best_index)
                if best_index < len(patterns_by_gap)
                else (capacity, ((), remaining))
            )
            repeats = min(gap // length, remaining)
            n_filled = min(copies, remaining // repeats)
            insort(
                patterns_by_gap,
                (
                    gap - repeats * length,
                    PackingPattern((*runs, (length, repeats)), n_filled),
                ),
            )
            if runs and n_filled < copies:
                insort(patterns_by_gap, (gap, PackingPattern(runs, copies - n_filled)))
            remaining -= repeats * n_filled
    return [pattern for _, pattern in patterns_by_gap]
