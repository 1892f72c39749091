"""Block-max WAND (Ding and Suel, 2011) with a fixed threshold, vectorized over the cursors of a batch of queries."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from pulsemart.llm.texts import offsets_to_segment_ids

BLOCK_POSTINGS = 16

# Upper bounds are summed in a different order than scores, so rounding could otherwise push a bound below its score.
_SCORE_TOLERANCE = 1e-6


class Hits(NamedTuple):
    """The (query, entry) pairs that meet the threshold, and the number of pairs scored during the search."""

    query: np.ndarray
    entry: np.ndarray
    score: np.ndarray
    n_scored: int


class InvertedIndex:
    """Inverted index of (term, entry, weight) postings. An entry's score is the total weight of its matching terms.

    Each posting is keyed by ``term_id * _stride + entry_id``, so a single binary search can advance any
    cursor. Every posting list ends with a sentinel for the entry ``_end``, which marks a cursor as exhausted.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entry_ids: np.ndarray,
        weight: np.ndarray,
        block_size: int = BLOCK_POSTINGS,
    ):
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)
        self._end = int(entry_ids.max(initial=0)) + 1
        self._stride = self._end + 1
        list_keys = np.arange(len(vocabulary)) * self._stride
        keys = np.concatenate(
            [term_ids * self._stride + entry_ids, list_keys + self._end]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._weights = np.concatenate([weight, np.zeros(len(vocabulary))])[order]

        list_starts = np.searchsorted(self._keys, list_keys)
        self._list_heads = self._keys[list_starts]
        self._list_max = np.maximum.reduceat(self._weights, list_starts)
        list_positions = np.arange(len(keys)) - list_starts[self._keys // self._stride]
        block_starts = np.flatnonzero(list_positions % block_size == 0)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)
        self._block_max = np.maximum.reduceat(self._weights, block_starts)

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the ID of each term, or -1 for out-of-vocabulary terms."""
        return self._vocabulary.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, query_term_ids: np.ndarray, threshold: float
    ) -> Hits:
        """Return all entries scoring at least ``threshold`` (must be > 0). Queries are (query ID, term ID) pairs."""
        query_ids, term_ids = np.divmod(
            _deduplicate_sorted(query_ids * len(self._vocabulary) + query_term_ids),
            len(self._vocabulary),
        )
        entry_ids = self._list_heads[term_ids] % self._stride
        hit_batches = [(query_ids[:0], entry_ids[:0], np.zeros(0))]
        n_scored = 0
        while len(query_ids):
            query_ids, term_ids, entry_ids, pivots = self._with_pivots(
                query_ids, term_ids, entry_ids, threshold
            )
            run_starts, run_ids = _find_runs(query_ids)

            # The blocks that would contain the pivot give an upper bound on the score of every entry before ``skip_to``.
            pivot_cursors = np.flatnonzero(entry_ids <= pivots[run_ids])
            pivot_keys = (
                term_ids[pivot_cursors] * self._stride + pivots[run_ids[pivot_cursors]]
            )
            block_ids = np.searchsorted(self._block_last, pivot_keys)
            is_candidate = (
                np.bincount(
                    run_ids[pivot_cursors], self._block_max[block_ids], len(run_starts)
                )
                >= threshold - _SCORE_TOLERANCE
            )
            skip_limits = entry_ids.copy()
            skip_limits[pivot_cursors] = np.minimum(
                self._block_last[block_ids] % self._stride + 1, self._end
            )
            skip_to = np.minimum.reduceat(skip_limits, run_starts)

            needs_scoring = is_candidate[run_ids[pivot_cursors]]
            posting_indices = np.searchsorted(self._keys, pivot_keys[needs_scoring])
            matched_weights = self._weights[posting_indices] * (
                self._keys[posting_indices] == pivot_keys[needs_scoring]
            )
            scores = np.bincount(
                run_ids[pivot_cursors[needs_scoring]], matched_weights, len(run_starts)
            )
            is_hit = scores >= threshold
            hit_batches.append(
                (query_ids[run_starts[is_hit]], pivots[is_hit], scores[is_hit])
            )
            n_scored += int(is_candidate.sum())

            next_entry_ids = np.where(is_candidate, pivots + 1, skip_to)[
                run_ids[pivot_cursors]
            ]
            entry_ids[pivot_cursors] = (
                self._keys[
                    np.searchsorted(
                        self._keys,
                        term_ids[pivot_cursors] * self._stride + next_entry_ids,
                    )
                ]
                % self._stride
            )
            is_active = entry_ids < self._end
            query_ids = query_ids[is_active]
            term_ids = term_ids[is_active]
            entry_ids = entry_ids[is_active]
        return Hits(*map(np.concatenate, zip(*hit_batches)), n_scored)

    def _with_pivots(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        entry_ids: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, ...]:
        """Return the sorted cursors and each query's pivot, dropping queries that have no pivot.

        The pivot is the first entry whose score upper bound meets the threshold.
        """
        order = np.argsort(query_ids * self._stride + entry_ids)
        query_ids = query_ids[order]
        term_ids = term_ids[order]
        entry_ids = entry_ids[order]
        run_starts, run_ids = _find_runs(query_ids)
        upper_bounds = self._list_max[term_ids]
        cumulative_bounds = np.cumsum(upper_bounds)
        meets_threshold = (
            cumulative_bounds - (cumulative_bounds - upper_bounds)[run_starts][run_ids]
            >= threshold - _SCORE_TOLERANCE
        )
        pivots = np.minimum.reduceat(
            np.where(meets_threshold, entry_ids, self._end), run_starts
        )
        has_pivot = (pivots < self._end)[run_ids]
        return (
            query_ids[has_pivot],
            term_ids[has_pivot],
            entry_ids[has_pivot],
            pivots[pivots < self._end],
        )


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal values and the run ID of each value."""
    run_starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return run_starts, offsets_to_segment_ids(np.append(run_starts, len(sorted_values)))


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]
