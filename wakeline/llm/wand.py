"""Block-max WAND (Ding and Suel, 2011) with a fixed threshold, vectorized across queries."""

import numpy as np

from wakeline.llm.batches import run_starts, expand_runs

POSTINGS_PER_BLOCK = 8
_LOW_32_MASK = (1 << 32) - 1
_NO_ENTRY = (1 << 31) - 1


def pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack two integers into a long that sorts by `high`, then `low`."""
    return high << 32 | low


def unpack_pair(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split values from `pack_pair` into their high and low parts."""
    return pairs >> 32, pairs & _LOW_32_MASK


class BlockMaxIndex:
    """Inverted index of integer impact scores that stores the maximum impact per posting list and per block."""

    def __init__(
        self,
        term_count: int,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
    ):
        # End each posting list with a sentinel so that cursors cannot advance past it.
        keys = np.concatenate(
            [pack_pair(terms, entries), pack_pair(np.arange(term_count), _NO_ENTRY)]
        )
        by_term = np.argsort(keys)
        self._keys = keys[by_term]
        self._impacts = np.append(impacts, np.zeros(term_count, np.int64))[by_term]
        terms, entries = unpack_pair(self._keys)
        self._list_starts = run_starts(terms)

        block_starts = np.flatnonzero(
            (np.arange(len(keys)) - self._list_starts[terms]) % POSTINGS_PER_BLOCK == 0
        )
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last_keys = np.maximum.reduceat(self._keys, block_starts)

        # A cursor identifies its posting by rank in entry order, so sorting cursors orders them by entry.
        by_entry = np.argsort(entries, kind="stable")
        self._ranks = np.argsort(by_entry)
        self._live_ranks = len(impacts)
        self._term_at = terms[by_entry]
        self._entry_at = entries[by_entry]
        self._list_maximum_at = np.maximum.reduceat(self._impacts, self._list_starts)[
            self._term_at
        ]

    def _cursors(self, queries: np.ndarray, postings: np.ndarray) -> np.ndarray:
        ranks = self._ranks[postings]
        return pack_pair(queries, ranks)[ranks < self._live_ranks]

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, entry) pairs whose shared terms' total impact reaches `threshold`, which must be positive.

        `queries` and `terms` list each query's distinct terms. Each iteration advances every query past one pivot.
        """
        cursors = self._cursors(queries, self._list_starts[terms])
        hits = [np.empty(0, np.int64)]
        while len(cursors):
            cursors, new_hits = self._step(np.sort(cursors), threshold)
            hits.append(new_hits)
        return unpack_pair(np.sort(np.concatenate(hits)))

    def _step(
        self, cursors: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        queries, ranks = unpack_pair(cursors)
        entries = self._entry_at[ranks]
        starts = run_starts(queries)
        ends = np.append(starts[1:], len(cursors))

        # The pivot is the first entry where the cumulative list maxima reach the threshold. A query with none is done.
        maxima = self._list_maximum_at[ranks]
        cumulative_maxima = np.cumsum(maxima)
        pivot_idx = np.searchsorted(
            cumulative_maxima, cumulative_maxima[starts] - maxima[starts] + threshold
        )
        has_pivot = pivot_idx < ends
        pivots = np.where(has_pivot, entries.take(pivot_idx, mode="clip"), _NO_ENTRY)
        is_past_pivot = entries > np.repeat(pivots, ends - starts)
        num_leading = (
            ends - starts - np.add.reduceat(is_past_pivot, starts, dtype=np.int64)
        )
        starts = starts[has_pivot]
        ends = ends[has_pivot]
        pivots = pivots[has_pivot]
        num_leading = num_leading[has_pivot]
        query_idx, offset = expand_runs(num_leading)
        group_starts = np.flatnonzero(offset == 0)
        terms = self._term_at[ranks[starts[query_idx] + offset]]

        # Score a pivot only if its block-max upper bound reaches the threshold.
        pivot_keys = pack_pair(terms, pivots[query_idx])
        blocks = np.searchsorted(self._block_last_keys, pivot_keys)
        is_candidate = (
            np.add.reduceat(self._block_maxima[blocks], group_starts) >= threshold
        )
        scored = np.flatnonzero(is_candidate[query_idx])
        postings = np.searchsorted(self._keys, pivot_keys[scored])
        term_scores = self._impacts[postings] * (
            self._keys[postings] == pivot_keys[scored]
        )
        is_hit = np.bincount(query_idx[scored], term_scores, len(pivots)) >= threshold

        # Otherwise skip ahead: nothing can match until one of those blocks ends or the next list's cursor is reached.
        block_ends = np.minimum.reduceat(
            self._block_last_keys[blocks] & _LOW_32_MASK, group_starts
        )
        next_entries = np.where(
            starts + num_leading < ends,
            entries.take(starts + num_leading, mode="clip"),
            _NO_ENTRY,
        )
        targets = np.where(
            is_candidate, pivots + 1, np.minimum(block_ends + 1, next_entries)
        )
        advanced = self._cursors(
            queries[starts][query_idx],
            np.searchsorted(self._keys, pack_pair(terms, targets[query_idx])),
        )
        return (
            np.concatenate([cursors[is_past_pivot], advanced]),
            pack_pair(queries[starts], pivots)[is_hit],
        )
