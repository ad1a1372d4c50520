"""An inverted index that uses block-max WAND to find all items scoring at or above a threshold.

The traversal follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011),
with a fixed threshold in place of the k-th best score. All queries in a batch advance in lockstep, so
each step is a few vectorized operations over their cursors.
"""

import numpy as np

from tillcast.llm.arrays import (
    flag_run_starts,
    search_sorted_indices,
    concat_ranges,
    get_run_start_indices,
)

_FILTER_BITS = 20


class BlockMaxIndex:
    """Postings of (term hash, item ID, integer weight), with the maximum weight per term and per block."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = 32,
    ):
        order = np.lexsort((items, terms))
        terms = terms[order]
        self._items = items[order]
        self._weights = weights[order]
        term_starts = np.flatnonzero(flag_run_starts(terms))
        self._terms = terms[term_starts]
        self._term_bounds = np.append(term_starts, len(terms))
        self._term_max = np.maximum.reduceat(self._weights, term_starts)
        self._no_item = int(items.max(initial=0)) + 1
        # A sorted composite (term, item) key per posting lets one binary search advance the cursors of all terms.
        self._keys = (
            np.cumsum(flag_run_starts(terms)) - 1
        ) * self._no_item + self._items
        is_block_start = concat_ranges(0, np.diff(self._term_bounds)) % block_size == 0
        self._block_max = np.append(
            np.maximum.reduceat(self._weights, np.flatnonzero(is_block_start)), 0
        )
        self._block_last = np.append(
            self._keys[np.roll(is_block_start, -1)], np.iinfo(np.int64).max
        )
        self._may_hold = np.zeros(2**_FILTER_BITS, bool)
        self._may_hold[_hash_to_filter_slots(self._terms)] = True

    def term_numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes found in the index and their term IDs."""
        candidates = np.flatnonzero(self._may_hold.take(_hash_to_filter_slots(hashes)))
        term_ids = search_sorted_indices(self._terms, hashes[candidates])
        return candidates[term_ids >= 0], term_ids[term_ids >= 0]

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, item, score) rows where the summed weight of a query's distinct terms reaches ``threshold``.

        ``queries`` and ``terms`` are parallel arrays of query IDs and term IDs. ``threshold`` must be positive.
        """
        pairs = np.sort(queries << 32 | terms)
        pairs = pairs[flag_run_starts(pairs)]
        queries, terms = pairs >> 32, pairs & (2**32 - 1)
        cursors = self._term_bounds[terms]
        hits = [np.empty((0, 3), np.int64)]
        while len(cursors):
            order = np.argsort(
                queries * self._no_item + self._items[cursors], kind="stable"
            )
            pivots = self._pivots(
                queries[order], terms[order], cursors[order], threshold
            )
            order = order[pivots < self._no_item]
            pivots = pivots[pivots < self._no_item]
            queries = queries[order]
            terms = terms[order]
            cursors = cursors[order]
            hits.append(self._visit(queries, terms, cursors, pivots, threshold))
            is_active = cursors < self._term_bounds[terms + 1]
            queries = queries[is_active]
            terms = terms[is_active]
            cursors = cursors[is_active]
        return np.concatenate(hits)

    def score(self, hashes: np.ndarray, item: int) -> int:
        """Return the score of one item for a query with the given term hashes."""
        postings = search_sorted_indices(
            self._keys, np.unique(self.term_numbers(hashes)[1]) * self._no_item + item
        )
        return int(self._weights[postings[postings >= 0]].sum())

    def _pivots(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        cursors: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Return the query's pivot for each cursor: the first item whose score upper bound reaches the threshold."""
        is_query_start = flag_run_starts(queries)
        max_weights = self._term_max[terms]
        upper_bounds = np.cumsum(max_weights)
        upper_bounds -= (upper_bounds - max_weights)[
            get_run_start_indices(is_query_start)
        ]
        candidates = np.where(
            upper_bounds >= threshold, self._items[cursors], self._no_item
        )
        return np.minimum.reduceat(candidates, np.flatnonzero(is_query_start))[
            np.cumsum(is_query_start) - 1
        ]

    def _visit(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        cursors: np.ndarray,
        pivots: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Score the pivots that survive block-max pruning and advance the cursors in place."""
        is_query_start = flag_run_starts(queries)
        query_starts = np.flatnonzero(is_query_start)
        query_indices = np.cumsum(is_query_start) - 1
        items = self._items[cursors]
        base_keys = terms * self._no_item
        up_to_pivot = items <= pivots
        blocks = np.searchsorted(self._block_last, base_keys + pivots)
        block_ends = np.minimum(self._block_last[blocks] - base_keys, self._no_item)
        upper_bounds = self._block_max[blocks] * (
            up_to_pivot & (block_ends < self._no_item)
        )
        is_candidate = (np.add.reduceat(upper_bounds, query_starts) >= threshold)[
            query_indices
        ]

        to_score = np.flatnonzero(is_candidate & up_to_pivot)
        postings = search_sorted_indices(self._keys, (base_keys + pivots)[to_score])
        scores = np.zeros(len(query_starts), np.int64)
        np.add.at(
            scores, query_indices[to_score], self._weights[postings] * (postings >= 0)
        )

        # If the block-max bound is below the threshold, no item can match until a block ends or the next term's
        # cursor is reached, so skip ahead.
        skip_to = np.minimum.reduceat(
            np.where(up_to_pivot, block_ends + 1, items), query_starts
        )[query_indices]
        cursors[up_to_pivot] = np.searchsorted(
            self._keys,
            (base_keys + np.where(is_candidate, pivots + 1, skip_to))[up_to_pivot],
        )
        return np.column_stack((queries[query_starts], pivots[query_starts], scores))[
            scores >= threshold
        ]


def _hash_to_filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
