"""Candidate generation: among excerpts with a line in common, find earlier ones that could share a whole passage.

Comparing all pairs is quadratic in the number of excerpts. The bounds here prune only pairs that cannot
produce a passage containing a word not yet removed, so pruning does not change which words are removed.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.arrays import (
    sizes_to_offsets,
    flag_run_starts,
    flag_merged_interval_starts,
    search_sorted_indices,
    concat_ranges,
    offsets_to_row_indices,
    get_run_start_indices,
    find_true_runs,
)

_MAX_CELLS_PER_BATCH = 2**19


class ExcerptIndex:
    """An inverted index from shingles to excerpts, which are ordered by ``doc_ids``.

    A passage has at least ``width`` shingles, starts and ends with shared shingles, and is covered by windows of
    that width that each contain at least ``min_shared`` shared shingles.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        width: int,
        min_shared: int,
    ):
        self._bounds = offsets
        self._size = len(doc_ids)
        self._width = width
        self._needed = min_shared
        order = np.argsort(tokens, kind="stable")
        rows = offsets_to_row_indices(offsets)[order]
        is_run_start = flag_run_starts(tokens[order])
        base_keys = np.cumsum(is_run_start) * len(doc_ids)
        is_distinct = is_run_start | flag_run_starts(rows)
        self._postings = (base_keys + rows)[is_distinct]
        ranks = np.cumsum(is_distinct)
        # Per shingle: the base key of its posting list, and the number of its postings in earlier documents.
        self._bases = np.empty_like(order)
        self._earlier = np.empty_like(order)
        self._bases[order] = base_keys
        self._earlier[order] = (
            ranks[get_run_start_indices(is_run_start | flag_run_starts(doc_ids[rows]))]
            - ranks[get_run_start_indices(is_run_start)]
        )

    def hopeful(self) -> np.ndarray:
        """Return the candidate excerpts: those that could share a passage with the union of all earlier ones."""
        return np.unique(self._reach(self._earlier > 0, self._bounds)[0])

    def sources(self, row: int, keep_mask: np.ndarray) -> Iterator[int]:
        """Yield, in order, the earlier excerpts that could cause a word in ``keep_mask`` to be removed.

        The caller clears the mask in place for the words it removes.
        """
        row_slice = slice(*self._bounds[row : row + 2])
        base_keys = self._bases[row_slice]
        earlier_counts = self._earlier[row_slice]
        extra_words = len(keep_mask) - len(base_keys)
        spans = list(
            zip(*self._reach(earlier_counts > 0, np.array([0, len(base_keys)]))[1:])
        )
        probe_mask = np.zeros(len(base_keys), bool)
        for start, end in spans:
            for run_start, run_end in zip(
                *find_true_runs(keep_mask[start : end + extra_words])
            ):
                gap = start + max(run_start - extra_words, 0), min(start + run_end, end)
                probe_mask[self._probes(earlier_counts, start, end, *gap)] = True
        keys, first_indices = np.unique(base_keys[probe_mask], return_index=True)
        posting_indices = concat_ranges(
            np.searchsorted(self._postings, keys),
            earlier_counts[probe_mask][first_indices],
        )
        pending = np.unique(self._postings[posting_indices] % self._size)
        batch_size = 1
        while len(pending) and any(
            keep_mask[start : end + extra_words].any() for start, end in spans
        ):
            batch_size = min(4 * batch_size, 1 + _MAX_CELLS_PER_BATCH // len(base_keys))
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            is_shared = (
                search_sorted_indices(
                    self._postings, (base_keys[:, None] + batch).ravel()
                )
                >= 0
            ).reshape(len(base_keys), -1)
            rows, starts, ends = self._reach(
                is_shared.T.ravel(), np.arange(len(batch) + 1) * len(base_keys)
            )
            keep_prefix_sums = sizes_to_offsets(keep_mask)
            for span in np.flatnonzero(
                keep_prefix_sums[ends + extra_words] > keep_prefix_sums[starts]
            ):
                if keep_mask[starts[span] : ends[span] + extra_words].any():
                    yield batch[rows[span]]

    def _probes(
        self,
        earlier_counts: np.ndarray,
        start: int,
        end: int,
        gap_start: int,
        gap_end: int,
    ) -> np.ndarray:
        """Return probe shingles: any passage in ``start:end`` that overlaps ``gap_start:gap_end`` shares at least one.

        Such a passage starts before the gap ends, ends after the gap starts, cannot fit in a range shorter than a
        window, and has a window overlapping the gap with only a few unshared shingles. Each condition gives a valid
        probe set, and the one with the fewest postings is used.
        """
        width = self._width
        positions = np.arange(start, end)
        max_misses = self._width - self._needed
        prefix_sums = sizes_to_offsets(earlier_counts[start:end])
        densest_start = (
            start
            + (
                prefix_sums[width - 1 :] - prefix_sums[: len(prefix_sums) - width + 1]
            ).argmax()
        )
        window_starts = np.arange(
            max(gap_start - width + 1, 0), min(gap_end, len(earlier_counts) - width + 1)
        )
        windows = sliding_window_view(earlier_counts, width)[window_starts]
        is_feasible = np.count_nonzero(windows, axis=1) >= self._needed
        rarest = (
            window_starts[is_feasible, None]
            + np.argsort(windows[is_feasible], kind="stable")[:, : max_misses + 1]
        )
        outside_densest = positions[
            (positions < densest_start) | (positions >= densest_start + width - 1)
        ]
        probe_sets = (
            positions[positions < gap_end],
            positions[positions >= gap_start],
            outside_densest,
            np.unique(rarest),
        )
        return min(probe_sets, key=lambda probes: earlier_counts[probes].sum())

    def _reach(
        self, is_shared: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, start and end of every range that could contain a passage, given the shared shingles."""
        width = self._width
        prefix_sums = sizes_to_offsets(is_shared)
        hits = np.flatnonzero(is_shared)
        starts = np.flatnonzero(
            prefix_sums[width:] - prefix_sums[:-width] >= self._needed
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        within_row = starts + width <= offsets[rows + 1]
        starts = starts[within_row]
        rows = rows[within_row]
        is_span_start = flag_merged_interval_starts(
            flag_run_starts(rows), starts, starts + width
        )
        span_starts = hits[prefix_sums[starts[is_span_start]]]
        span_ends = (
            hits[prefix_sums[starts[np.roll(is_span_start, -1)] + width] - 1] + 1
        )
        is_long_enough = span_ends - span_starts >= width
        rows = rows[is_span_start][is_long_enough]
        return (
            rows,
            span_starts[is_long_enough] - offsets[rows],
            span_ends[is_long_enough] - offsets[rows],
        )
