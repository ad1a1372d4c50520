"""Suffix array and longest common prefix (LCP) array of one shard, built by induced sorting in external memory.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A suffix is
*S-type* if it sorts before the next suffix and *L-type* otherwise; an S-type suffix that follows an L-type one
is a leftmost S-type (*LMS*) suffix, or valley. Given the sorted LMS suffixes, an ascending pass through a priority
queue induces the order of the L-type suffixes, and a descending pass that of the S-type suffixes. The LMS suffixes
are sorted by naming the LMS substrings and recursing on the names, which form a text at most half as long.

Each queue entry packs a position and its LCP with the previous entry in its bucket. At the byte level, the
LCP is induced from range minima over the inducing entries. It is computed directly from the text only for
LMS suffixes and at batch boundaries. Recursive levels return only the order, without LCPs.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.arrays import (
    sizes_to_offsets,
    flag_run_starts,
    flag_duplicate_runs,
    radix_argsort,
    concat_ranges,
    sum_rows,
    get_run_start_indices,
)
from tillcast.llm.spill import SpillQueue, Workspace

MAX_BYTES = 2**31 - 1
_UNKNOWN_LCP = 2**16 - 1
_COMPARE_BATCH_SIZE = 2**20

# Suffix positions, and the LCP of each suffix with the previous one.
SuffixBatch = tuple[np.ndarray, np.ndarray]


def iter_sorted_suffixes(
    padded_text: np.ndarray, max_lcp: int, workspace: Workspace
) -> Iterator[SuffixBatch]:
    """Yield batches of a text's suffixes in descending order, with LCPs capped at ``max_lcp``.

    ``padded_text`` is the text's bytes followed by ``max_lcp`` arbitrary bytes.
    """
    size = len(padded_text) - max_lcp
    if size > MAX_BYTES or not 0 < max_lcp < _UNKNOWN_LCP:
        raise ValueError(
            f"Cannot sort {size} bytes with common prefixes of up to {max_lcp}"
        )
    return (
        _RecursionLevel(
            padded_text[:size],
            256,
            workspace,
            sliding_window_view(padded_text, max_lcp),
        ).sort()
        if size
        else iter(())
    )


class _RecursionLevel:
    """One level of the recursion. Only the byte level has ``windows``, which are used to compare suffixes."""

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        workspace: Workspace,
        windows: np.ndarray | None = None,
    ):
        self.text = text
        self.alphabet = alphabet_size
        self.space = workspace
        self.windows = windows

    def sort(self) -> Iterator[SuffixBatch]:
        lms_positions = self._valleys()
        if len(lms_positions) > 1:
            lms_positions = self._in_order(lms_positions)
        return self._induce(lms_positions, with_prefixes=self.windows is not None)

    def _valleys(self) -> np.ndarray:
        """Return the LMS positions: the starts of runs of equal symbols with a greater symbol on both sides."""
        lms_positions = self.space.array(len(self.text) // 2, np.int32)
        count = 0
        last_run_start = np.empty(0, np.int64)
        for page in self.space.pages(len(self.text) - 1):
            run_starts = np.append(
                last_run_start,
                page.start + 1 + np.flatnonzero(self.text[page] != self.text[1:][page]),
            )
            is_descent = self.text[run_starts] < self.text[run_starts - 1]
            page_lms = run_starts[:-1][is_descent[:-1] & ~is_descent[1:]]
            lms_positions[count : count + len(page_lms)] = page_lms
            count = count + len(page_lms)
            last_run_start = run_starts[-1:]
        return lms_positions[:count]

    def _in_order(self, lms_positions: np.ndarray) -> np.ndarray:
        """Sort the LMS positions by their suffixes."""
        names, all_distinct = self._name_substrings(lms_positions)
        sorted_lms = self.space.array(len(lms_positions), np.int32)
        if all_distinct:
            for page in self.space.pages(len(lms_positions)):
                sorted_lms[names[page]] = lms_positions[page]
            return sorted_lms
        end = len(lms_positions)
        for lms_indices, _ in _RecursionLevel(
            names, len(lms_positions), self.space
        ).sort():
            sorted_lms[end - len(lms_indices) : end] = lms_positions[lms_indices[::-1]]
            end -= len(lms_indices)
        return sorted_lms

    def _name_substrings(self, lms_positions: np.ndarray) -> tuple[np.ndarray, bool]:
        """Name each LMS substring by its highest rank. Return the names and whether they are all distinct."""
        position_to_index = self.space.array(len(self.text) // 2 + 1, np.int32)
        for page in self.space.pages(len(lms_positions)):
            position_to_index[lms_positions[page] >> 1] = np.arange(
                page.start, page.stop
            )
        names = self.space.array(len(lms_positions), np.int32)
        all_distinct = True
        prev_index = rank = name = len(lms_positions) - 1
        batches = (
            positions
            for positions, _ in self._induce(lms_positions, with_prefixes=False)
        )
        for positions in _coalesce_batches(batches, self.space.page):
            lms_indices = position_to_index[positions >> 1]
            lms_indices = np.append(
                prev_index, lms_indices[lms_positions[lms_indices] == positions]
            )
            is_equal = self._same_substrings(lms_positions, lms_indices)
            batch_names = np.minimum.accumulate(
                np.append(
                    name, np.where(is_equal, name, rank - np.arange(len(is_equal)))
                )
            )
            names[lms_indices[1:]] = batch_names[1:]
            prev_index = lms_indices[-1]
            rank = rank - len(is_equal)
            name = batch_names[-1]
            all_distinct = all_distinct and not is_equal.any()
        return names, all_distinct

    def _same_substrings(
        self, lms_positions: np.ndarray, lms_indices: np.ndarray
    ) -> np.ndarray:
        """Flag equal LMS substrings at consecutive ``lms_indices``. The text's last one runs to the end and is unique."""
        starts = lms_positions[lms_indices]
        sizes = lms_positions.take(lms_indices + 1, mode="clip") - starts + 1
        is_equal = (sizes[1:] == sizes[:-1]) & (sizes[1:] > 1)
        sizes, starts, shifts = (
            sizes[1:][is_equal],
            starts[1:][is_equal],
            np.diff(starts)[is_equal],
        )
        positions = concat_ranges(starts, sizes)
        mismatches = self.text.take(positions) != self.text.take(
            positions - np.repeat(shifts, sizes)
        )
        is_equal[is_equal] = ~sum_rows(mismatches, sizes_to_offsets(sizes), bool)
        return is_equal

    def _induce(
        self, lms_positions: np.ndarray, with_prefixes: bool
    ) -> Iterator[SuffixBatch]:
        l_positions, count = (
            self.space.array(len(self.text) - len(lms_positions), np.int32),
            0,
        )
        l_lcps = self.space.array(len(l_positions) + 1, np.uint16)
        seeds = (
            (lms_positions[page], _UNKNOWN_LCP)
            for page in self.space.pages(len(lms_positions))
        )
        for buckets, positions, lcps in self._sweep(seeds, True, with_prefixes):
            induced = np.flatnonzero(buckets & 1 == 0)
            l_positions[count : count + len(induced)] = positions[induced]
            l_lcps[count : count + len(induced)] = lcps[induced]
            count += len(induced)
        seeds = (
            (l_positions[page][::-1], l_lcps[1:][page][::-1])
            for page in self.space.pages(count, backwards=True)
        )
        for _, positions, lcps in self._sweep(seeds, False, with_prefixes):
            yield positions, lcps

    def _sweep(
        self, seeds: Iterable[SuffixBatch], ascending: bool, with_prefixes: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run one induction pass: pop suffixes in order, pushing each one's predecessor if it comes later in the pass.

        Each symbol has an even bucket for induced suffixes, followed by an odd bucket for seeds.
        """

        def get_buckets(positions: np.ndarray) -> np.ndarray:
            symbols = self.text.take(positions).astype(np.int64)
            return 2 * (symbols if ascending else self.alphabet - 1 - symbols)

        queue = SpillQueue(self.space)
        last_position = np.array([len(self.text) - 1])
        if ascending:
            queue.push(get_buckets(last_position), last_position << 16)
        for positions, lcps in seeds:
            queue.push(
                get_buckets(positions) + 1, positions.astype(np.int64) << 16 | lcps
            )
        # The byte level pops one bucket at a time. Names are ranks, so a range of them holds a bounded number of suffixes.
        bucket_span = 1 if self.windows is not None else self.space.page
        prev_position = len(self.text)
        while queue:
            buckets, entries = queue.pop(bucket_span)
            positions, lcps = entries >> 16, entries.astype(np.uint16)
            if buckets[0] != buckets[-1]:
                buckets, positions = _induce_within_batch(
                    buckets, positions, get_buckets
                )
                lcps = np.zeros(len(positions), np.uint16)
            target_buckets = get_buckets(positions - 1)
            source_indices = np.flatnonzero(
                (target_buckets >= buckets[-1]) & (positions > 0)
            )
            new_entries = positions[source_indices] - 1 << 16
            if with_prefixes:
                self._compare_unknown(prev_position, positions, lcps)
                new_entries |= _compute_induced_lcp(
                    lcps,
                    source_indices,
                    target_buckets[source_indices],
                    self.windows.shape[1],
                )
            queue.push(target_buckets[source_indices], new_entries)
            prev_position = positions[-1]
            yield buckets, positions, lcps

    def _compare_unknown(
        self, prev_position: int, positions: np.ndarray, lcps: np.ndarray
    ) -> None:
        lcps[0] = _UNKNOWN_LCP
        unknown_rows = np.flatnonzero(lcps == _UNKNOWN_LCP)
        width = self.windows.shape[1]
        for start in range(
            0, len(unknown_rows), batch_size := _COMPARE_BATCH_SIZE // width
        ):
            rows = unknown_rows[start : start + batch_size]
            current = positions[rows]
            previous = np.where(rows > 0, positions[rows - 1], prev_position)
            mismatches = self.windows[current] != self.windows[previous]
            match_lengths = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), width
            )
            lcps[rows] = np.minimum(
                match_lengths, len(self.text) - np.maximum(current, previous)
            )


def _compute_induced_lcp(
    lcps: np.ndarray,
    source_indices: np.ndarray,
    target_buckets: np.ndarray,
    max_lcp: int,
) -> np.ndarray:
    """Compute the LCPs of suffixes induced consecutively into a bucket: one plus the minimum LCP between their sources."""
    induced_lcps = np.full(len(source_indices), _UNKNOWN_LCP, np.uint16)
    if len(source_indices) > 1:
        order = target_buckets.astype(np.uint16).argsort(kind="stable")
        range_minima = np.minimum.reduceat(
            np.append(lcps, np.uint16(0)), source_indices[order] + 1
        )[:-1]
        induced_lcps[order[1:]] = np.where(
            flag_run_starts(target_buckets[order])[1:],
            _UNKNOWN_LCP,
            np.minimum(range_minima + 1, max_lcp),
        )
    return induced_lcps


def _induce_within_batch(
    buckets: np.ndarray,
    positions: np.ndarray,
    get_buckets: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Extend a multi-bucket batch with the suffixes that it induces into buckets before its last one.

    Induced suffixes follow the queued suffixes of their bucket, in the order of the suffixes that induced them.
    That order is resolved by pointer doubling.
    """
    num_queued = len(positions)
    last_bucket = buckets[-1]
    offset = 0
    generations = [(buckets, positions, np.arange(num_queued))]
    while len(positions):
        target_buckets = get_buckets(positions - 1)
        source_indices = np.flatnonzero(
            (target_buckets >= buckets)
            & (target_buckets < last_bucket)
            & (positions > 0)
        )
        parents = offset + source_indices
        offset = offset + len(positions)
        buckets = target_buckets[source_indices]
        positions = positions[source_indices] - 1
        generations.append((buckets, positions, parents))
    buckets, positions, parents = map(np.concatenate, zip(*generations))
    order = radix_argsort(buckets - buckets[0])
    ranks = np.empty(len(positions), np.int64)
    buckets = buckets[order]
    tied = np.arange(len(order))
    is_run_start = flag_run_starts(buckets, np.minimum(order, num_queued))
    while True:
        ranks[order[tied]] = tied[get_run_start_indices(is_run_start)]
        if not len(tied := tied[flag_duplicate_runs(is_run_start)]):
            return buckets, positions[order]
        keys = ranks[order[tied]] << 32 | ranks[parents[order[tied]]]
        key_order = keys.argsort(kind="stable")
        order[tied], is_run_start, parents = (
            order[tied[key_order]],
            flag_run_starts(keys[key_order]),
            parents[parents],
        )


def _coalesce_batches(
    batches: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch)
        if size >= min_size:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)
