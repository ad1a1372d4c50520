"""NumPy helpers for ragged arrays stored as flat values plus offsets. Row ``i`` is ``offsets[i]:offsets[i + 1]``."""

import numpy as np

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive rows with the given sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_rows(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each row along the first axis. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    if len(non_empty_rows):
        sums[non_empty_rows] = np.add.reduceat(
            values[: offsets[-1]], offsets[non_empty_rows], dtype=dtype
        )
    return sums


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and every element that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def get_run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return, for each element, the index at which its run starts."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def flag_duplicate_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Flag all elements that belong to a run longer than one, given a mask of run starts."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    padded = np.concatenate(([False], mask, [False]))
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def flag_merged_interval_starts(
    is_group_start: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Flag intervals that neither overlap nor touch an earlier interval in the same group.

    Intervals must be sorted by group and start, with endpoints below 2**32.
    """
    group_offsets = np.cumsum(is_group_start) << 32
    is_merged_start = np.ones(len(starts), bool)
    is_merged_start[1:] = (starts + group_offsets)[1:] > np.maximum.accumulate(
        ends + group_offsets
    )[:-1]
    return is_merged_start


def radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of keys below 2**32, using NumPy's radix sort on 16 bits at a time."""
    order = keys.astype(np.uint16).argsort(kind="stable")
    if keys.max(initial=0) >> 16:
        order = order.take(
            (keys >> 16).astype(np.uint16).take(order).argsort(kind="stable")
        )
    return order


def search_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)
