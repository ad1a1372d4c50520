"""Compute MinHash signatures for all subsequences of a text, using far fewer records than subsequences.

In the Cartesian tree over a text's token hashes, every subsequence that lies within a node's subtree
and contains the node has that node's hash as its minimum. A single *compact window* (left, centre, right)
therefore represents all of them. See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for
Large Language Model Memorization Evaluation" (2023).
"""

from collections.abc import Sequence

import numpy as np

from tillcast.llm.arrays import GOLDEN_GAMMA, flag_run_starts, mix64

# Ties between equal hashes are broken by permuting the positions, which keeps the tree shallow for periodic
# text. Multiplying by an odd number modulo 2**32 is a permutation, and its modular inverse recovers the position.
_PERMUTE_MULTIPLIER = np.uint32(0x9E3779B1)
_INVERSE_MULTIPLIER = np.uint32(pow(int(_PERMUTE_MULTIPLIER), -1, 2**32))
_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)


def compute_token_sort_keys(tokens: np.ndarray, seed: int) -> np.ndarray:
    """Return unique sort keys: the seeded token hash in the high 32 bits and the permuted position in the low 32."""
    multiplier = mix64(np.array([seed + 1], np.uint64)) | np.uint64(1)
    return (tokens * multiplier) & _HIGH_32_MASK | np.arange(
        len(tokens), dtype=np.uint32
    ) * _PERMUTE_MULTIPLIER


def build_compact_windows(
    keys: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return (left, centre, exclusive right) rows for subtrees of at least ``width`` tokens, sorted by centre.

    The trees for all texts are built together, breadth-first from their roots.
    """
    padded = np.append(keys, np.uint64(0))
    levels = [np.empty((0, 3), np.int64)]
    subtrees = np.column_stack((offsets[:-1], offsets[1:]))
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= width]):
        centres = (
            np.minimum.reduceat(padded, subtrees.ravel())[::2].astype(np.uint32)
            * _INVERSE_MULTIPLIER
        )
        lefts, rights = subtrees.T
        levels.append(np.column_stack((lefts, centres, rights)))
        subtrees = np.column_stack((lefts, centres, centres + 1, rights)).reshape(-1, 2)
    windows = np.concatenate(levels)
    return windows[np.argsort(windows[:, 1])]


def find_signature_runs(
    tokens: np.ndarray, offsets: np.ndarray, width: int, seeds: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive subsequences of ``width`` tokens that have the same MinHash values for all ``seeds``.

    For each seed, the compact windows partition the possible start positions into intervals. Intersecting
    these across seeds produces the runs. Return each run's signature, first token index and last token index.
    """
    intervals_by_seed = []
    for seed in seeds:
        lefts, centres, rights = build_compact_windows(
            compute_token_sort_keys(tokens, seed), offsets, width
        ).T
        intervals_by_seed.append(
            (
                np.maximum(lefts, centres - width + 1),
                np.minimum(centres, rights - width),
                centres,
            )
        )
    starts = np.sort(
        np.concatenate([seed_starts for seed_starts, _, _ in intervals_by_seed])
    )
    starts = starts[flag_run_starts(starts)]
    signatures = np.full(len(starts), seeds[0] + 1, np.uint64)
    ends = np.full(len(starts), len(tokens))
    for seed_starts, seed_ends, centres in intervals_by_seed:
        window_indices = np.searchsorted(seed_starts, starts, "right") - 1
        signatures = mix64(signatures * GOLDEN_GAMMA + tokens[centres[window_indices]])
        ends = np.minimum(ends, seed_ends[window_indices])
    is_run_start = flag_run_starts(
        signatures, np.searchsorted(offsets, starts, "right")
    )
    return (
        signatures[is_run_start],
        starts[is_run_start],
        ends[np.roll(is_run_start, -1)] + width - 1,
    )
