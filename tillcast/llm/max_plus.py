"""Compute the best segmentation of a text from the max-plus transfer matrices of its chunks.

The *state* at a chunk boundary (a cut) is the piece that spans it. A chunk's matrix holds the score of
the best path between each entry state and exit state. For a unigram model, this is a sum of piece
scores. For BPE, it is 0 or negative infinity: the BPE segmentation is the unique piece sequence in
which every contiguous span, encoded on its own, yields the same pieces.
"""

from typing import NamedTuple

import numpy as np

from tillcast.llm.piece_model import PieceModel, is_continuation_byte


class TransferMatrix(NamedTuple):
    """A chunk's transfer matrix and the start offsets of its entry and exit pieces within the chunk."""

    entries: list[int]
    exits: list[int]
    matrix: np.ndarray


def transfer(
    model: PieceModel, text: bytes, entry_cut: int, exit_cut: int
) -> TransferMatrix:
    """Compute the transfer matrix between two cuts, up to an additive constant.

    ``text`` must be normalized and include context beyond both cuts.
    """
    entries = _list_boundary_states(model, text, entry_cut)
    exits = _list_boundary_states(model, text, exit_cut)
    ids_by_state = dict(
        zip(
            [*entries, *exits],
            _pieces_to_ids(
                model, [text[start:end] for start, end in [*entries, *exits]]
            ),
        )
    )
    state_pairs = [
        (entry_state, exit_state) for entry_state in entries for exit_state in exits
    ]
    spans = [
        (
            (entry_state[0], exit_state[1])
            if model.is_bpe
            else (entry_state[1], exit_state[0])
        )
        for entry_state, exit_state in state_pairs
    ]
    scores = []
    for (entry_state, exit_state), path in zip(
        state_pairs, _paths(model, text, spans, max(e for _, e in entries), exits[0][0])
    ):
        entry_ids = ids_by_state[entry_state]
        exit_ids = ids_by_state[exit_state]
        if model.is_bpe:
            scores.append(
                0
                if path[: len(entry_ids)] == entry_ids
                and path[len(path) - len(exit_ids) :] == exit_ids
                else -np.inf
            )
        else:
            scores.append(model.scores[entry_ids + path].sum())
    matrix = np.array(scores, float).reshape(len(entries), len(exits))
    return TransferMatrix(
        [start for start, _ in entries], [start for start, _ in exits], matrix
    )


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of two adjacent chunks' matrices. The operation is associative."""
    return (left[:, :, None] + right).max(axis=1)


def find_best_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state at every cut, including both ends of the text.

    Matrices are multiplied pairwise in a tree reduction. Backtracking then recovers the state in the middle
    of each pair from the states at its two ends.
    """
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_best_states(
        [product(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [
            entry_state,
            int((left[entry_state] + right[:, exit_state]).argmax()),
        ]
    return states + outer_states[len(pairs) :]


def align_to_char_boundary(text: bytes, offset: int) -> int:
    """Clamp a byte offset to the text and advance it to the nearest UTF-8 character boundary."""
    offset = min(max(offset, 0), len(text))
    while 0 < offset < len(text) and is_continuation_byte(text[offset]):
        offset += 1
    return offset


def _list_boundary_states(
    model: PieceModel, text: bytes, cut: int
) -> list[tuple[int, int]]:
    """List the byte ranges of pieces that could span a cut. Each end of the text has a single empty state."""
    if cut in (0, len(text)):
        return [(cut, cut)]
    piece_ranges = {
        (start, end)
        for start in range(max(0, cut - model.max_piece_bytes), cut + 1)
        for end in range(cut + 1, min(len(text), start + model.max_piece_bytes) + 1)
        if text[start:end] in model.piece_ids
    }
    return sorted({(cut, align_to_char_boundary(text, cut + 1)), *piece_ranges})


def _pieces_to_ids(model: PieceModel, pieces: list[bytes]) -> list[list[int]]:
    fallback_ids = model.segment_each(pieces)
    return [
        [model.piece_ids[piece]] if piece in model.piece_ids else ids
        for piece, ids in zip(pieces, fallback_ids)
    ]


def _paths(
    model: PieceModel,
    text: bytes,
    spans: list[tuple[int, int]],
    shared_start: int,
    shared_end: int,
) -> list[list[int]]:
    """Segment each span, skipping the whole words from ``shared_start`` to ``shared_end``, common to all paths."""
    word_starts = shared_start + np.flatnonzero(
        model.word_starts(np.frombuffer(text, np.uint8))[shared_start : shared_end + 1]
    )
    split_spans = [
        (
            ((start, word_starts[0]), (word_starts[-1], end))
            if len(word_starts)
            else ((start, end), (end, end))
        )
        for start, end in spans
    ]
    distinct_spans = list({span for pair in split_spans for span in pair})
    ids_by_span = dict(
        zip(
            distinct_spans,
            model.segment_each([text[start:end] for start, end in distinct_spans]),
        )
    )
    return [ids_by_span[prefix] + ids_by_span[suffix] for prefix, suffix in split_spans]
