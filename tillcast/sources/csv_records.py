"""Reassemble multiline CSV records (quoted fields with line breaks) without reading a file in a single task.

Whether a line ends inside quotes depends only on its text and on whether it starts inside quotes. A first
pass computes each file split's final quote state for both possible initial states, which determines the
actual initial state of every split. Each task then joins its own lines. Only records that cross a split
boundary are shuffled.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from tillcast.functions.csv_fields import ends_within_quotes
from tillcast.storage.scratch import materialize, materialize_with_metrics

_SPLIT_KEYS = ["file_name", "split_start"]
_QUOTE_STATE_COLUMNS = ["if_outside", "if_inside"]
_RECORD_SCHEMA = "file_name string, split_start long, line_text string, cut_at long"

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def join_records(lines: DataFrame) -> DataFrame:
    """Join the lines from :func:`~tillcast.sources.text_files.read_text_files` into records with the same schema.

    Each line break within a record is normalized to LF. A record belongs to the split in which it starts.
    """
    text = col("line_text")
    flagged = lines.withColumns(
        {
            name: ends_within_quotes(text, name == "if_inside")
            for name in _QUOTE_STATE_COLUMNS
        }
    )
    continuations, metrics = materialize_with_metrics(
        _find_continuation_splits(flagged), count=count("*")
    )
    # Safe to broadcast: with at most one row per split, this is smaller than the scan plan's own list of splits.
    joined = flagged.join(broadcast(continuations), _SPLIT_KEYS, "left")
    records = joined.mapInArrow(
        partial(_join_lines, any_cut=metrics["count"] > 0), _RECORD_SCHEMA
    )
    if not metrics["count"]:
        return records.drop("cut_at")
    fragments = sort_array(collect_list(struct("split_start", "line_text")))[
        "line_text"
    ]
    reassembled = (
        records.filter("cut_at IS NOT NULL")
        .groupBy("file_name", "cut_at")
        .agg(array_join(fragments, "\n"))
    )
    return (
        records.filter("cut_at IS NULL").drop("cut_at").union(materialize(reassembled))
    )


def _find_continuation_splits(flagged_lines: DataFrame) -> DataFrame:
    """Return the splits that start mid-record, with ``began`` as the offset of the split where that record starts."""
    schema = "file_name string, split_start long, ends_inside array<boolean>, ends_record array<boolean>"
    splits = flagged_lines.select(*_SPLIT_KEYS, *_QUOTE_STATE_COLUMNS).mapInArrow(
        _summarize_split_states, schema
    )
    sorted_splits = sort_array(
        collect_list(struct("split_start", "ends_inside", "ends_record"))
    )
    next_origin = """CASE WHEN NOT split.ends_inside[int(element_at(began, -1) IS NOT NULL)] THEN NULL
                         WHEN element_at(began, -1) IS NULL OR split.ends_record[1] THEN split.split_start
                         ELSE element_at(began, -1) END"""
    origins = f"aggregate(splits, array(bigint(NULL)), (began, split) -> array_append(began, {next_origin}))"
    return (
        splits.groupBy("file_name")
        .agg(sorted_splits.alias("splits"))
        .selectExpr(
            "file_name",
            f"inline(arrays_zip(splits.split_start, {origins})) AS (split_start, began)",
        )
        .dropna()
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    def iter_chunks() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _SPLIT_KEYS
                )
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(key_changed) + 1, len(batch)]
            ):
                yield tuple(batch[name][start].as_py() for name in _SPLIT_KEYS), batch[
                    start:end
                ]

    return (
        (split_key, map(itemgetter(1), chunks))
        for split_key, chunks in groupby(iter_chunks(), itemgetter(0))
    )


def _ends_inside_quotes(lines: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return whether each line ends inside quotes.

    A line resets, toggles or preserves the quote state, so the result is the value of the last reset
    XOR the toggles since then.
    """
    if_outside, if_inside = (
        np.append(starts_inside, lines[name]) for name in _QUOTE_STATE_COLUMNS
    )
    toggle_parity = np.logical_xor.accumulate(if_outside & ~if_inside)
    last_reset = np.maximum.accumulate(
        np.arange(len(toggle_parity)) * (if_outside == if_inside)
    )
    return (if_outside[last_reset] ^ toggle_parity[last_reset] ^ toggle_parity)[1:]


def _summarize_split_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state and whether any record ends in it, for both initial quote states."""
    for split_key, chunks in _group_by_split(batches):
        in_quotes = [False, True]
        ends_record = [False, False]
        for lines in chunks:
            for initial in (0, 1):
                states = _ends_inside_quotes(lines, in_quotes[initial])
                in_quotes[initial], ends_record[initial] = (
                    bool(states[-1]),
                    ends_record[initial] or not states.all(),
                )
        row = dict(
            zip(_SPLIT_KEYS, split_key), ends_inside=in_quotes, ends_record=ends_record
        )
        yield pa.RecordBatch.from_pylist([row])


def _join_lines(
    batches: Iterator[pa.RecordBatch], any_cut: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each split's records. Fragments of a cross-split record share ``cut_at``, its first split's offset."""
    for split_key, chunks in _group_by_split(batches):
        pending, in_quotes, origin = [], None, None
        for lines in chunks:
            if in_quotes is None:
                origin = lines["began"][0].as_py()
                in_quotes = origin is not None
            states = _ends_inside_quotes(lines, in_quotes)
            texts = lines["line_text"]
            ends = np.flatnonzero(~states) + 1
            in_quotes = bool(states[-1])
            if len(ends):
                yield _build_record_batch(
                    split_key,
                    ["\n".join(pending + texts[: ends[0]].to_pylist())],
                    origin,
                )
                yield _build_record_batch(
                    split_key,
                    pc.binary_join(pa.ListArray.from_arrays(ends, texts), "\n"),
                    None,
                )
                pending = []
                origin = None
                texts = texts[ends[-1] :]
            pending += texts.to_pylist()
        if pending:
            yield _build_record_batch(
                split_key,
                ["\n".join(pending)],
                split_key[1] if origin is None and any_cut else origin,
            )


def _build_record_batch(
    split_key: tuple[str, int], texts: list[str] | pa.Array, cut_at: int | None
) -> pa.RecordBatch:
    file_names, starts, origins = (
        pa.repeat(value, len(texts))
        for value in (*split_key, pa.scalar(cut_at, pa.int64()))
    )
    return pa.record_batch(
        [file_names, starts, texts, origins], [*_SPLIT_KEYS, "line_text", "cut_at"]
    )
