"""Find the first occurrence of each key in a corpus with a very large number of keys.

A *mark* associates a span of a document with a 64-bit key. There is one mark for every few words and
most keys are unique, so marks are shuffled as packed columns rather than as individual rows:

1. Each task collects marks into batches; a document's batch is its origin (``home``). Only the first mark
   per key is sent to that key's bucket. This limits skew: even a key found in a third of all documents
   is sent only once per batch.
2. Each bucket drops unique keys and sends the first occurrence of the others back to the origin batches.
3. Each origin batch pairs its marks with their first occurrences and aggregates the pairs per document.

The resulting pairs are independent of partitioning and batch size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillcast.llm.arrays import (
    flag_run_starts,
    flag_duplicate_runs,
    get_run_start_indices,
)
from tillcast.llm.batches import (
    make_binary_array,
    iter_sorted_groups,
    get_text_buffer,
    slice_text_batches,
)
from tillcast.tuning import get_shuffle_partitions

MARKS_AT_ONCE = 2**19
_TYPES = {"key": np.uint64, "doc": np.int64, "start": np.int32, "size": np.int32}
# Packed row kinds: marks sent to a bucket, an origin batch's own marks, or first occurrences for that batch.
_FOR_BUCKET, _OWN, _FIRST = range(3)
_PACKED = "address long, home long, kind byte, " + ", ".join(
    f"{name} binary" for name in _TYPES
)


class Marks(NamedTuple):
    """Marks in columnar form. Marks are ordered by ``doc``, then ``start``."""

    key: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @property
    def end(self) -> np.ndarray:
        return self.start + self.size

    def take(self, rows: np.ndarray) -> "Marks":
        return Marks(*(column[rows] for column in self))


def concat_marks(parts: list[Marks]) -> Marks:
    return Marks(*map(np.concatenate, zip(*parts)))


def pair_with_first_occurrences(
    texts: DataFrame,
    mark: Callable[[pa.RecordBatch], Marks],
    summarize: Callable[[Marks, Marks], pa.RecordBatch],
    schema: str,
    expected_marks: float,
) -> DataFrame:
    """Apply ``summarize(marks, first_occurrences)`` to all marks with a duplicate key and return its rows.

    ``mark`` converts a batch of ``doc_id`` and ``text`` to marks, ordered within each key. ``texts`` must
    be sorted by id within partitions so that a retried task produces the same batches. All marks of a
    document are passed to a single ``summarize`` call, and a first occurrence is paired with itself.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    buckets = num_partitions * max(
        1, math.ceil(expected_marks / MARKS_AT_ONCE / num_partitions)
    )

    def shuffle_by_address(packed_df: DataFrame) -> DataFrame:
        partition_id = expr(
            f"int(pmod(if(address < 0, xxhash64(address), address), {num_partitions}))"
        )
        return packed_df.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("address")

    marks_df = texts.mapInArrow(
        partial(
            _partition_marks, mark=mark, buckets=buckets, batch_marks=MARKS_AT_ONCE
        ),
        _PACKED,
    )
    resolved_df = shuffle_by_address(marks_df).mapInArrow(
        _resolve_first_occurrences, _PACKED
    )
    return shuffle_by_address(resolved_df).mapInArrow(
        partial(_summarize_matches, summarize=summarize), schema
    )


def _partition_marks(
    batches: Iterator[pa.RecordBatch],
    mark: Callable[[pa.RecordBatch], Marks],
    buckets: int,
    batch_marks: int,
) -> Iterator[pa.RecordBatch]:
    for batch_index, marks in enumerate(
        _coalesce_marks(map(mark, slice_text_batches(batches)), batch_marks)
    ):
        # Origin batches use negative addresses; buckets use non-negative ones.
        origin_address = ~(TaskContext.get().partitionId() << 32 | batch_index)
        order = np.argsort(marks.key, kind="stable")
        is_first = flag_run_starts(marks.key[order])
        first_marks = marks.take(np.sort(order[is_first]))
        yield _serialize_marks(
            first_marks,
            (first_marks.key % np.uint64(buckets)).astype(np.int64),
            _FOR_BUCKET,
            origin_address,
        )
        duplicates = marks.take(np.sort(order[flag_duplicate_runs(is_first)]))
        yield _serialize_marks(
            duplicates, np.full(len(duplicates.key), origin_address), _OWN
        )


def _resolve_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for group in iter_sorted_groups(batches, "address"):
        if group["kind"][0].as_py() == _OWN:
            yield group
            continue
        marks, origin_addresses = _deserialize_marks(group, "home")
        order = np.argsort(marks.key)
        duplicate_indices = order[
            flag_duplicate_runs(flag_run_starts(marks.key[order]))
        ]
        duplicate_indices = duplicate_indices[
            _argsort_by_key(marks.take(duplicate_indices))
        ]
        marks = marks.take(duplicate_indices)
        origin_addresses = origin_addresses[duplicate_indices]
        is_first = flag_run_starts(marks.key)
        yield _serialize_marks(marks, origin_addresses, _OWN)
        yield _serialize_marks(
            marks.take(get_run_start_indices(is_first)[~is_first]),
            origin_addresses[~is_first],
            _FIRST,
        )


def _summarize_matches(
    batches: Iterator[pa.RecordBatch],
    summarize: Callable[[Marks, Marks], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for group in iter_sorted_groups(batches, "address"):
        marks, kinds = _deserialize_marks(group, "kind")
        order = _argsort_by_key(marks)
        marks = marks.take(order)
        own_indices = np.flatnonzero(kinds[order] == _OWN)
        own_indices = own_indices[flag_run_starts(*marks.take(own_indices))]
        yield summarize(
            marks.take(own_indices),
            marks.take(get_run_start_indices(flag_run_starts(marks.key))[own_indices]),
        )


def _coalesce_marks(parts: Iterator[Marks], count: int) -> Iterator[Marks]:
    buffer, num_buffered = [], 0
    for part in parts:
        buffer.append(part)
        num_buffered += len(part.key)
        if num_buffered >= count:
            yield concat_marks(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield concat_marks(buffer)


def _argsort_by_key(marks: Marks) -> np.ndarray:
    return np.lexsort((marks.start, marks.doc, marks.key))


def _serialize_marks(
    marks: Marks, addresses: np.ndarray, kind: int, home: int = 0
) -> pa.RecordBatch:
    """Serialize marks to one row per address, storing each column as raw bytes."""
    order = np.argsort(addresses, kind="stable")
    group_starts = np.flatnonzero(flag_run_starts(addresses[order]))
    offsets = np.append(group_starts, len(order))
    origin_addresses = np.full(len(group_starts), home)
    kinds = np.full(len(group_starts), kind, np.int8)
    columns = {
        "address": addresses[order[group_starts]],
        "home": origin_addresses,
        "kind": kinds,
    }
    for (name, dtype), column in zip(_TYPES.items(), marks):
        values = column[order].astype(dtype, copy=False)
        columns[name] = make_binary_array(
            values.view(np.uint8), offsets * values.itemsize
        ).cast(pa.binary())
    return pa.record_batch(columns)


def _deserialize_marks(
    packed: pa.RecordBatch, tag_column: str
) -> tuple[Marks, np.ndarray]:
    """Deserialize packed rows, returning the marks and the ``tag_column`` value of each mark's row."""
    marks = Marks(
        *(
            get_text_buffer(packed[name])[0].view(dtype)
            for name, dtype in _TYPES.items()
        )
    )
    marks_per_row = np.diff(get_text_buffer(packed["key"])[1]) // marks.key.itemsize
    return marks, np.repeat(packed[tag_column].to_numpy(), marks_per_row)
