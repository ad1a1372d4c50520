"""Transfer text between Spark and NumPy in size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillcast.llm.arrays import sizes_to_offsets, flag_run_starts

# Intermediate arrays use tens of bytes per byte of text and are fastest when they fit in the CPU cache.
SLICE_BYTES = 2**18
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a limit."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def get_text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a byte buffer and its offsets as an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``slice_size`` text bytes or list elements. An oversized row gets its own slice."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``slice_size`` bytes in its ``text`` column."""
    for batch in batches:
        for rows in slices(batch["text"], slice_size):
            yield batch[rows]


def make_sliced_udf(
    func: Callable[..., pa.Array], return_type: str, slice_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of its input columns, sized by the first column."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[rows] for column in columns))
                for rows in slices(columns[0], slice_size)
            ]
        )

    return arrow_udf(apply, return_type)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition sorted by numeric ``keys``. Each group must fit in memory."""

    def iter_keyed_chunks() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(
                [*np.flatnonzero(flag_run_starts(*key_columns)), len(batch)]
            ):
                yield tuple(column[start] for column in key_columns), batch[start:end]

    for _, chunks in groupby(iter_keyed_chunks(), itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in chunks])


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object along with its class definition. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
