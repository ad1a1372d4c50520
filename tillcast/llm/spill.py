"""Arrays and a priority queue that spill to disk when a task exceeds its memory budget.

Spill files are anonymous temporary files in the executor's local directory, where Spark's sorter also
spills. They are private to the task and are deleted when it ends.
"""

import heapq
import os
import tempfile
import weakref
from collections.abc import Iterator

import numpy as np

from tillcast.llm.arrays import radix_argsort

_MAX_RUNS = 48
_MERGE_FAN_IN = 16


class Workspace:
    """Allocates zero-filled arrays on the heap up to ``memory_bytes`` in total, then as memory-mapped files.

    Callers process the arrays in chunks of ``page`` elements.
    """

    def __init__(self, memory_bytes: int):
        self.page = max(16, memory_bytes // 1024)
        self.spilled_bytes = 0
        self._free = memory_bytes

    def array(self, shape: int | tuple[int, ...], dtype: type) -> np.ndarray:
        num_bytes = int(np.prod(shape)) * np.dtype(dtype).itemsize
        if num_bytes > self._free:
            self.spilled_bytes += num_bytes
            spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
            with tempfile.TemporaryFile(dir=spill_dir) as file:
                return np.memmap(file, dtype, "w+", shape=shape).view(np.ndarray)
        values = np.zeros(shape, dtype)
        self._free -= num_bytes
        weakref.finalize(values, self._release, num_bytes)
        return values

    def copy(self, values: np.ndarray) -> np.ndarray:
        copied = self.array(values.shape, values.dtype)
        copied[...] = values
        return copied

    def pages(self, count: int, backwards: bool = False) -> Iterator[slice]:
        starts = range(0, count, self.page)
        return (
            slice(start, min(start + self.page, count))
            for start in (reversed(starts) if backwards else starts)
        )

    def _release(self, num_bytes: int) -> None:
        self._free += num_bytes


class SpillQueue:
    """A priority queue of 64-bit values with batched push and pop. Ties are popped in FIFO order.

    Stores a bounded number of sorted runs in a workspace and reads each sequentially. Priorities must be
    below 2**31, and at most 2**32 values may be pushed over the queue's lifetime.
    """

    def __init__(self, workspace: Workspace):
        self._space = workspace
        self._pushed = 0
        self._runs: list[tuple[int, np.ndarray]] = []

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, priorities: np.ndarray, values: np.ndarray) -> None:
        if not len(values):
            return
        run = self._space.array((2, len(values)), np.int64)
        order = radix_argsort(priorities)
        run[0], run[1] = priorities.take(
            order
        ) << 32 | order + self._pushed, values.take(order)
        self._pushed += len(values)
        _push_run(self._runs, run)
        if len(self._runs) > _MAX_RUNS:
            self._merge_shortest()

    def pop(self, priority_range: int) -> tuple[np.ndarray, np.ndarray]:
        """Pop the next priorities and values: at most one page per run, below the minimum + ``priority_range``."""
        keys, values = self._take(
            self._runs, ((self._runs[0][0] >> 32) + priority_range << 32) - 1
        )
        return keys >> 32, values

    def _take(self, runs: list[tuple[int, np.ndarray]], max_key: int) -> np.ndarray:
        popped_runs = []
        page_size = self._space.page
        max_key = min(max_key, 2**63 - 1)
        while runs and runs[0][0] <= max_key:
            popped_runs.append(run := heapq.heappop(runs)[1])
            if run.shape[1] >= page_size:
                max_key = min(max_key, int(run[0, page_size - 1]))
        chunks = []
        for run in popped_runs:
            count = run[0].searchsorted(max_key, "right")
            chunks.append(run[:, :count])
            _push_run(runs, run[:, count:])
        if len(chunks) == 1:
            return chunks[0]
        merged = np.concatenate(chunks, axis=1)
        return merged.take(merged[0].argsort(kind="stable"), axis=1)

    def _merge_shortest(self) -> None:
        runs_by_length = sorted(self._runs, key=lambda entry: entry[1].shape[1])
        shortest_runs, self._runs = sorted(runs_by_length[:_MERGE_FAN_IN]), sorted(
            runs_by_length[_MERGE_FAN_IN:]
        )
        merged = self._space.array(
            (2, sum(run.shape[1] for _, run in shortest_runs)), np.int64
        )
        offset = 0
        while shortest_runs:
            chunk = self._take(shortest_runs, 2**63)
            merged[:, offset : offset + chunk.shape[1]] = chunk
            offset += chunk.shape[1]
        _push_run(self._runs, merged)


def _push_run(runs: list[tuple[int, np.ndarray]], run: np.ndarray) -> None:
    if run.shape[1]:
        heapq.heappush(runs, (int(run[0, 0]), run))
