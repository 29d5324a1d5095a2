"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Like Spark's own sorts, they spill to the executor's local directories. Spill files are unlinked on creation and
freed when the task ends. No other task reads them, so losing an executor affects only the tasks it was running.
"""

from __future__ import annotations

import mmap
import os
import random
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np

_SortedRun = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SpillAllocator:
    """Allocates arrays in memory up to ``memory_items`` values, and as memory-mapped files in ``folder`` above that."""

    memory_items: int
    folder: str

    @classmethod
    def of_task(cls, memory_items: int) -> SpillAllocator:
        """Create an allocator that spills to one of the running task's Spark local directories."""
        return cls(
            memory_items, random.choice(os.environ["SPARK_LOCAL_DIRS"].split(","))
        )

    @property
    def block_items(self) -> int:
        """The number of values processed per block."""
        return max(self.memory_items // 16, 1)

    def blocks(self, length: int) -> Iterator[slice]:
        """Return block-sized slices that cover ``length`` values."""
        return (
            slice(start, min(start + self.block_items, length))
            for start in range(0, length, self.block_items)
        )

    def zeros(self, length: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zero-filled array."""
        if length <= self.memory_items:
            return np.zeros(length, dtype)
        spill_path = os.path.join(self.folder, f"playtrail-spill-{uuid4().hex}")
        with open(spill_path, "x+b") as file:
            os.unlink(spill_path)
            file.truncate(length * np.dtype(dtype).itemsize)
            return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)


class GrowableArray:
    """An append-only array that resizes as needed."""

    def __init__(
        self, allocator: SpillAllocator, dtype: type, initial_capacity: int = 0
    ):
        self._space = allocator
        self._store = allocator.zeros(initial_capacity, dtype)
        self._length = 0

    def __len__(self) -> int:
        return self._length

    def extend(self, values: np.ndarray) -> None:
        """Append values."""
        end = self._length + len(values)
        if end > len(self._store):
            resized = self._space.zeros(
                max(end, 2 * len(self._store)), self._store.dtype
            )
            resized[: self._length] = self.values
            self._store = resized
        self._store[self._length : end] = values
        self._length = end

    @property
    def values(self) -> np.ndarray:
        """A view of all appended values."""
        return self._store[: self._length]


class PriorityQueue:
    """A min-priority queue of key-value pairs with unique keys, pushed and popped in batches.

    Each push adds a sorted run. Runs of similar length are merged while they fit in memory, then spilled
    to disk as a single run. A pop reads only the head of each run. ``capacity`` bounds the total pairs pushed.
    """

    def __init__(self, allocator: SpillAllocator, capacity: int):
        self._space, self._capacity = allocator, capacity
        self._runs: list[_SortedRun] = []
        self._runs_on_disk = 0
        self._tapes: list[GrowableArray] = []

    def __bool__(self) -> bool:
        return bool(self._runs)

    @property
    def spilled(self) -> int:
        """The number of pairs spilled to disk."""
        return len(self._tapes[0]) if self._tapes else 0

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add a batch of pairs. Keys must be sorted in ascending order."""
        if not len(keys):
            return
        runs_to_merge = [(keys, values)]
        merged_size = len(keys)
        while (
            len(self._runs) > self._runs_on_disk
            and len(self._runs[-1][0]) <= 2 * merged_size
        ):
            runs_to_merge.append(self._runs.pop())
            merged_size += len(runs_to_merge[-1][0])
        self._runs.append(_merge_runs(runs_to_merge))
        if (
            sum(len(run[0]) for run in self._runs[self._runs_on_disk :])
            > self._space.memory_items
        ):
            self._spill()

    def first(self) -> tuple[int, int]:
        """Return the smallest key and its value without removing them."""
        keys, values = min(self._runs, key=lambda run: run[0][0])
        return int(keys[0]), int(values[0])

    def pop(self, upper_bound: int) -> _SortedRun:
        """Remove and return pairs with keys below ``upper_bound`` in key order. If many match, pop only the smallest."""
        per_run_limit = max(self._space.block_items // len(self._runs), 1)
        upper_bound = min(
            [
                upper_bound,
                *(
                    keys[per_run_limit]
                    for keys, _ in self._runs
                    if len(keys) > per_run_limit
                ),
            ]
        )
        run_heads = []
        for index in reversed(range(len(self._runs))):
            keys, values = self._runs[index]
            if count := keys[:per_run_limit].searchsorted(upper_bound):
                run_heads.append((keys[:count], values[:count]))
                self._runs[index] = keys[count:], values[count:]
            if count == len(keys):
                del self._runs[index]
                self._runs_on_disk -= index < self._runs_on_disk
        return _merge_runs(run_heads)

    def _spill(self) -> None:
        self._tapes = self._tapes or [
            GrowableArray(self._space, np.int64, self._capacity) for _ in range(2)
        ]
        start = self.spilled
        for spill_array, column in zip(
            self._tapes, _merge_runs(self._runs[self._runs_on_disk :])
        ):
            spill_array.extend(column)
        self._runs[self._runs_on_disk :] = [
            (self._tapes[0].values[start:], self._tapes[1].values[start:])
        ]
        self._runs_on_disk += 1


def _merge_runs(runs: list[_SortedRun]) -> _SortedRun:
    if len(runs) == 1:
        return runs[0]
    keys, values = (np.concatenate(column) for column in zip(*runs))
    order = keys.argsort(kind="stable")
    return keys[order], values[order]
