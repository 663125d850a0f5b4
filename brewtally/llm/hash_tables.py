"""Count tables stored as sorted hash arrays, written by tasks and memory-mapped by workers.

A table is sharded by the leading bits of its 64-bit keys, and a task holds one shard in memory at
a time. Consecutive shards are appended to one part: a file of sorted keys and a file with one row
of counts per key. As a table grows, file sizes increase but the file count does not.
"""

from __future__ import annotations

import mmap
import os
import uuid
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from brewtally.llm.arrays import find_in_sorted, run_starts
from brewtally.worker_files import resolve_filesystem


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard ID, using range partitioning to preserve key order."""
    return ((keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).view(
        np.int64
    )


@dataclass(frozen=True)
class SortedArray:
    """A pair of files storing sorted keys and their counts, with `width` bytes per count."""

    name: str
    width: int

    def mapped(self, local_folder: str) -> tuple[np.ndarray, np.ndarray]:
        """Memory-map the keys and count rows. The OS shares their pages between workers."""

        def mmap_array(suffix: str, width: int) -> np.ndarray:
            with open(
                os.path.join(local_folder, f"{self.name}.{suffix}"), "rb"
            ) as file:
                buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
            return np.frombuffer(buffer, f"<u{width}")

        keys = mmap_array("keys", 8)
        return keys, mmap_array("counts", self.width).reshape(len(keys), -1)


class ArrayWriter:
    """Writes a `SortedArray` under a unique name per attempt, so task retries cannot corrupt it."""

    def __init__(self, folder: str, width: int, exit_stack: ExitStack):
        self.array = SortedArray(uuid.uuid4().hex, width)
        fs, path = resolve_filesystem(folder)
        fs.create_dir(path)
        self._keys, self._counts = (
            exit_stack.enter_context(
                fs.open_output_stream(f"{path}/{self.array.name}.{suffix}")
            )
            for suffix in ("keys", "counts")
        )

    def append(self, keys: np.ndarray, columns: list[np.ndarray]) -> None:
        """Append keys and counts. Keys must be ascending and greater than all previous keys."""
        downcast_columns = [
            column.astype(f"<u{self.array.width}") for column in columns
        ]
        self._keys.write(np.ascontiguousarray(keys, "<u8"))
        self._counts.write(np.column_stack(downcast_columns).ravel())


def distribute_folder(spark: SparkSession, folder: str) -> None:
    """Distribute a folder to the executors. `file:` paths are assumed to be a shared mount."""
    if not folder.startswith("file:"):
        spark.sparkContext.addFile(folder, recursive=True)


def _local_path(folder: str) -> str:
    if folder.startswith("file:"):
        return resolve_filesystem(folder)[1]
    return SparkFiles.get(folder.rpartition("/")[2])


@dataclass(frozen=True)
class CountTable:
    folder: str
    shards: int
    shards_per_part: int
    columns: int
    parts: dict[int, list[SortedArray]]

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return counts with shape `(columns, len(keys))`, using zeros for missing keys."""
        unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
        counts = np.zeros((self.columns, len(unique_keys)), np.int64)
        part_ids = get_shard_ids(unique_keys, self.shards) // self.shards_per_part
        starts = run_starts(part_ids).tolist()
        for start, end in zip(starts, [*starts[1:], len(unique_keys)]):
            for array in self.parts.get(part_ids[start], ()):
                stored_keys, stored_counts = array.mapped(_local_path(self.folder))
                found, indices = find_in_sorted(stored_keys, unique_keys[start:end])
                counts[:, start:end][:, found] = stored_counts[indices].T
        return counts.take(inverse_indices, axis=1)
