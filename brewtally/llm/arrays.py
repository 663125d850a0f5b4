"""NumPy helpers for ragged arrays, stored as a flat values array plus segment lengths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices `start, start + 1, ...` of the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(lengths), np.result_type(values.dtype, np.int64))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most `limit`; oversized items get their own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def find_in_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted array; return a match mask over `queries` and the matches' indices."""
    if not len(sorted_values):
        return np.zeros(len(queries), bool), np.zeros(0, np.int64)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    found = sorted_values[indices] == queries
    return found, indices[found]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with pseudorandom output."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sequence_hash(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine each row's word hashes into an order-sensitive hash. A single hash is unchanged."""
    hashed = columns[0]
    for column in columns[1:]:
        hashed = splitmix64(splitmix64(hashed) + column)
    return hashed
