"""A byte-pair encoding (BPE) vocabulary and vectorized merging over batches of words."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Sequence

import numpy as np

from brewtally.llm.arrays import (
    find_in_sorted,
    lengths_to_offsets,
    run_starts,
    segment_sums,
    span_indices,
)

NONE = -1


class Vocabulary:
    """BPE tokens indexed by rank. Adjacent tokens can merge if their concatenation is a token."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.size = max(ranks.values()) + 1
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] * self.size + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._merged = np.array([rank for _, rank in merges], np.int32)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [tokens_by_rank.get(rank, b"") for rank in range(self.size)]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.array([len(token) for token in tokens])
        self._starts = lengths_to_offsets(self._lengths)[:-1]

    @classmethod
    def parse(cls, lines: Iterable[str]) -> Vocabulary:
        """Parse the `.tiktoken` format: each line has a base64 token, a space and its rank."""
        entries = (line.split() for line in lines if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or `NONE` if the pair cannot merge."""
        found, indices = find_in_sorted(
            self._pairs, left.astype(np.int64) * self.size + right
        )
        ranks = np.full(len(left), NONE, np.int32)
        ranks[found] = self._merged[indices]
        return ranks

    def decode(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode token id sequences into concatenated bytes and each sequence's byte length."""
        if ((ids < 0) | (ids >= self.size)).any() or not self._lengths[ids].all():
            raise ValueError("a token id is not in the vocabulary")
        sizes = self._lengths[ids]
        return self._bytes[span_indices(self._starts[ids], sizes)], segment_sums(
            sizes, lengths
        )


class _PairIndex:
    """An inverted index from merge rank to token pair positions, popped lowest rank first."""

    def __init__(self):
        self._places: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks != NONE)
        order = mergeable[np.argsort(ranks[mergeable])]
        ranks, positions = ranks[order], positions[order]
        starts = run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._places:
                heapq.heappush(self._ranks, rank)
            self._places.setdefault(rank, []).append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._ranks)
        return rank, np.concatenate(self._places.pop(rank))


def _select_non_overlapping(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in `aaaa`, by keeping every other one from the left."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    chain_start = np.maximum.accumulate(
        np.where(np.append(False, overlaps), 0, indices)
    )
    return positions[(indices - chain_start) % 2 == 0]


def replay_merges(
    vocabulary: Vocabulary, words: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-empty words, returning the concatenated token ids and each word's token count.

    Words are stored contiguously as doubly linked lists of byte tokens. Merges are applied lowest
    rank first at every indexed position, and only the two neighboring pairs are reindexed. Entries
    made stale by an earlier merge are skipped when popped.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    offsets = lengths_to_offsets(lengths)
    tokens = vocabulary.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
    next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = NONE
    pair_ranks = np.full(len(tokens), NONE, np.int32)
    index = _PairIndex()

    def index_pairs_at(positions: np.ndarray) -> None:
        positions = positions[next_pos[positions] != NONE]
        pair_ranks[positions] = ranks = vocabulary.merged(
            tokens[positions], tokens[next_pos[positions]]
        )
        index.add(ranks, positions)

    for start in range(0, len(tokens), 1 << 19):
        index_pairs_at(
            np.arange(start, min(start + (1 << 19), len(tokens)), dtype=np.int32)
        )
    while index:
        rank, positions = index.pop()
        positions = np.sort(positions[pair_ranks[positions] == rank])
        if not len(positions):
            continue
        positions = _select_non_overlapping(positions, next_pos)
        removed = next_pos[positions]
        tokens[positions], tokens[removed] = rank, NONE
        pair_ranks[positions] = pair_ranks[removed] = NONE
        next_pos[positions] = successors = next_pos[removed]
        prev_pos[successors[successors != NONE]] = positions[successors != NONE]
        predecessors = prev_pos[positions]
        is_unmerged = (predecessors != NONE) & (
            predecessors != np.append(NONE, positions[:-1])
        )
        index_pairs_at(np.concatenate([predecessors[is_unmerged], positions]))
    is_active = tokens != NONE
    return tokens[is_active], segment_sums(is_active, lengths)
