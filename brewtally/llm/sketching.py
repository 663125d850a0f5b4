"""Shingling, similarity sketching and exact Jaccard comparison for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from brewtally.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    splitmix64,
    sequence_hash,
    span_indices,
)
from brewtally.llm.words import TokenizedTexts

_EMPTY_BIN = np.uint64(2**64 - 1)
_ROUND_SHIFT = np.uint64(48)
_HASHES_PER_STEP = 1 << 16


@dataclass(frozen=True)
class ShingleSets:
    """Sorted 64-bit hashes of the distinct word n-grams (shingles) of each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build the set of `width`-word shingles for each text.

        A text with fewer than `width` words yields one shingle, or none if it has no words.
        """
        tokens = TokenizedTexts.of(texts)
        padded_lengths = np.where(
            tokens.lengths > 0, np.maximum(tokens.lengths, width), 0
        )
        offsets = lengths_to_offsets(padded_lengths)
        word_hashes = np.zeros(offsets[-1] + width, np.uint64)
        word_hashes[span_indices(offsets[:-1], tokens.lengths)] = tokens.hashes()
        shingles = sequence_hash(
            [word_hashes[i : i + offsets[-1]] for i in range(width)]
        )
        counts = np.maximum(padded_lengths - width + 1, 0)
        shingles = shingles[span_indices(offsets[:-1], counts)]
        bounds = lengths_to_offsets(counts)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[bounds[:-1][counts > 0]] = True
        return cls(shingles[is_first], segment_sums(is_first, counts))

    def each(self) -> list[np.ndarray]:
        return np.split(self.hashes, lengths_to_offsets(self.sizes)[1:])[:-1]

    def fingerprints(self) -> list[bytes]:
        return [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in self.each()]

    def sketches(self, num_bins: int) -> np.ndarray:
        """Return a sketch of `num_bins` values for each set.

        Two sketches match in a given bin with probability equal to the sets' Jaccard similarity.

        Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round
        hashes every shingle to a bin, which keeps the minimum (round, hash). A set is complete
        once all its bins are filled, since later rounds cannot lower a minimum. From round
        `num_bins` on, each round maps all shingles to one fixed bin, so even a single shingle
        fills every bin. The expected cost is O(num_bins * log(num_bins) + shingles), and Chernoff
        bounds hold as they do for independent MinHashes.
        """
        sketches = np.full((len(self.sizes), num_bins), _EMPTY_BIN)
        seeds = splitmix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
        offsets = lengths_to_offsets(self.sizes)
        pending = np.flatnonzero(self.sizes)
        start_round = 0
        while len(pending):
            sizes = self.sizes[pending]
            shingles = self.hashes[span_indices(offsets[pending], sizes)]
            hash_budget = max(_HASHES_PER_STEP, len(pending) * num_bins)
            end_round = min(
                start_round + max(hash_budget // len(shingles), 1), 2 * num_bins
            )
            rounds = np.arange(start_round, end_round, dtype=np.uint64)[:, None]
            hashes = splitmix64(shingles ^ seeds[start_round:end_round, None])
            bin_ids = (
                (hashes >> np.uint64(32)) * np.uint64(num_bins) >> np.uint64(32)
            ).view(np.int64)
            fixed_start = max(num_bins - start_round, 0)
            bin_ids[fixed_start:] = rounds[fixed_start:].view(np.int64) - num_bins
            bin_ids += np.repeat(pending * num_bins, sizes)
            hashes &= (np.uint64(1) << _ROUND_SHIFT) - np.uint64(1)
            hashes |= rounds << _ROUND_SHIFT
            np.minimum.at(sketches.reshape(-1), bin_ids.ravel(), hashes.ravel())
            pending = pending[sketches[pending].max(axis=1) == _EMPTY_BIN]
            start_round = end_round
        return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return an LSH bucket key for each band of each sketch."""
    bands = sketches.reshape(len(sketches), num_bands, -1)
    return splitmix64(splitmix64(bands).sum(axis=2, dtype=np.uint64)).view(np.int64)


def is_similar(overlap, size, other_size, threshold_pct: int):
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def are_similar(left: np.ndarray, right: np.ndarray, threshold_pct: int) -> bool:
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return is_similar(overlap, len(left), len(right), threshold_pct)


def spanning_links(
    sets: ShingleSets, components: np.ndarray, threshold_pct: int
) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest connecting components that contain similar sets.

    Two sets are similar if their exact Jaccard similarity is at least `threshold_pct` percent.
    Pairs that cannot reach the threshold or are already connected are skipped.
    """
    component_ids, components = np.unique(components, return_inverse=True)
    _, shingles, doc_freqs = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingles] > 1
    shingles = shingles[is_shared]
    shared_sizes = segment_sums(is_shared, sets.sizes)
    offsets = lengths_to_offsets(shared_sizes)
    in_current = np.zeros(len(doc_freqs), bool)
    candidates = np.flatnonzero(100 * shared_sizes >= threshold_pct * sets.sizes)
    edges = []
    for i, current in enumerate(candidates):
        others = candidates[i + 1 :]
        max_overlap = np.minimum(shared_sizes[current], shared_sizes[others])
        can_match = is_similar(
            max_overlap, sets.sizes[current], sets.sizes[others], threshold_pct
        )
        others = others[can_match & (components[others] != components[current])]
        if not len(others):
            continue
        current_shingles = shingles[offsets[current] : offsets[current + 1]]
        in_current[current_shingles] = True
        hits = in_current[shingles[span_indices(offsets[others], shared_sizes[others])]]
        in_current[current_shingles] = False
        overlap = segment_sums(hits, shared_sizes[others])
        matches = others[
            is_similar(overlap, sets.sizes[current], sets.sizes[others], threshold_pct)
        ]
        merged = np.unique(components[matches])
        edges += (
            (component_ids[components[current]], dst) for dst in component_ids[merged]
        )
        components[np.isin(components, merged)] = components[current]
    return edges
