"""A word-level support vector machine (SVM) with a subsequence kernel and Nystroem approximation.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (2002): two words are
similar if they share subsequences, whose weights decay with the number of skipped bytes.
Subsequences that skip more than `MAX_SKIPPED` bytes are pruned. The kernel is normalised and
raised to the power `DEGREE`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brewtally.llm.arrays import lengths_to_offsets, run_starts, span_indices
from brewtally.llm.words import byte_lengths

SUBSEQUENCE_BYTES = 4
MAX_SKIPPED = 2
DECAY = 0.7
DEGREE = 2
_BYTES_PER_STEP = 1 << 14


@cache
def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte positions and skipped byte count of each subsequence in `length` bytes."""
    offsets = range(1, SUBSEQUENCE_BYTES + MAX_SKIPPED)
    patterns = np.array(
        [(0, *rest) for rest in combinations(offsets, SUBSEQUENCE_BYTES - 1)]
    )
    positions = (np.arange(length)[:, None, None] + patterns).reshape(
        -1, SUBSEQUENCE_BYTES
    )
    positions = positions[positions[:, -1] < length]
    return positions, positions[:, -1] - positions[:, 0] - (SUBSEQUENCE_BYTES - 1)


def _unit_vectors(words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield L2-normalised sparse feature vectors in batches.

    Each batch holds the indices of its words, followed by the entries in coordinate (COO) format:
    row within the batch, feature and value.
    """
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    lengths = byte_lengths(padded)
    offsets = lengths_to_offsets(lengths)
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8)
    decay_weights = DECAY ** np.arange(MAX_SKIPPED + 1)
    for length in np.unique(lengths[lengths >= SUBSEQUENCE_BYTES]).tolist():
        positions, skipped = _subsequences(length)
        same_length = np.flatnonzero(lengths == length)
        batch_size = max(_BYTES_PER_STEP // length, 1)
        for word_ids in np.split(
            same_length, range(batch_size, len(same_length), batch_size)
        ):
            word_bytes = data[offsets[word_ids, None] + np.arange(length)].astype(
                np.int64
            )
            # Pack word, subsequence and skipped byte count into one integer so a sort groups them.
            packed = np.arange(len(word_ids))[:, None]
            for column in positions.T:
                packed = (packed << 8) | word_bytes[:, column]
            packed = np.sort((packed << 4) | skipped, axis=1).ravel()
            group_starts = run_starts(packed >> 4)
            values = np.add.reduceat(decay_weights[packed & 15], group_starts)
            rows, features = np.divmod(
                packed[group_starts] >> 4, 1 << 8 * SUBSEQUENCE_BYTES
            )
            norms = np.sqrt(np.bincount(rows, np.square(values)))
            yield word_ids, rows, features, values / norms[rows]


class Landmarks:
    """Landmark words with an inverted index on their subsequences for fast kernel evaluation."""

    def __init__(self, words: Sequence[str]):
        self.words = pa.array(words, pa.string())
        entries = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        entries += (
            (word_ids[rows], *rest)
            for word_ids, rows, *rest in _unit_vectors(self.words)
        )
        landmark_ids, features, values = map(np.concatenate, zip(*entries))
        order = np.argsort(features, kind="stable")
        self._holders = landmark_ids[order]
        self._values = values[order]
        unique_features, self._starts, self._sizes = np.unique(
            features[order], return_index=True, return_counts=True
        )
        self._features = pa.array(unique_features)

    def kernel_rows(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and their kernel values per landmark. Omitted words have kernel 0."""
        num_landmarks = len(self.words)
        for word_ids, rows, features, values in _unit_vectors(words):
            feature_ids = pc.index_in(features, self._features).fill_null(-1).to_numpy()
            found = feature_ids >= 0
            sizes = self._sizes[feature_ids[found]]
            postings = span_indices(self._starts[feature_ids[found]], sizes)
            flat_indices = (
                np.repeat(rows[found] * num_landmarks, sizes) + self._holders[postings]
            )
            products = np.repeat(values[found], sizes) * self._values[postings]
            cosines = np.bincount(flat_indices, products, len(word_ids) * num_landmarks)
            yield word_ids, cosines.reshape(len(word_ids), num_landmarks) ** DEGREE

    def kernel(self, words: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(words), len(self.words)), np.float32)
        for word_ids, rows in self.kernel_rows(words):
            matrix[word_ids] = rows
        return matrix

    def closeness(self, words: pa.Array) -> np.ndarray:
        """Return each word's kernel similarity to its nearest landmark."""
        max_similarity = np.zeros(len(words))
        for word_ids, rows in self.kernel_rows(words):
            max_similarity[word_ids] = rows.max(axis=1, initial=0)
        return max_similarity

    def whitening(self) -> np.ndarray:
        """Return the Nystroem projection matrix.

        It maps kernel rows to features whose dot products approximate the kernel.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-5
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def _fit_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise |w|^2 + sum(cost * max(0, 1 - label * (features @ w - 1))^2) by Newton's method."""

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (features @ weights.astype(features.dtype) - 1), 0
        )

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ np.square(slack(weights))

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        is_support = slack(weights) > 0
        sqrt_costs = np.sqrt(costs[is_support])
        scaled = features[is_support] * sqrt_costs[:, None]
        rhs = scaled.T @ (sqrt_costs * (labels[is_support] + 1))
        direction = (
            np.linalg.solve(np.eye(len(weights)) + scaled.T @ scaled, rhs) - weights
        )
        best = min(
            (weights + 0.5**halvings * direction for halvings in range(8)), key=loss
        )
        if loss(best) >= (1 - 1e-5) * loss(weights):
            break
        weights = best
    return weights


@dataclass(frozen=True)
class WordClassifier:
    """A word-level kernel SVM.

    The bias is fixed at -1, so a word unlike any training example lies on the negative margin.
    """

    landmarks: Landmarks
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        landmarks: Landmarks,
        words: pa.Array,
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> WordClassifier:
        whitening = landmarks.whitening()
        features = landmarks.kernel(words) @ whitening.astype(np.float32)
        return cls(landmarks, whitening @ _fit_squared_hinge(features, labels, costs))

    def margins(self, words: pa.Array) -> np.ndarray:
        margins = np.full(len(words), -1.0)
        for word_ids, rows in self.landmarks.kernel_rows(words):
            margins[word_ids] += rows @ self.coefficients
        return margins
