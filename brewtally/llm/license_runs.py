"""Locate license notices by finding the run of consecutive lines most similar to each template.

A branch-and-bound search covers runs of every length. Extending a run only adds terms, so among
the runs that start and end within two given line ranges, the longest gives an upper bound on the
dot product with a template, and the shortest gives a lower bound on the norm.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Row

from brewtally.llm.arrays import lengths_to_offsets, segment_ids, segment_sums

_RUNS_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("size", pa.int32())]))


class RunFinder:
    """Finds candidate runs using a term-by-template matrix whose last row is for unknown terms."""

    def __init__(self, postings: Sequence[Row], min_cosine: float):
        self._min_cosine = max(min_cosine, 0.0)
        self._codes = {row.term: code for code, row in enumerate(postings)}
        self._terms = pa.array(list(self._codes), pa.string())
        self._idf = np.array([*(row.idf for row in postings), 1.0])
        self._is_version = np.array([*(row.is_version for row in postings), False])
        n_templates = 1 + max(
            (p.template.pos for row in postings for p in row.postings), default=0
        )
        self._weights = np.zeros((len(postings) + 1, n_templates))
        for code, row in enumerate(postings):
            for template, weight in row.postings:
                self._weights[code, template.pos] = weight

    def _within_reach(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return the indices of passages whose cosine upper bound exceeds the threshold.

        `lengths` holds each passage's word count. The norm of a template restricted to the shared
        terms bounds the cosine of both the passage and any part of it.
        """
        passage_ids = segment_ids(lengths)
        unigrams = pc.index_in(words, self._terms).fill_null(-1).to_numpy()
        known = np.flatnonzero(unigrams >= 0)
        bigram_starts = known[:-1][
            (np.diff(known) == 1) & (np.diff(passage_ids[known]) == 0)
        ]
        bigram_text = pc.binary_join_element_wise(
            words.take(bigram_starts), words.take(bigram_starts + 1), " "
        )
        bigrams = pc.index_in(bigram_text, self._terms).fill_null(-1).to_numpy()
        terms = np.append(unigrams[known], bigrams)
        positions = np.append(known, bigram_starts)
        unique_keys = np.unique(((passage_ids[positions] << 32) | terms)[terms >= 0])
        passages, terms = np.divmod(unique_keys, 1 << 32)
        sq_bounds = np.zeros(len(lengths))
        for sq_weights in np.square(self._weights.T):
            sq_bounds = np.maximum(
                sq_bounds, np.bincount(passages, sq_weights[terms], len(lengths))
            )
        return np.flatnonzero(np.sqrt(sq_bounds) > self._min_cosine)

    def _encode(self, words: list[str]) -> np.ndarray:
        """Encode words as interleaved unigram and bigram codes."""
        terms = [""] * (2 * len(words) - 1)
        terms[::2], terms[1::2] = words, map(" ".join, zip(words, words[1:]))
        codes = dict(self._codes)
        return np.array(
            [codes.setdefault(term, len(codes)) for term in terms], np.int32
        )

    def _vector(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Return a run's known terms, their TF-IDF weights, and the norm over all its terms."""
        terms, counts = np.unique(codes, return_counts=True)
        tfidf = (1 + np.log(counts)) * self._idf[np.minimum(terms, len(self._codes))]
        is_known = terms < len(self._codes)
        return terms[is_known], tfidf[is_known], np.sqrt(np.square(tfidf).sum())

    def _closest_runs(self, lines: list[list[str]]) -> set[tuple[int, int]]:
        """Return (first line, line count) of each template's best match in the tokenized lines."""
        nonempty = [i for i, words in enumerate(lines) if words]
        codes = self._encode([word for words in lines for word in words])
        offsets = 2 * lengths_to_offsets(np.array([len(lines[i]) for i in nonempty]))
        best = np.full(self._weights.shape[1], self._min_cosine)
        runs = {}
        # Each search node covers runs starting in [start_lo, start_hi], ending in [end_lo, end_hi].
        stack = [(0, len(nonempty) - 1, 0, len(nonempty) - 1, np.arange(len(best)))]
        while stack:
            start_lo, start_hi, end_lo, end_hi, templates = stack.pop()
            start_hi = min(start_hi, end_hi)
            end_lo = max(end_lo, start_lo)
            terms, tfidf, _ = self._vector(
                codes[offsets[start_lo] : offsets[end_hi + 1] - 1]
            )
            weights = self._weights[terms[:, None], templates]
            bounds = np.sqrt(np.square(weights).sum(axis=0))
            if start_hi <= end_lo:
                *_, norm = self._vector(
                    codes[offsets[start_hi] : offsets[end_lo + 1] - 1]
                )
                bounds = np.minimum(bounds, tfidf @ weights / norm)
            can_improve = (bounds > best[templates]) & weights[
                ~self._is_version[terms]
            ].any(axis=0)
            templates = templates[can_improve]
            if not len(templates):
                continue
            if start_lo == start_hi and end_lo == end_hi:
                best[templates] = bounds[can_improve]
                runs |= dict.fromkeys(
                    templates,
                    (nonempty[start_lo], nonempty[end_hi] - nonempty[start_lo] + 1),
                )
            elif start_hi - start_lo >= end_hi - end_lo:
                mid = (start_lo + start_hi) // 2
                stack.append((mid + 1, start_hi, end_lo, end_hi, templates))
                stack.append((start_lo, mid, end_lo, end_hi, templates))
            else:
                mid = (end_lo + end_hi) // 2
                stack.append((start_lo, start_hi, mid + 1, end_hi, templates))
                stack.append((start_lo, start_hi, end_lo, mid, templates))
        return set(runs.values())

    def candidates(self, texts: pa.Array) -> pa.Array:
        """Return each text's best-matching runs, plus the single lines that could match.

        Each text is a list of tokenized lines. The result is null for texts ruled out by the
        cosine upper bound.
        """
        lines = texts.flatten()
        word_counts, line_counts = (
            arr.value_lengths().to_numpy() for arr in (lines, texts)
        )
        words = lines.flatten().cast(pa.string())
        line_offsets = lengths_to_offsets(line_counts)
        results = [None] * len(texts)
        for i in self._within_reach(words, segment_sums(word_counts, line_counts)):
            span = slice(line_offsets[i], line_offsets[i + 1])
            candidate_lines = self._within_reach(
                lines[span].flatten().cast(pa.string()), word_counts[span]
            )
            runs = self._closest_runs(lines[span].to_pylist())
            results[i] = sorted(runs | {(line, 1) for line in candidate_lines.tolist()})
        return pa.array(results, _RUNS_TYPE)
