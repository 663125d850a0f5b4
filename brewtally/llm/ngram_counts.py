"""N-gram counting for Kneser-Ney smoothing, with one shuffle per order.

Each task pre-aggregates its n-grams and emits one packet per shard for each block, so frequent
words cause no skew. The task that merges a shard writes it to storage and emits the derived
counts: its context totals and the continuation counts for the next lower order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.pandas.types import from_arrow_schema

from brewtally.llm.arrays import (
    lengths_to_offsets,
    slices_by_weight,
    run_starts,
    sequence_hash,
    span_indices,
)
from brewtally.llm.hash_tables import ArrayWriter, get_shard_ids
from brewtally.llm.runtime import STEP_BATCH_BYTES, Batches, map_batches, settle
from brewtally.llm.words import TokenizedTexts, byte_lengths, text_blocks
from brewtally.operators.joins import stack

START = np.uint64(0x9E3779B97F4A7C15)
END = np.uint64(0x3C6EF372FE94F82A)
GRAMS, CONTEXTS = "grams", "contexts"
_COUNTING_BLOCK_BYTES = STEP_BATCH_BYTES + (1 << 20)
_SPLIT_BYTES = 2 << 20
_MAX_UNMERGED_ROWS = 1 << 19

_ARRAY_METADATA_TYPE = pa.struct(
    {
        "part": pa.int64(),
        "name": pa.string(),
        "entries": pa.int64(),
        "width": pa.int32(),
        "totals": pa.list_(pa.int64()),
        "counts_of_counts": pa.list_(pa.int64()),
    }
)
# Each row holds either a packet for a shard or the metadata of an array that has been written.
_MESSAGE_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "shard": pa.int64(),
        "packet": pa.binary(),
        "stored": _ARRAY_METADATA_TYPE,
    }
)


def padded_tokens(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token hashes, the non-padding positions and per-text token counts.

    Each text is preceded by `order - 1` start markers and followed by an end token. The start
    markers are padding and do not count as tokens.
    """
    chunks = (
        TokenizedTexts.of(texts[span])
        for span in slices_by_weight(byte_lengths(texts), _SPLIT_BYTES)
    )
    words, lengths = map(
        np.concatenate, zip(*((chunk.hashes(), chunk.lengths) for chunk in chunks))
    )
    pa.default_memory_pool().release_unused()
    offsets = lengths_to_offsets(lengths + order)
    text_starts = offsets[:-1] + order - 1
    tokens = np.full(offsets[-1], START)
    tokens[span_indices(text_starts, lengths)] = words
    tokens[offsets[1:] - 1] = END
    return tokens, span_indices(text_starts, lengths + 1), lengths + 1


@dataclass(frozen=True)
class _NgramCounts:
    """Distinct n-grams sorted by hash key, with their count columns."""

    keys: np.ndarray
    words: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(
        cls, words: Sequence[np.ndarray], counts: Sequence[np.ndarray]
    ) -> _NgramCounts:
        keys = sequence_hash(words)
        sort_indices = np.argsort(keys)
        starts = run_starts(keys[sort_indices])
        unique_indices = sort_indices[starts]
        sums = [
            np.add.reduceat(column[sort_indices], starts, dtype=np.uint64)
            for column in counts
        ]
        return cls(
            keys[unique_indices], [column[unique_indices] for column in words], sums
        )

    def packets(self, kind: str, shards: int) -> pa.RecordBatch:
        """Serialize one columnar packet per shard, sorted by first word for shuffle compression."""
        shard_ids = get_shard_ids(self.keys, shards)
        sort_indices = np.argsort(
            (shard_ids << 32) | (self.words[0] >> np.uint64(32)).view(np.int64)
        )
        starts = run_starts(shard_ids)
        packets = [
            b"".join(
                column[indices].tobytes() for column in (*self.words, *self.counts)
            )
            for indices in np.split(sort_indices, starts[1:])
        ]
        columns = [
            [kind] * len(packets),
            shard_ids[starts],
            packets,
            [None] * len(packets),
        ]
        return pa.record_batch(columns, schema=_MESSAGE_SCHEMA)


def _merge_counts(
    packets: Iterator[bytes], n_words: int, n_counts: int
) -> _NgramCounts:
    """Aggregate packets incrementally, so memory scales with the number of distinct n-grams."""

    def flush(chunks: list[np.ndarray]) -> _NgramCounts:
        columns = np.concatenate(chunks, axis=1)
        chunks.clear()
        return _NgramCounts.of(columns[:n_words], columns[n_words:])

    buffer, unmerged_rows = [], 0
    for packet in packets:
        if unmerged_rows > _MAX_UNMERGED_ROWS:
            merged = flush(buffer)
            buffer = [np.stack([*merged.words, *merged.counts])]
            unmerged_rows = 0
            del merged
        buffer.append(np.frombuffer(packet, np.uint64).reshape(n_words + n_counts, -1))
        unmerged_rows += buffer[-1].shape[1]
    return flush(buffer)


class _PartWriter:
    """Writer that stores the few large counts in a separate array, so the rest take one byte."""

    def __init__(self, folder: str, open_files: ExitStack):
        self._folder = folder
        self._open_files = open_files
        self._writers: dict[int, ArrayWriter] = {}
        self._sums: dict[int, np.ndarray] = {}

    def append(self, keys: np.ndarray, counts: list[np.ndarray]) -> None:
        is_large = np.any([column > 255 for column in counts], axis=0)
        for width, mask in [(1, ~is_large), (8, is_large)]:
            if not mask.any():
                continue
            if width not in self._writers:
                self._writers[width] = ArrayWriter(
                    self._folder, width, self._open_files
                )
            columns = [column[mask] for column in counts]
            self._writers[width].append(keys[mask], columns)
            stat_columns = [
                mask,
                *(columns[0] == count for count in (1, 2, 3, 4)),
                *columns,
            ]
            sums = np.array([int(column.sum()) for column in stat_columns])
            self._sums[width] = self._sums.get(width, 0) + sums

    def reports(self) -> Iterator[dict]:
        for width, writer in self._writers.items():
            sums = self._sums[width].tolist()
            stats = {
                "entries": sums[0],
                "counts_of_counts": sums[1:5],
                "totals": sums[5:],
            }
            yield asdict(writer.array) | stats


@dataclass(frozen=True)
class _NgramCounter:
    folder: str
    order: int
    shards: int
    shards_per_part: int

    def count_texts(self, batches: Batches) -> Batches:
        for block in text_blocks(batches, _COUNTING_BLOCK_BYTES):
            yield self._tally(block["text"]).packets(GRAMS, self.shards)

    def _tally(self, texts: pa.Array) -> _NgramCounts:
        tokens, positions, _ = padded_tokens(texts, self.order)
        words = [tokens[positions - lag] for lag in reversed(range(self.order))]
        del tokens, positions
        return _NgramCounts.of(words, [np.ones(len(words[0]), np.uint8)])

    def merge_parts(self, batches: Batches, length: int) -> Batches:
        """Merge and write counts of `length`-grams. Packets must be sorted by kind and shard."""

        def get_part_key(row: tuple) -> tuple[str, int]:
            return row[0].as_py(), row[1].as_py() // self.shards_per_part

        rows = (row for batch in batches for row in zip(*batch.columns[:3]))
        for (kind, part), part_rows in groupby(rows, get_part_key):
            n_counts = 4 if kind == CONTEXTS else 1 if length == self.order else 2
            with ExitStack() as open_files:
                writer = _PartWriter(self.folder, open_files)
                for _, shard_rows in groupby(part_rows, lambda row: row[1].as_py()):
                    ngrams = _merge_counts(
                        (row[2].as_py() for row in shard_rows), length, n_counts
                    )
                    if kind == CONTEXTS:
                        writer.append(ngrams.keys, ngrams.counts)
                    else:
                        yield from self._finish_grams(ngrams, writer)
                    del ngrams
            metadata_rows = [
                {"kind": kind, "stored": meta | {"part": part}}
                for meta in writer.reports()
            ]
            yield pa.RecordBatch.from_pylist(metadata_rows, _MESSAGE_SCHEMA)

    def _finish_grams(self, ngrams: _NgramCounts, writer: _PartWriter) -> Batches:
        # Lower orders use continuation counts (the number of distinct preceding words). N-grams
        # that begin with START cannot have a preceding word, so they keep their raw counts.
        raw_counts = ngrams.counts[0]
        adjusted = np.where(ngrams.words[0] == START, raw_counts, ngrams.counts[-1])
        if len(ngrams.words) == 1:
            writer.append(ngrams.keys, [adjusted, raw_counts])
            return
        writer.append(ngrams.keys, [adjusted])
        context_counts = [adjusted, adjusted == 1, adjusted == 2, adjusted > 2]
        yield _NgramCounts.of(ngrams.words[:-1], context_counts).packets(
            CONTEXTS, self.shards
        )
        yield _NgramCounts.of(ngrams.words[1:], [raw_counts, raw_counts > 0]).packets(
            GRAMS, self.shards
        )


def count_ngrams(
    texts: DataFrame, folder: str, order: int, shards: int, shards_per_part: int
) -> DataFrame:
    """Write all count tables for the `text` column and return a manifest of their arrays.

    Each part is written by one task. Only arrays in the manifest are valid; it excludes those
    written by failed or speculative task attempts.
    """
    counter = _NgramCounter(folder, order, shards, shards_per_part)
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    n_parts = math.ceil(shards / shards_per_part)
    part_id = floor(col("shard") / shards_per_part).cast("int")
    messages = map_batches(texts, counter.count_texts, schema)
    manifests = []
    for length in range(order, 0, -1):
        packets = messages.where(col("packet").isNotNull()).drop("stored")
        partitioned = packets.repartitionById(n_parts, part_id).sortWithinPartitions(
            "kind", "shard"
        )
        merged = map_batches(
            partitioned,
            lambda batches, n=length: counter.merge_parts(batches, n),
            schema,
        )
        messages = settle(merged)
        metadata = messages.where(col("stored").isNotNull())
        manifests.append(
            metadata.select("kind", lit(length).alias("length"), "stored.*")
        )
    return stack(manifests)
