"""Exact k-nearest-neighbour search using a block matrix join over int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is
one unit of work. Dot products of the int8 codes give lower and upper bounds on every distance.
Only pairs that the bounds cannot prune are evaluated in double precision, so results stay exact.
Heaps track the top k for each query, first within a block pair and then across block pairs.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from brewtally.llm.runtime import (
    Batches,
    map_batches,
    get_shuffle_partitions,
    ship_package_to_workers,
)

BLOCK_VALUES = 1 << 20
_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_MAX_QUANTISED_CODE = 127
_ROUNDING_TOLERANCE = 1e-7
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors and their approximation `scales * codes`, with L2 error bounded by `errors`."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squared_norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> QuantisedVectors:
        max_abs = np.abs(vectors).max(axis=1)
        codes = np.rint(vectors / max_abs[:, None] * _MAX_QUANTISED_CODE).astype(
            np.int8
        )
        scales = max_abs / _MAX_QUANTISED_CODE
        dequantised = codes * scales[:, None]
        squared_norms = np.square(dequantised).sum(axis=1)
        tolerance = _ROUNDING_TOLERANCE * np.sqrt(squared_norms)
        errors = np.linalg.norm(vectors - dequantised, axis=1) + tolerance
        return cls(ids, vectors, codes, scales, squared_norms, errors)

    def distance_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on pairwise distances, using the triangle inequality."""
        # BLAS has no int8 matrix multiply, but floats represent these integer sums exactly.
        fits_float32 = self.codes.shape[1] * _MAX_QUANTISED_CODE**2 < 1 << 24
        dtype = np.float32 if fits_float32 else np.float64
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        squared_distances = dot_products * np.outer(-2 * self.scales, other.scales)
        squared_distances += self.squared_norms[:, None]
        squared_distances += other.squared_norms
        estimate = np.sqrt(np.maximum(squared_distances, 0))
        error = self.errors[:, None] + other.errors
        return estimate - error, estimate + error


def _split_into_tiles(block: pa.Table, tile_rows: int) -> list[QuantisedVectors]:
    ids = block["id"].to_numpy()
    values = block["vector"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(ids), -1)
    tile_slices = (
        slice(start, start + tile_rows) for start in range(0, len(ids), tile_rows)
    )
    return [
        QuantisedVectors.of(ids[tile_slice], vectors[tile_slice])
        for tile_slice in tile_slices
    ]


def _update_top_k_heaps(
    queries: QuantisedVectors, candidates: QuantisedVectors, heaps: list[list], k: int
) -> None:
    """Update each query's top-k heap of (-distance, -id), whose root is the farthest neighbour."""
    lower, upper = queries.distance_bounds(candidates)
    is_self_match = queries.ids[:, None] == candidates.ids
    upper[is_self_match] = np.inf
    thresholds = np.array([-heap[0][0] if len(heap) == k else np.inf for heap in heaps])
    if upper.shape[1] >= k:
        thresholds = np.fmin(thresholds, np.partition(upper, k - 1, axis=1)[:, k - 1])
    needs_rescore = ~(lower > thresholds[:, None]) & ~is_self_match
    for row in np.flatnonzero(needs_rescore.any(axis=1)):
        ids, heap = candidates.ids[needs_rescore[row]], heaps[row]
        squared_diffs = np.square(
            candidates.vectors[needs_rescore[row]] - queries.vectors[row]
        )
        distances = np.sqrt(np.cumsum(squared_diffs, axis=1)[:, -1])
        top_k = np.lexsort((ids, distances))[:k]
        for distance, candidate_id in zip(
            distances[top_k].tolist(), ids[top_k].tolist()
        ):
            push = heapq.heappush if len(heap) < k else heapq.heappushpop
            push(heap, (-distance, -candidate_id))


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_ids, heaps = [], []
    if queries.num_rows and candidates.num_rows:
        candidate_tiles = _split_into_tiles(candidates, _TILE_CANDIDATES)
        for query_tile in _split_into_tiles(queries, _TILE_QUERIES):
            tile_heaps = [[] for _ in query_tile.ids]
            for candidate_tile in candidate_tiles:
                _update_top_k_heaps(query_tile, candidate_tile, tile_heaps, k)
            query_ids += query_tile.ids.tolist()
            heaps += tile_heaps
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "scores": pa.array(
                [[-x[0] for x in heap] for heap in heaps], pa.list_(pa.float64())
            ),
            "vec_ids": pa.array(
                [[-x[1] for x in heap] for heap in heaps], pa.list_(pa.int64())
            ),
        }
    )


def _merge_heaps(batches: Batches, k: int) -> Batches:
    """Merge streamed partial results into each query's top k. Input must be sorted by query id."""
    partials = chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in batches
    )
    rows = []
    for query_id, query_partials in groupby(partials, itemgetter(0)):
        neighbours = chain.from_iterable(
            zip(scores, ids) for _, scores, ids in query_partials
        )
        for rank, (score, vec_id) in enumerate(heapq.nsmallest(k, neighbours), 1):
            rows.append(
                {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}
            )
        if len(rows) >= 10_000:
            yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_vectors = vectors.filter(col("id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.withColumn("length", size("vector"))


def _block_count(vectors: DataFrame, block_values: int) -> int:
    return math.ceil((vectors.agg(F.sum("length")).first()[0] or 1) / block_values)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find the `k` nearest candidates for each query.

    Returns `query_id`, `rank`, `vec_id` and `score` (Euclidean distance). Ties go to the smaller
    id, and a candidate with the query's own id is skipped. Rows with a null id are dropped, as are
    vectors that are null, empty, all zero or contain a null or non-finite value. Only vectors of
    the same dimension are compared. Candidates are not deduplicated; queries are deduplicated by
    id, keeping the lexicographically smallest vector. Each block holds about `block_values` vector
    elements, which bounds task memory without affecting the results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package_to_workers(queries.sparkSession)
    query_vectors = _select_valid_vectors(queries, id_column, vector_column)
    query_vectors = query_vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    query_vectors = query_vectors.withColumn("length", size("vector"))
    candidate_vectors = _select_valid_vectors(candidates, id_column, vector_column)
    block_counts = {
        "query_block": _block_count(query_vectors, block_values),
        "candidate_block": _block_count(candidate_vectors, block_values),
    }
    group_keys = ["length", *block_counts]
    n_partitions = min(
        get_shuffle_partitions(candidate_vectors), 4 * math.prod(block_counts.values())
    )

    def group_by_block_pair(vectors: DataFrame, block_column: str, other_column: str):
        block = pmod(xxhash64("id"), lit(block_counts[block_column])).cast("int")
        other_blocks = explode(sequence(lit(0), lit(block_counts[other_column] - 1)))
        replicated = vectors.withColumn(block_column, block).withColumn(
            other_column, other_blocks
        )
        return replicated.repartition(n_partitions, *group_keys).groupBy(*group_keys)

    partial_results = (
        group_by_block_pair(query_vectors, "query_block", "candidate_block")
        .cogroup(
            group_by_block_pair(candidate_vectors, "candidate_block", "query_block")
        )
        .applyInArrow(
            lambda left, right: _search_blocks(left, right, k),
            "query_id long, scores array<double>, vec_ids array<long>",
        )
    )
    return map_batches(
        partial_results.repartition("query_id").sortWithinPartitions("query_id"),
        lambda batches: _merge_heaps(batches, k),
        "query_id long, rank int, vec_id long, score double",
    )
