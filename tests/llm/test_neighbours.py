"""Test the nearest-neighbour block join against a brute-force search."""

import math

import numpy as np
import pytest

from brewtally.llm import queries
from brewtally.llm.neighbours import QuantisedVectors, nearest_neighbours
from tests.building import make_dataframe
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import with_clashing_columns


def brute_force_neighbours(rows, is_query, k):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None and vector and None not in vector
        if all(map(math.isfinite, vector)) and any(vector)
    ]

    def rank_neighbours(query_id, query_vector):
        candidates = [
            row
            for row in valid_rows
            if row[0] != query_id and len(row[1]) == len(query_vector)
        ]
        sq_distances = [
            (sum((a - b) ** 2 for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        return enumerate(sorted(sq_distances)[:k], 1)

    return [
        (query_id, rank, vec_id, math.sqrt(sq_distance))
        for query_id, query_vector in dict(valid_rows).items()
        if is_query(query_id)
        for rank, (sq_distance, vec_id) in rank_neighbours(query_id, query_vector)
    ]


def vectors(spark, rows):
    return with_clashing_columns(
        make_dataframe(spark, "vec_id long, embedding array<float>", rows)
    )


@pytest.mark.parametrize("length", [1, 64, 2000])
def test_distance_bounds_contain_exact_distances(length):
    rng = np.random.default_rng(length)
    points = rng.normal(size=(60, length)) * 10.0 ** rng.integers(-20, 20, size=(60, 1))
    points[1::2] = points[::2] * (1 + 1e-9)
    quantised = QuantisedVectors.of(np.arange(60), points)
    lower, upper = quantised.distance_bounds(quantised)
    exact = np.linalg.norm(points[:, None] - points, axis=2)
    assert (
        quantised.codes.dtype == np.int8
        and (lower <= exact).all()
        and (exact <= upper).all()
    )


def test_distance_bounds_prune_most_pairs():
    points = np.random.default_rng(1).normal(size=(2000, 64))
    quantised = QuantisedVectors.of(np.arange(2000), points)
    lower, upper = QuantisedVectors.of(np.arange(20), points[:20]).distance_bounds(
        quantised
    )
    assert (lower <= np.sort(upper, axis=1)[:, [10]]).mean() < 0.03


@pytest.mark.parametrize("block_values", [200, 10**6])
def test_handles_invalid_vectors_ties_and_many_duplicates(spark, block_values):
    points = (
        np.random.default_rng(2).integers(-9, 9, size=(200, 4)).astype(float).tolist()
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [math.nan] * 4,
        [math.inf] * 4,
    ]
    low_dim_vectors = [[1.0], [2.0], [4.0], [1.0, 2.0]]
    rows = [
        *enumerate(invalid_vectors + low_dim_vectors + points + [points[0]] * 100),
        (12, points[2]),
        (None, [1.0]),
    ]
    vectors_df = vectors(spark, rows)
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, 5, block_values=block_values
    )
    assert_rows(
        neighbours_df,
        "",
        brute_force_neighbours(rows, lambda vec_id: vec_id % 3 == 0, 5),
    )


def test_empty_queries_or_candidates_return_no_neighbours(spark):
    vectors_df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    assert (
        nearest_neighbours(empty_df, vectors_df).isEmpty()
        and nearest_neighbours(vectors_df, empty_df).isEmpty()
    )


def test_sample_neighbours_match_brute_force(spark, sample):
    source = sample("sf0.1")
    rows = to_sorted_tuples(
        queries.read_table(spark, source, "embeddings"), "vec_id", "embedding"
    )
    expected = brute_force_neighbours(rows, lambda vec_id: vec_id % 100 == 0, 10)
    assert_rows(queries.embedding_neighbours(spark, source), "", expected)
