"""Test nearest-neighbour search against a brute-force implementation."""

import math

import numpy as np
import pytest

from keyloom.bounded import create_small_df
from keyloom.llm import queries
from keyloom.llm.neighbours import distance_bounds, nearest_neighbours, quantise
from tests import brute_force
from tests.comparison import rows
from tests.llm.helpers import with_conflicting_columns


def create_vectors_df(spark, vectors):
    return create_small_df(
        spark, list(vectors), "vec_id bigint, embedding array<double>"
    )


def brute_force_knn(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        candidates = [
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(candidates)[:k], 1)
        neighbours += [
            (query_id, rank, vec_id, round(distance, 6))
            for rank, (distance, vec_id) in ranked
        ]
    return neighbours


@pytest.mark.parametrize("width", [1, 64, 1500])
def test_distance_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(60, width)) * 10.0 ** rng.integers(-3, 4, (60, 1))
    block = quantise(np.arange(60), vectors)
    lower, upper = distance_bounds(block, block)
    exact_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    norms = np.linalg.norm(vectors, axis=1)
    assert block.codes.dtype == np.int8
    assert ((lower <= exact_distances) & (exact_distances <= upper)).all()
    assert (upper - lower < 0.03 * (norms[:, None] + norms)).all()


def test_query_has_full_recall(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in brute_force.table(data_dir, "embeddings")
    }
    expected = brute_force_knn(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 100 == 0), 10
    )
    assert rows(queries.embedding_neighbours(spark, data_dir)) == expected


@pytest.mark.parametrize(("block_values", "fan_in"), [(1 << 22, 256), (600, 8)])
def test_results_are_exact_for_any_tiling_with_many_duplicate_vectors(
    spark, block_values, fan_in
):
    matrix = np.random.default_rng(0).normal(size=(7000, 6))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    result_df = nearest_neighbours(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, 5, block_values, fan_in
    )
    assert rows(result_df) == brute_force_knn(vectors, range(0, 7000, 50), 5)


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (4, [7.0]),
    ]
    vectors = [*enumerate(invalid_embeddings, 10), *valid_rows, (None, [1.0, 0.0])]
    vectors_df = with_conflicting_columns(create_vectors_df(spark, vectors))
    query_df = vectors_df.where("vec_id NOT IN (2, 3)")
    assert rows(nearest_neighbours(query_df, vectors_df)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
    ]
    assert rows(nearest_neighbours(vectors_df.limit(0), vectors_df)) == []
    assert rows(nearest_neighbours(vectors_df, vectors_df.limit(0))) == []


def test_deduplicates_ids_with_conflicting_vectors_regardless_of_input_order(spark):
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 2.0]), (2, [1.0, 3.0])]
    query_df = create_vectors_df(spark, vectors[:1])
    forward_rows, reversed_rows = (
        rows(nearest_neighbours(query_df, create_vectors_df(spark, input_rows)))
        for input_rows in (vectors, vectors[::-1])
    )
    assert forward_rows == reversed_rows and forward_rows in (
        [(1, 1, 2, 2.0)],
        [(1, 1, 2, 3.0)],
    )
