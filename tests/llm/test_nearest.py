import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.llm.nearest import Tile, find_nearest_neighbours

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
STRATEGY_OPTIONS = {
    "broadcast": {},
    "blocks": {"max_broadcast_cells": -1, "block_cells": 2000},
}


@pytest.mark.parametrize("dimension", [1, 16, 1500])
def test_distance_bounds_hold_at_any_magnitude(dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.standard_normal((60, dimension)) * 10.0 ** rng.integers(
        -30, 30, (60, 1)
    )
    tile = Tile.of(np.arange(60), vectors)
    lower, upper = tile.distance_bounds(tile)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (
        tile.codes.dtype == np.int8
        and (lower <= distances).all()
        and (distances <= upper).all()
    )


def test_distance_bounds_prune_most_pairs():
    tile = Tile.of(
        np.arange(2000), np.random.default_rng(0).standard_normal((2000, 64))
    )
    lower, upper = tile.distance_bounds(tile)
    assert (lower <= np.sort(upper)[:, 10:11]).mean() < 0.03


@pytest.mark.parametrize("plan", STRATEGY_OPTIONS)
def test_ties_duplicates_and_near_duplicates_match_brute_force(
    spark, small_tasks, plan
):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((5000, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors[1::7] = vectors[1] + 1e-5 * rng.standard_normal(vectors[1::7].shape)
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    actual = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 17 = 0"), embeddings_df, **STRATEGY_OPTIONS[plan]
    ).collect()
    expected = []
    for query_id in range(0, 5000, 17):
        distances = np.sqrt(
            np.square(vectors.astype(float) - vectors[query_id]).sum(axis=1)
        )
        nearest_ids = [
            i
            for i in np.argsort(distances, kind="stable")[:11].tolist()
            if i != query_id
        ][:10]
        expected += [
            (query_id, rank, i, distances[i]) for rank, i in enumerate(nearest_ids, 1)
        ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("plan", STRATEGY_OPTIONS)
def test_handles_edge_cases_duplicate_rows_and_empty_input(spark, plan):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (3, [1.0, -3.0]),
        (4, [5.0, 0.0]),
        (5, [1.0]),
    ]
    rows = rows * 3 + [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(
        {"rank": F.lit(0), "item": F.lit("x")}
    )
    queries_df = embeddings_df.filter("vec_id NOT BETWEEN 2 AND 4")
    actual = find_nearest_neighbours(
        queries_df, embeddings_df, k=4, **STRATEGY_OPTIONS[plan]
    ).collect()
    assert sorted(actual) == [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, 4.0)]
    assert (
        find_nearest_neighbours(
            embeddings_df.limit(0), embeddings_df, **STRATEGY_OPTIONS[plan]
        ).collect()
        == []
    )
    assert (
        find_nearest_neighbours(
            embeddings_df, embeddings_df.limit(0), **STRATEGY_OPTIONS[plan]
        ).collect()
        == []
    )
