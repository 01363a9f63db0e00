"""Tests for nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from tests.support.rows import make_df, read_records
from tillbook.llm import queries
from tillbook.llm.forest import build_tree, iter_leaves_best_first
from tillbook.llm.neighbours import (
    BlockSizes,
    exact_neighbours,
    nearest_neighbours,
    recall,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def pairwise_cosine_similarities(vectors):
    unit_vectors = np.array(vectors, float) / np.linalg.norm(
        np.array(vectors, float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))


def test_best_first_search_visits_each_leaf_once_starting_with_query_leaves():
    rng = np.random.default_rng(0)
    vectors = np.vstack([rng.normal(size=(700, 8)), np.ones((300, 8))])
    trees = [build_tree(vectors, np.arange(1000), 16, rng) for _ in range(3)]
    leaves = list(iter_leaves_best_first(trees, vectors[5] * (1 + 1e-9)))
    assert (
        max(map(len, leaves)) <= 16 and (np.bincount(np.concatenate(leaves)) == 3).all()
    )
    assert sum(5 in leaf for leaf in leaves[:4]) == 3


def test_query_meets_recall_target_with_exact_scores(spark, large_dir):
    ids, vectors, _ = zip(*sorted(read_records(large_dir, "embeddings")), strict=True)
    similarities = pairwise_cosine_similarities(vectors)
    rows = sorted(queries.nearest_embeddings(spark, large_dir).collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in ids[::50] for rank in range(1, 6)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [similarities[row.query_id, row.vec_id] for row in rows], abs=1e-14
    )
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score))
    assert (
        np.mean(
            [row.vec_id in np.argsort(-similarities[row.query_id])[:5] for row in rows]
        )
        >= 0.9
    )


def test_searches_clustered_vectors_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 16))[
        rng.integers(30, size=3000) * (np.arange(3000) % 3 > 0)
    ]
    points += 0.2 * rng.normal(size=points.shape)
    vectors = make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    block_sizes = BlockSizes(vectors=1600, queries=40)
    query_vectors = vectors.filter("vec_id % 29 = 0")
    similarities = pairwise_cosine_similarities(points)
    ground_truth = exact_neighbours(vectors, query_vectors, blocks=block_sizes)
    assert [row.vec_id for row in sorted(ground_truth.collect())] == np.argsort(
        -similarities[::29]
    )[:, :5].ravel().tolist()
    assert (
        recall(
            nearest_neighbours(vectors, query_vectors, blocks=block_sizes), ground_truth
        )
        >= 0.9
    )
    assert recall(ground_truth.filter("rank < 3"), ground_truth) == 0.4


def test_breaks_ties_among_identical_vectors_by_smallest_id(spark):
    vectors = spark.range(5000).selectExpr(
        "id AS vec_id", "array(0.1F, 0.7F, 0.3F) AS embedding"
    )
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id IN (2, 4000)"), blocks=BlockSizes(vectors=1000)
    )
    assert [row.vec_id for row in sorted(neighbours.collect())] == [
        0,
        1,
        3,
        4,
        5,
        0,
        1,
        2,
        3,
        4,
    ]


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_vector_rows = [
        *enumerate([[1.0, 0.0], [1e-320, 0.0], [-1e300, 1e300], [0.0, 2.0]]),
        (3, [0.0, 2.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = make_df(
        spark, VECTORS_SCHEMA, [*valid_vector_rows, *enumerate(invalid_vectors, 10)]
    ).selectExpr("*", "1 AS score", "2 AS vector")
    neighbours = sorted(
        nearest_neighbours(
            vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
        ).collect()
    )
    assert neighbours == [
        (0, 1, 1, 1),
        (0, 2, 3, 0),
        (0, 3, 2, pytest.approx(-math.sqrt(0.5))),
    ]
    empty_df = vectors.filter("false")
    assert (
        nearest_neighbours(empty_df, vectors).isEmpty()
        and nearest_neighbours(vectors, empty_df).isEmpty()
    )
