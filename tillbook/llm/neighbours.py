"""Approximate nearest neighbours by cosine similarity, using random-projection forests and exact reranking.

Vectors are hash-partitioned by id into shards of bounded size, so dense regions cannot skew a task.
Each shard is indexed with a forest and searched by every query block, and the per-shard results are
merged. The search depth needed depends on the data, so each shard calibrates it against brute force.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillbook.llm.forest import build_tree, iter_leaves_best_first

# Takes a shard's unit vectors and returns a function that maps a unit query vector to candidate row indices.
IndexBuilder = Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class ForestConfig:
    """Per-shard forest settings. Searches visit as many leaves as `probes` sampled rows need to reach `recall`."""

    trees: int = 16
    leaf_size: int = 64
    recall: float = 0.97
    probes: int = 64
    seed: int = 0


@dataclass(frozen=True)
class BlockSizes:
    """Approximate number of vectors and queries per task."""

    vectors: int = 20_000
    queries: int = 20_000


def _forest_index(config: ForestConfig, k: int) -> IndexBuilder:
    def build_index(unit_vectors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        rng = np.random.default_rng(config.seed)
        rows = np.arange(len(unit_vectors))
        trees = [
            build_tree(unit_vectors, rows, max(config.leaf_size, 2 * k + 2), rng)
            for _ in range(config.trees)
        ]
        leaves_needed = [1]
        for probe in rng.permutation(rows)[: config.probes]:
            missing = set(
                np.argsort(-(unit_vectors @ unit_vectors[probe]))[: k + 1].tolist()
            ) - {probe}
            for n_visited, leaf in enumerate(
                iter_leaves_best_first(trees, unit_vectors[probe]), 1
            ):
                found = missing.intersection(leaf.tolist())
                leaves_needed += [n_visited] * len(found)
                if not (missing := missing - found):
                    break
        max_leaves = max(
            math.ceil(np.quantile(leaves_needed, config.recall)), config.trees
        )

        def find_candidates(query: np.ndarray) -> np.ndarray:
            leaves = list(islice(iter_leaves_best_first(trees, query), max_leaves))
            return np.flatnonzero(np.bincount(np.concatenate(leaves)))

        return find_candidates

    return build_index


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as float64, each scaled by a power of two to avoid overflow without changing cosines."""
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("rd,rd->r", vectors, vectors))


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, build_index: IndexBuilder
) -> list[tuple[int, int, float]]:
    """Return the shard's top `k` matches per query. Duplicate vectors are indexed once and mapped back to their ids."""
    vectors, inverse_indices = np.unique(
        _to_scaled_matrix(shard), axis=0, return_inverse=True
    )
    ids_by_vector: list[list[int]] = [[] for _ in vectors]
    for vec_id, vector_idx in sorted(
        zip(shard["vec_id"].to_pylist(), inverse_indices.ravel().tolist(), strict=True)
    ):
        ids_by_vector[vector_idx].append(vec_id)
    norms = _norms(vectors)
    query_vectors = _to_scaled_matrix(queries)
    results = []
    find_candidates = build_index(vectors / norms[:, None])
    for query_id, query, query_norm in zip(
        queries["vec_id"].to_pylist(), query_vectors, _norms(query_vectors), strict=True
    ):
        rows = find_candidates(query / query_norm)
        scores = np.einsum("rd,d->r", vectors[rows], query) / (norms[rows] * query_norm)
        top_mask = scores >= np.sort(scores)[-k - 1 :][0]
        matches = [
            (-score, vec_id)
            for row, score in zip(rows[top_mask], scores[top_mask])
            for vec_id in ids_by_vector[row][: k + 1]
        ]
        results += [
            (query_id, vec_id, -neg_score)
            for neg_score, vec_id in sorted(matches)
            if vec_id != query_id
        ][:k]
    return results


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(
        vector, lambda component: coalesce(F.abs(component) < math.inf, lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists(vector, lambda component: component != 0)
    )
    return df.filter(is_valid).select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    blocks: BlockSizes,
    build_index: IndexBuilder,
) -> DataFrame:
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    partition_counts = {
        "shard": vectors.count() // blocks.vectors + 1,
        "block": queries.count() // blocks.queries + 1,
    }

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> DataFrame:
        return (
            df.groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
            .withColumn("is_query", lit(partition_col == "block"))
            .withColumn(
                partition_col,
                pmod(xxhash64("vec_id"), lit(partition_counts[partition_col])),
            )
            .withColumn(
                replica_col,
                explode(
                    sequence(
                        lit(0).cast("bigint"), lit(partition_counts[replica_col] - 1)
                    )
                ),
            )
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        results = (
            _search_shard(tile.filter(~is_query), tile.filter(is_query), k, build_index)
            if 0 < is_query.mean() < 1
            else []
        )
        result_type = pa.struct(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_struct_array(pa.array(results, result_type))

    tile_id = col("shard") * partition_counts["block"] + col("block")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        partition_and_replicate(vectors, "shard", "block")
        .unionByName(partition_and_replicate(queries, "block", "shard"))
        .select(
            "vec_id",
            "vector",
            "is_query",
            tile_id.alias("tile"),
            size("vector").alias("dimensions"),
        )
        .groupBy("tile", "dimensions")
        .applyInArrow(search_tile, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    forest: ForestConfig = ForestConfig(),
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query: `query_id`, `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id
    or a vector of a different dimension, and ties go to the smaller id. Rows are skipped if the id is null or
    the vector is null, empty, zero, or has a null or non-finite component. Rows that share an id are
    deduplicated to the smallest vector. The result is empty if there are no vectors or no queries.
    """
    return _search(vectors, queries, k, blocks, _forest_index(forest, k))


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Find exact neighbours by brute force, as ground truth for measuring the recall of `nearest_neighbours`."""
    return _search(
        vectors,
        queries,
        k,
        blocks,
        lambda unit_vectors: lambda _: np.arange(len(unit_vectors)),
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in `approximate`, or 1 if `exact` is empty."""
    hits = approximate.select("query_id", "vec_id", lit(1).alias("hit"))
    n_total, n_hits = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(count("*"), count("hit"))
        .first()
    )
    return n_hits / n_total if n_total else 1.0
