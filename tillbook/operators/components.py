"""Connected components, by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic in the longest path, and the edge count never grows. Here each step is an
aggregate and a join, so a high-degree node's neighbours are never collected in one task. Each task also
contracts its local edges, which saves most of the iterations.

Edges always point from a `node` to a smaller `parent`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from tillbook.operators.joins import join_aggregate
from tillbook.scratch import materialize

# Bounds a task's memory: two million edges at Spark's default Arrow batch size.
_BATCHES_PER_CONTRACTION = 200


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, point every node directly at the smallest node in its component."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        node_ids, endpoints = np.unique(
            np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(node_ids))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
        has_parent = node_ids[root] != node_ids
        yield pa.record_batch(
            {"node": node_ids[has_parent], "parent": node_ids[root][has_parent]}
        )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each edge at its parent's smallest parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return join_aggregate(edges, grandparents, "parent", "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and all its parents at its smallest parent."""
    return (
        join_aggregate(edges, _min_parents(edges), "node")
        .select(
            explode(array("node", "parent")).alias("node"),
            col("lowest").alias("parent"),
        )
        .filter(col("node") != col("parent"))
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges as two bigint columns.

    The roots themselves are excluded.
    """
    src_col, dst_col = input_edges.columns
    edges = input_edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    while True:
        edges = materialize(
            edges.distinct().mapInArrow(
                _contract_local_components, "node bigint, parent bigint"
            )
        )
        if _has_converged(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = _small_star(_large_star(edges))
