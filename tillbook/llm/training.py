"""Shared training utilities for the classifiers: size-limited stratified sampling and an L-BFGS optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64

from tillbook.operators.joins import join_aggregate
from tillbook.scratch import materialize


@dataclass(frozen=True)
class SampleLimit:
    """The maximum row count and total text bytes of a training sample."""

    rows: int
    text_bytes: int


def with_text_keys(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` along with each text's hash (`text_key`) and byte length (`text_bytes`)."""
    return docs.select(
        *columns,
        xxhash64("text").alias("text_key"),
        octet_length("text").alias("text_bytes"),
    )


def balanced_sample(
    docs: DataFrame, labelled_keys: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Sample distinct, untruncated texts evenly across all `label` values, up to `limit`.

    `labelled_keys` holds the `with_text_keys` columns and a `label`. Only the hash keys are ranked, so the
    selection is deterministic and shuffles no text. Returns `text`, `text_key`, `label` and `weight`, the
    number of distinct texts with that label that the row represents.
    """
    eligible = labelled_keys.filter(col("text_bytes").between(1, limit.text_bytes))
    distinct_keys = materialize(
        eligible.select("label", "text_key", "text_bytes").distinct()
    )
    # Hash keys are uniformly distributed, so a key's value approximates its rank within its label without a sort.
    approx_rank = (col("text_key") / 2.0**64 + 0.5) * col("count")
    sort_columns = ("turn", "text_key", "label")
    sampled_keys = (
        join_aggregate(distinct_keys, distinct_keys.groupBy("label").count(), "label")
        .withColumn("turn", approx_rank)
        .orderBy(*sort_columns)
        .limit(limit.rows)
        .withColumn(
            "bytes_so_far", F.sum("text_bytes").over(Window.orderBy(*sort_columns))
        )
        .filter(col("bytes_so_far") <= limit.text_bytes)
        .select(
            "text_key",
            "label",
            (col("count") / count("*").over(Window.partitionBy("label"))).alias(
                "weight"
            ),
        )
    )
    texts = docs.select("text", xxhash64("text").alias("text_key"))
    return texts.join(broadcast(sampled_keys), "text_key").dropDuplicates(
        ["text_key", "label"]
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over recent (step, gradient delta) pairs."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction = direction * (step @ grad_delta / (grad_delta @ grad_delta))
    for step, grad_delta in history:
        direction = (
            direction
            + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS, starting at zero. `objective` returns its value and gradient."""
    params = np.zeros(num_params)
    history = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        step = _lbfgs_direction(gradient, history)
        if -(step @ gradient) <= 1e-6 * loss:
            break
        for _ in range(40):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (step @ gradient):
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params
