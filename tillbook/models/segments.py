"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillbook.analytics.customers import filter_attributed_sales, days_to_last_sale
from tillbook.functions import money
from tillbook.models.linear import COEFFICIENT_DIGITS, as_vector
from tillbook.scratch import materialize
from tillbook.session import run_concurrently

_RFM_COLUMNS = ["recency_days", "sale_count", "total"]
_MIN_TASKS = 4
_CUSTOMERS_PER_TASK = 1_000_000


def _standardise_features(rfm: DataFrame) -> tuple[list[Column], int]:
    """Return the log-transformed RFM features, scaled to zero mean and unit variance, and the customer count."""
    logs = [
        log1p(greatest(col(column).cast("double"), lit(0.0))) for column in _RFM_COLUMNS
    ]
    moments = [
        struct(F.round(avg(log), 6), F.round(stddev_pop(log), 6)) for log in logs
    ]
    num_customers, *stats = rfm.agg(count("*"), *moments).first()
    scaled = [
        (log - mean) / stddev if stddev else lit(0.0)
        for log, (mean, stddev) in zip(logs, stats, strict=True)
    ]
    return scaled, num_customers


def segment_customers(
    sales: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign a `segment` to each customer with purchases, numbered from 0 in ascending order of spend.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is kept.
    """
    rfm = materialize(
        filter_attributed_sales(sales)
        .groupBy("cliente_id")
        .agg(
            F.max("fecha").alias("last"),
            count("*").alias("sale_count"),
            money.total("monto_total").alias("total"),
        )
        .select(
            "cliente_id",
            days_to_last_sale("last", sales).alias("recency_days"),
            "sale_count",
            "total",
        )
    )
    features, num_customers = _standardise_features(rfm)
    if not num_customers:
        return rfm.withColumn("segment", lit(0))

    # Initial centroids are sampled by row position, so partitioning and order must depend only on the data.
    num_partitions = max(_MIN_TASKS, num_customers // _CUSTOMERS_PER_TASK)
    vectors = (
        rfm.repartition(num_partitions, "cliente_id")
        .sortWithinPartitions("cliente_id")
        .select(as_vector(features))
    )
    # Only the row solver handles fewer distinct points than centroids.
    fit_jobs = [
        partial(KMeans(k=num_segments, seed=seed, tol=0.01, solver="row").fit, vectors)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(sales.sparkSession, *fit_jobs),
        key=lambda model: round(model.summary.trainingCost / num_customers, 6),
    )
    centroids = sorted(
        (
            centroid.round(COEFFICIENT_DIGITS).tolist()
            for centroid in best_model.clusterCenters()
        ),
        key=lambda c: c[::-1],
    )
    distances = array(
        [
            sum(
                F.pow(x - coord, 2) for x, coord in zip(features, centroid, strict=True)
            )
            for centroid in centroids
        ]
    )
    return rfm.withColumn(
        "segment", array_position(distances, array_min(distances)).cast("int") - 1
    )
