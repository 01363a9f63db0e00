"""Approximate aggregations using sketches: bounded-size summaries built per task and merged by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from tillbook.functions.sketches import distinct_estimate, distinct_sketch, merge_salt
from tillbook.operators import periods
from tillbook.operators.star import with_products

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_sketches(sales: DataFrame) -> DataFrame:
    """Return each day's sale count and HyperLogLog sketches of its distinct customers and products."""
    return (
        sales.dropna(subset="fecha")
        .groupBy("fecha")
        .agg(
            count("*").alias("sale_count"),
            distinct_sketch(col("cliente_id")).alias("buyers"),
            distinct_sketch(col("producto_id")).alias("products"),
        )
    )


def estimate_period_counts(sketches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's exact sale count and approximate distinct buyers and products from daily sketches."""
    estimates = (
        periods.join_covered_days(periods.clamp_periods(requests, sketches), sketches)
        .groupBy("solicitud_id")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            *[
                distinct_estimate(hll_union_agg(name)).alias(name)
                for name in ("buyers", "products")
            ],
        )
    )
    return (
        requests.select("solicitud_id")
        .join(estimates, "solicitud_id", "left")
        .fillna(0)
    )


def amount_quantiles(
    sales: DataFrame, products: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Summarize amounts per category: exact count, min and max, and quantiles with rank error <= 1 / `accuracy`."""
    quantiles = percentile_approx("monto_total", list(QUANTILES.values()), accuracy)
    return (
        with_products(sales.dropna(subset="monto_total"), products)
        .groupBy("categoria")
        .agg(
            count("*").alias("sale_count"),
            F.min("monto_total").alias("min_amount"),
            F.max("monto_total").alias("max_amount"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )


def find_heavy_hitters(sales: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return customers and products in more than `min_share` of sales with a non-null id, with estimated counts.

    Uses a single scan and does not shuffle ids. A frequent-items sketch with k entries has a count error
    of at most 3.5 / k of the rows, which here is under a quarter of `min_share`. Filtering at three
    quarters of `min_share` therefore returns every id above `min_share` and none below half of it.
    """
    id_cols = ["cliente_id", "producto_id"]
    max_items_tracked = lit(int(16 / min_share))
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("id"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share) + 1)
    )
    return (
        sales.withColumn("group", merge_salt())
        .unpivot("group", id_cols, "column_name", "id")
        .dropna(subset="id")
        .groupBy("column_name", "group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("row_count"))
        .select(
            "column_name", inline(top_items).alias("id", "estimated_rows"), "row_count"
        )
        .filter(col("estimated_rows") > col("row_count") * (0.75 * min_share))
    )
