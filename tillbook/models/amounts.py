"""Estimate the billed amount of a sale from its list amount and typical discounts.

Discounts depend on the quantity and the weekday. The model is the median ratio of billed to list amount over
all sales through the cutoff, which is robust to data entry errors and one-off offers. Recent sales get more
weight because only current list prices are available. A combination with too few examples falls back to its
quantity tier's median, and then to the global median.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    floor,
    greatest,
    lit,
    log10,
    log2,
    percentile,
    rint,
    when,
)

from tillbook.analytics.pricing import get_list_prices
from tillbook.functions import money
from tillbook.operators.joins import join_aggregate
from tillbook.schema import SALES
from tillbook.scratch import materialize

_MIN_EXAMPLES = 5

# Quantities above this are bucketed by powers of two.
_EXACT_QUANTITIES = 16


def _quantity_tier() -> Column:
    """Return the sale's quantity bucket. All product returns are in tier 0."""
    quantity = greatest("cantidad", lit(0))
    return (
        when(quantity > _EXACT_QUANTITIES, F.pow(2.0, ceil(log2(quantity))))
        .otherwise(quantity)
        .cast("long")
    )


def _recency_weight(cutoff: date) -> Column:
    """Return a weight with a 90-day half-life and a minimum of 1. Integer weights keep sums exact."""
    return floor(256 * F.pow(0.5, datediff(lit(cutoff), "fecha") / 90)) + 1


def _to_four_significant_digits(value: Column) -> Column:
    """Round to four significant digits, limiting the median's input to 9,000 distinct values per power of ten."""
    scale = F.pow(10.0, 3 - floor(log10(F.abs(value))))
    return when(value != 0, rint(value * scale) / scale).otherwise(0.0)


def estimate_amounts(sales: DataFrame, products: DataFrame, cutoff: date) -> DataFrame:
    """Estimate null sale amounts (role 'missing') and, for evaluation, amounts after the cutoff (role 'test')."""
    amount = col("monto_total")
    list_amount = col("list_amount")
    priced_sales = join_aggregate(
        sales.dropna(subset=["fecha", "cantidad"]),
        get_list_prices(products),
        "producto_id",
    ).select(
        *SALES.columns,
        money.list_amount(col("cantidad"), col("precio")).alias("list_amount"),
        _quantity_tier().alias("tier"),
        dayofweek("fecha").alias("weekday"),
    )

    ratio_counts = materialize(
        priced_sales.filter(
            (col("fecha") <= cutoff) & amount.isNotNull() & (list_amount != 0)
        )
        .groupBy(
            "tier",
            "weekday",
            _to_four_significant_digits(money.ratio(amount, list_amount)).alias(
                "share"
            ),
        )
        .agg(count("*").alias("count"), F.sum(_recency_weight(cutoff)).alias("weight"))
    )
    median = when(
        F.sum("count") >= _MIN_EXAMPLES, percentile("share", 0.5, col("weight"))
    )

    to_estimate = priced_sales.filter(amount.isNull() | (col("fecha") > cutoff))
    for name, keys in {"specific": ["tier", "weekday"], "general": ["tier"]}.items():
        # Safe to broadcast: there are fewer than 50 tiers and only 7 weekdays.
        to_estimate = to_estimate.join(
            broadcast(ratio_counts.groupBy(keys).agg(median.alias(name))), keys, "left"
        )
    expected_ratio = coalesce(
        "specific", "general", ratio_counts.agg(median).scalar(), lit(1.0)
    )
    role = when(amount.isNull(), "missing").otherwise("test")
    return to_estimate.select(
        *SALES.columns,
        list_amount,
        role.alias("role"),
        (list_amount * expected_ratio).alias("estimated_amount"),
    )
