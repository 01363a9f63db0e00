"""Detection of duplicate, missing and outlier sales, and of sales that the report drops or fans out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lead,
    lit,
    shiftright,
    try_add,
    when,
    xxhash64,
)

from tillbook.functions import money
from tillbook.functions.dates import month_start
from tillbook.operators.joins import join_aggregate
from tillbook.operators.ordering import lower_median, with_row_number
from tillbook.operators.star import Star, with_match_count
from tillbook.quality.constraints import repeated_values
from tillbook.schema import SALES, TOTAL

# Gap detection partitions ids into blocks of 2^16.
_BLOCK_BITS = 16


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Find sales with no null fields that differ only by id, and the excess revenue from the duplicates.

    Rows are pre-filtered by a hash of their values, so only candidate duplicates are grouped by the full values.
    """
    value_columns = SALES.columns[1:]
    complete_df = sales.dropna().withColumn("digest", xxhash64(*value_columns))
    return (
        complete_df.join(repeated_values(complete_df, "digest"), "digest", "left_semi")
        .groupBy(value_columns)
        .agg(
            count_distinct("venta_id").alias("id_count"),
            F.min("venta_id").alias("first_venta_id"),
            F.max("venta_id").alias("last_venta_id"),
        )
        .filter(col("id_count") > 1)
        .withColumn(
            "excess_amount", (col("monto_total") * (col("id_count") - 1)).cast(TOTAL)
        )
    )


def find_id_gaps(sales: DataFrame) -> DataFrame:
    """Find ranges of missing ids between the lowest and highest sale id, with the dates before and after each.

    Uses gaps-and-islands: the start and end of each run of consecutive ids are found per block. Only those
    boundaries are sorted globally, which puts the end of each run just before the start of the next.
    """
    sale_id = col("venta_id")
    block_window = Window.partitionBy(shiftright(sale_id, _BLOCK_BITS)).orderBy(sale_id)
    is_run_start = ~(lag(sale_id).over(block_window) + 1).eqNullSafe(sale_id)
    is_run_end = ~(lead(sale_id).over(block_window) - 1).eqNullSafe(sale_id)
    boundaries_df = (
        sales.dropna(subset="venta_id")
        .groupBy(sale_id)
        .agg(F.min("fecha").alias("earliest"), F.max("fecha").alias("latest"))
        .withColumn("edges", array(when(is_run_start, False), when(is_run_end, True)))
        .select(sale_id, "earliest", "latest", explode("edges").alias("closing"))
        .dropna(subset="closing")
    )
    is_end_boundary = col("closing")
    return (
        with_row_number(boundaries_df, ["venta_id", "closing"], "edge")
        .groupBy(shiftright("edge", 1))
        .agg(
            F.min(sale_id).alias("before"),
            F.max(sale_id).alias("after"),
            F.max(when(is_end_boundary, col("latest"))).alias("fecha_before"),
            F.max(when(~is_end_boundary, col("earliest"))).alias("fecha_after"),
        )
        .filter(try_add("before", lit(1)) < col("after"))
        .select(
            (col("before") + 1).alias("gap_start"),
            (col("after") - 1).alias("gap_end"),
            (col("after") - 1 - col("before")).alias("missing_count"),
            "fecha_before",
            "fecha_after",
        )
    )


def find_amount_outliers(sales: DataFrame, factor: int = 5) -> DataFrame:
    """Find sales whose unit amount is at least `factor` times above or below their product's median.

    Unit amounts are computed in whole cents, rounding half up.
    """
    unit_cents = col("unit")
    median = col("median")
    quantity = col("cantidad").cast("long")
    valid_df = sales.filter(
        col("producto_id").isNotNull() & (quantity > 0) & (col("monto_total") > 0)
    )
    total_cents = money.to_cents(col("monto_total"))
    unit_amounts_df = valid_df.withColumn(
        "unit", call_function("div", 2 * total_cents + quantity, 2 * quantity)
    )
    is_high = unit_cents >= median * factor
    is_low = unit_cents * factor <= median
    return (
        join_aggregate(
            unit_amounts_df,
            lower_median(unit_amounts_df, "producto_id", "unit", "median"),
            "producto_id",
        )
        .filter((median > 0) & (is_high | is_low))
        .select(
            *SALES.columns,
            money.from_cents(unit_cents).alias("unit_amount"),
            money.from_cents(median).alias("median_unit"),
            when(is_high, "high").otherwise("low").alias("direction"),
        )
    )


def reconcile_report(star: Star) -> DataFrame:
    """Compare row counts and amounts between the sales table and the report, by month and reason."""
    sales = with_match_count(
        star.sales, star.customers, "cliente_id", "customer_rows", "left"
    )
    sales = with_match_count(
        sales, star.products, "producto_id", "product_rows", "left"
    )
    multiplier = coalesce(
        when(col("fecha").isNotNull(), col("customer_rows") * col("product_rows")),
        lit(0),
    )
    reason = (
        when(col("fecha").isNull(), "no_date")
        .when(col("customer_rows").isNull(), "no_customer")
        .when(col("product_rows").isNull(), "no_product")
        .when(multiplier > 1, "multiplied")
        .otherwise("reported")
    )
    return sales.groupBy(month_start(), reason.alias("reason")).agg(
        count("*").alias("sale_count"),
        money.total("monto_total").alias("billed"),
        F.sum(multiplier).alias("report_rows"),
        money.total("monto_total", multiplier).alias("reported"),
    )
