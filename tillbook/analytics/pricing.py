"""List price history and comparisons of billed amounts with list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, when

from tillbook.functions import money
from tillbook.functions.dates import month_start
from tillbook.operators import history
from tillbook.operators.joins import join_aggregate
from tillbook.operators.merge import latest
from tillbook.operators.star import Star, with_categories, with_match_count
from tillbook.schema import ARRIVAL_ORDER


def get_list_prices(products: DataFrame) -> DataFrame:
    """Return one `precio` per priced product, taking the maximum for duplicate ids."""
    return (
        products.dropna(subset=["producto_id", "precio"])
        .groupBy("producto_id")
        .agg(F.max("precio").alias("precio"))
    )


def _get_price_updates(incoming_products: DataFrame) -> DataFrame:
    return incoming_products.select("producto_id", "precio", *ARRIVAL_ORDER).dropna(
        subset="precio"
    )


def build_price_history(products: DataFrame, incoming_products: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's list price. The stored price has no start time.

    Updates received at the same timestamp are deduplicated to the last one, so an error corrected
    within the same batch does not create a version.
    """
    updates = latest(
        _get_price_updates(incoming_products),
        "producto_id",
        "recibido",
        order=["lote_id", "fila"],
    )
    all_prices = updates.drop("lote_id", "fila").unionByName(
        get_list_prices(products), allowMissingColumns=True
    )
    return history.versions(all_prices, "producto_id", "recibido", "precio")


def join_prices_as_of(
    sales: DataFrame, products: DataFrame, incoming_products: DataFrame
) -> DataFrame:
    """Join each sale to the latest list price received before the sale date, falling back to the stored price."""
    dated_updates = _get_price_updates(incoming_products).withColumn(
        "fecha", date_add(col("recibido").cast("date"), 1)
    )
    changes = latest(dated_updates, "producto_id", "fecha").withColumnRenamed(
        "precio", "update"
    )
    priced = history.join_as_of(sales, changes, "producto_id", "fecha", "update")
    price = coalesce("update", "precio")
    source = (
        when(col("update").isNotNull(), "update")
        .when(price.isNotNull(), "stored")
        .otherwise("none")
    )
    return join_aggregate(
        priced, get_list_prices(products), "producto_id", "left"
    ).select(
        "venta_id",
        "producto_id",
        "fecha",
        "cantidad",
        "monto_total",
        price.alias("precio_unitario"),
        source.alias("price_source"),
        money.list_amount(col("cantidad"), price).alias("total_calculado"),
    )


def billed_vs_list(star: Star) -> DataFrame:
    """Compare the billed and list-price amounts of report rows by month and category."""
    sales = star.sales.dropna(subset=["fecha", "cantidad", "monto_total"])
    sales = with_match_count(sales, star.customers, "cliente_id", "customer_rows")
    billed = col("monto_total")
    listed = money.list_amount(col("cantidad"), col("precio"))
    comparisons = {
        "rows_below": billed < listed,
        "rows_equal": billed == listed,
        "rows_above": billed > listed,
    }
    row_weight = col("customer_rows") * col("product_rows")
    return (
        with_categories(sales, star.products.dropna(subset="precio"), "precio")
        .groupBy(month_start(), "categoria")
        .agg(
            money.total(billed, row_weight).alias("billed"),
            money.total(listed, row_weight).alias("list_amount"),
            *[
                F.sum(when(condition, row_weight).otherwise(0)).alias(name)
                for name, condition in comparisons.items()
            ],
        )
        .select(
            "month_start",
            "categoria",
            "billed",
            "list_amount",
            (col("billed") - col("list_amount")).alias("difference"),
            *comparisons,
            money.ratio(col("billed"), col("list_amount")).alias("billed_ratio"),
        )
    )
