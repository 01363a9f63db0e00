"""Joins between the sales fact table and the customer and product dimensions.

A *report row* is a sale with a non-null date, joined to one matching customer row and one matching product
row. A sale with a null or unmatched foreign key has no report row, and duplicate dimension keys fan out sales.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillbook.functions import money
from tillbook.functions.dates import ALL_DATES, Period
from tillbook.operators.joins import (
    hint_broadcast_or_shuffle_hash,
    hint_shuffle_hash_if_large,
    join_aggregate,
)
from tillbook.schema import CUSTOMERS, PRODUCTS, TABLES, TableSpec


@dataclass(frozen=True)
class Star:
    """The three tables that every report reads."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame

    def tables(self) -> Iterator[tuple[TableSpec, DataFrame]]:
        """Return (spec, DataFrame) pairs in load order."""
        return zip(TABLES, (self.customers, self.products, self.sales), strict=True)

    def with_sales(self, sales: DataFrame) -> Star:
        return replace(self, sales=sales)


def with_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join sales to every matching product row, adding `producto`, `precio` and `categoria`."""
    return sales.join(products.withColumnRenamed("nombre", "producto"), PRODUCTS.key)


def with_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Join sales to every matching customer row, adding `cliente`."""
    return sales.join(
        customers.select(CUSTOMERS.key, col("nombre").alias("cliente")), CUSTOMERS.key
    )


def build_report_rows(star: Star, period: Period = ALL_DATES) -> DataFrame:
    """Return the report rows for a period.

    Both dimensions grow with the business, so each is broadcast only if its size allows. Spark splits
    skewed partitions in a shuffle join. Sales are streamed without sorting, whatever the dimension size.
    """
    sales = star.sales.filter(period.contains())
    customer_names_df = star.customers.select(CUSTOMERS.key, "nombre")
    return with_products(
        with_customers(sales, hint_broadcast_or_shuffle_hash(customer_names_df)),
        hint_broadcast_or_shuffle_hash(star.products),
    )


def with_match_count(
    sales: DataFrame,
    dimension: DataFrame,
    key: str,
    count_column: str,
    how: str = "inner",
) -> DataFrame:
    """Add the number of dimension rows that each sale matches, without fanning out the sale."""
    return join_aggregate(
        sales,
        hint_broadcast_or_shuffle_hash(
            dimension.groupBy(key).agg(count("*").alias(count_column)), dimension
        ),
        key,
        how,
    )


def with_categories(
    sales: DataFrame, products: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join sales to each distinct combination of `categoria` and `extra_columns` for their product.

    `product_rows` holds the number of product rows with that combination.
    """
    categories_df = products.groupBy(PRODUCTS.key, "categoria", *extra_columns).agg(
        count("*").alias("product_rows")
    )
    return join_aggregate(
        sales, hint_shuffle_hash_if_large(categories_df, products), PRODUCTS.key
    )


def _totals_per_id(
    sales: DataFrame,
    key: str,
    other_dimension: DataFrame,
    other_key: str,
    group_by: Sequence[str],
    weight: str | None,
) -> DataFrame:
    matched_df = with_match_count(
        sales.filter(ALL_DATES.contains()), other_dimension, other_key, "matches"
    )
    multiplier = col("matches") * col(weight) if weight else col("matches")
    return matched_df.groupBy(key, *group_by).agg(
        money.total("monto_total", multiplier).alias("total"),
        coalesce(F.sum(col("cantidad") * multiplier), lit(0)).alias("units"),
        F.sum(multiplier).alias("total_registros"),
    )


def product_totals(
    star: Star, group_by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute `total`, `units` and `total_registros` over the report rows of each product row.

    The report rows are never built: sales are weighted by their customer's row count and aggregated by
    id before the product attributes are joined. `group_by` lists additional sales columns to group by,
    and `weight` names a column holding the number of times each sale counts.
    """
    totals_df = _totals_per_id(
        star.sales, PRODUCTS.key, star.customers, CUSTOMERS.key, group_by, weight
    )
    return with_products(totals_df, hint_shuffle_hash_if_large(star.products))


def customer_totals(
    star: Star, group_by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the same metrics as `product_totals` for each customer row."""
    totals_df = _totals_per_id(
        star.sales, CUSTOMERS.key, star.products, PRODUCTS.key, group_by, weight
    )
    return with_customers(totals_df, star.customers)


def date_bounds(sales: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum date of all sales, including those excluded from the report."""
    return sales.agg(
        F.min("fecha").alias("fecha_min"), F.max("fecha").alias("fecha_max")
    )
