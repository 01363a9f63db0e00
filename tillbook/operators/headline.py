"""Headline KPIs: total revenue, top product, top customer and the report row count.

Revenue is grouped by exact name, so entities with the same name are combined. Ties are broken by the smallest
name in code point order. Rows with a null name count towards the totals but are excluded from the ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tillbook.functions import money
from tillbook.functions.dates import ALL_DATES
from tillbook.operators.joins import is_hot_key
from tillbook.operators.star import Star, date_bounds, with_match_count
from tillbook.schema import CUSTOMERS, PRODUCTS

KPI_COLUMNS = [
    "total",
    "producto_top",
    "monto_producto",
    "cliente_top",
    "monto_cliente",
    "total_registros",
]
PERIOD_COLUMNS = ["fecha_min", "fecha_max"]


def roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum `total` and `total_registros` over coarser groups."""
    return totals.groupBy(*keys).agg(
        money.total("total").alias("total"),
        F.sum("total_registros").alias("total_registros"),
    )


def _period_bounds() -> list[Column]:
    return [
        F.min("fecha_min").alias("fecha_min"),
        F.max("fecha_max").alias("fecha_max"),
    ]


def _totals_by_name_with_period(
    star: Star,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
    partial: bool = False,
) -> DataFrame:
    """Compute `name_totals` with each group's `PERIOD_COLUMNS`, which also cover sales without report rows."""
    sales = with_match_count(
        star.sales.filter(ALL_DATES.contains()),
        star.customers,
        CUSTOMERS.key,
        "customers",
        "left",
    )
    sales = with_match_count(sales, star.products, PRODUCTS.key, "products", "left")

    def build_side_struct(side: str, key: str, match_count_col: str) -> Column:
        is_reported = col("customers").isNotNull() & col("products").isNotNull()
        multiplicity = when(
            is_reported,
            col(match_count_col) * col(weight) if weight else col(match_count_col),
        ).otherwise(0)
        return struct(
            lit(side).alias("side"), col(key).alias("id"), multiplicity.alias("times")
        )

    def select_names(side: str, key: str, dimension: DataFrame) -> DataFrame:
        return dimension.select(
            lit(side).alias("side"), col(key).alias("id"), col("nombre").alias("name")
        )

    def aggregate_by_name(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*group_cols, "side", "name").agg(
            money.total("total").alias("total"),
            F.sum("total_registros").alias("total_registros"),
            *_period_bounds(),
        )

    side_structs = array(
        build_side_struct("producto", PRODUCTS.key, "customers"),
        build_side_struct("cliente", CUSTOMERS.key, "products"),
    )
    name_lookup = select_names("producto", PRODUCTS.key, star.products).union(
        select_names("cliente", CUSTOMERS.key, star.customers)
    )
    weighted_total = money.total("monto_total", col("times"))
    totals_by_id = (
        sales.select(
            *group_cols,
            "monto_total",
            *[col("fecha").alias(bound) for bound in PERIOD_COLUMNS],
            inline(side_structs),
        )
        .groupBy(*group_cols, "side", "id")
        .agg(
            weighted_total.alias("total"),
            F.sum("times").alias("total_registros"),
            *_period_bounds(),
        )
    )
    if not partial:
        return aggregate_by_name(totals_by_id.join(name_lookup, ["side", "id"], "left"))
    is_hot_name = is_hot_key(name_lookup, "side", "name")
    hot_totals, other_totals = (
        totals_by_id.join(name_lookup.filter(condition), ["side", "id"]).drop("id")
        for condition in (is_hot_name, ~is_hot_name)
    )
    return aggregate_by_name(hot_totals).unionByName(other_totals)


def name_totals(
    star: Star,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
    partial: bool = False,
) -> DataFrame:
    """Compute revenue and report row counts per `side` ('producto' or 'cliente') and `name` in one scan of sales.

    The report rows are never built: for each dimension, sales are weighted by their match count in the other
    and summed per id before names are joined. These totals are additive across periods and loads, unlike
    the headline KPIs.

    `partial` saves a shuffle for callers that aggregate by name downstream. Ids that share a name then
    keep separate rows, unless the name is a hot key that would skew that aggregation.
    """
    return _totals_by_name_with_period(star, group_cols, weight, partial).drop(
        *PERIOD_COLUMNS
    )


def totals_by_name_from_rows(
    report_rows: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the same result as `name_totals` from report rows that are already built."""
    return (
        report_rows.unpivot(
            [*group_cols, "monto_total"], ["producto", "cliente"], "side", "name"
        )
        .groupBy(*group_cols, "side", "name")
        .agg(
            money.total("monto_total").alias("total"),
            count("*").alias("total_registros"),
        )
    )


def headline(
    totals: DataFrame, group_cols: Sequence[str] = (), more: Sequence[Column] = ()
) -> DataFrame:
    """Return one KPI record per group of `name_totals` that has report rows, plus any aggregates in `more`."""

    def get_top_name_and_total(side: str) -> list[Column]:
        is_candidate = (col("side") == side) & col("name").isNotNull()
        top = F.min(
            when(
                is_candidate, struct((-col("total")).alias("deficit"), "name", "total")
            )
        )
        return [top["name"].alias(f"{side}_top"), top["total"].alias(f"monto_{side}")]

    # Each side covers all report rows, so either gives the overall totals.
    is_product_side = col("side") == "producto"
    return (
        totals.groupBy(*group_cols)
        .agg(
            money.total(when(is_product_side, col("total"))).alias("total"),
            *get_top_name_and_total("producto"),
            *get_top_name_and_total("cliente"),
            F.sum(when(is_product_side, col("total_registros"))).alias(
                "total_registros"
            ),
            *more,
        )
        .filter(col("total_registros") > 0)
    )


def compute_kpis_with_period(star: Star) -> DataFrame:
    """Return the KPI record with `PERIOD_COLUMNS` spanning all sales, including those without report rows."""
    return headline(_totals_by_name_with_period(star), more=_period_bounds())


def with_period(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Add `fecha_min` and `fecha_max`, the earliest and latest `fecha` in `dates_df`."""
    bounds = date_bounds(dates_df).select(struct("fecha_min", "fecha_max")).scalar()
    return df.withColumn("bounds", bounds).select(*df.columns, "bounds.*")
