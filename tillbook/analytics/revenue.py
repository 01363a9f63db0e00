"""Revenue over time, by category and by product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    desc,
    explode,
    first,
    greatest,
    inline,
    lag,
    least,
    lit,
    make_date,
    month,
    row_number,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from tillbook.functions import money
from tillbook.functions.dates import ALL_DATES, month_start
from tillbook.operators.headline import roll_up_totals
from tillbook.operators.joins import repartition_by_keys
from tillbook.operators.ordering import with_exclusive_prefix_sum
from tillbook.operators.star import (
    Star,
    date_bounds,
    product_totals,
    with_categories,
    with_match_count,
)
from tillbook.schema import TOTAL


def _distinct_buyer_flags() -> dict[str, Column]:
    """Return one flag per grouping set that is true on exactly one row per buyer in each group."""
    overall_window = Window.partitionBy("cliente_id").orderBy("month_start")
    category_window = Window.partitionBy("cliente_id", "categoria").orderBy(
        "month_start"
    )
    flags = {}
    for scope, window in (("overall", overall_window), ("category", category_window)):
        prev_month = lag("month_start").over(window)
        flags[f"month_{scope}"] = ~prev_month.eqNullSafe(col("month_start"))
        flags[f"year_{scope}"] = ~year(prev_month).eqNullSafe(year("month_start"))
        flags[f"all_{scope}"] = prev_month.isNull()
    return flags


def rollup_revenue(star: Star) -> DataFrame:
    """Roll up revenue, units, row counts and distinct buyers by month, year and all time, per category and overall.

    Sales are pre-aggregated by customer, month and category, which reduces a hot customer key to a few
    rows. Flagging each customer's first row in a group makes exact distinct buyer counts additive, so
    all six grouping sets can be computed from one small aggregate by month and category.
    """
    row_weight = col("product_rows")
    per_buyer = (
        with_categories(star.sales.filter(ALL_DATES.contains()), star.products)
        .groupBy("cliente_id", month_start(), "categoria")
        .agg(
            money.total("monto_total", row_weight).alias("total"),
            F.sum(col("cantidad") * row_weight).alias("units"),
            F.sum(row_weight).alias("rows"),
        )
    )
    flags, row_weight = _distinct_buyer_flags(), col("customer_rows")
    monthly = (
        with_match_count(
            repartition_by_keys(per_buyer, "cliente_id"),
            star.customers,
            "cliente_id",
            "customer_rows",
        )
        .withColumns(flags)
        .groupBy("month_start", "categoria")
        .agg(
            money.total("total", row_weight).alias("total"),
            *[F.sum(col(name) * row_weight).alias(name) for name in ("units", "rows")],
            *[count_if(flag).alias(flag) for flag in flags],
        )
    )
    period_starts = {
        "month": col("month_start"),
        "year": trunc("month_start", "year"),
        "all": lit(None),
    }
    grouping_sets = [
        struct(
            lit(level).alias("period_level"),
            start.alias("period_start"),
            lit(scope == "overall").alias("all_categories"),
            category.alias("categoria"),
            col(f"{level}_{scope}").alias("buyers"),
        )
        for level, start in period_starts.items()
        for scope, category in (("overall", lit(None)), ("category", col("categoria")))
    ]
    return (
        monthly.select(inline(array(grouping_sets)), "total", "units", "rows")
        .groupBy("period_level", "period_start", "all_categories", "categoria")
        .agg(
            money.total("total").alias("total"),
            coalesce(F.sum("units"), lit(0)).alias("units"),
            F.sum("rows").alias("total_registros"),
            F.sum("buyers").alias("buyers"),
        )
    )


def _build_date_spine(sales: DataFrame) -> DataFrame:
    """Generate one `fecha` row per day in the sales date range, one year at a time."""
    years = date_bounds(sales).withColumn(
        "year", explode(sequence(year("fecha_min"), year("fecha_max")))
    )
    start_date = greatest("fecha_min", make_date("year", lit(1), lit(1)))
    end_date = least("fecha_max", make_date("year", lit(12), lit(31)))
    return years.select(explode(sequence(start_date, end_date)).alias("fecha"))


def daily_trend(star: Star) -> DataFrame:
    """Return revenue for every day in the sales date range, with rolling 7-day and year-to-date totals.

    Windows are partitioned by year. The last six days of each year are replicated into the next
    partition so that the rolling totals for its first week are complete.
    """
    sales = star.sales.filter(ALL_DATES.contains())
    sales = with_match_count(sales, star.customers, "cliente_id", "customer_rows")
    sales = with_match_count(sales, star.products, "producto_id", "product_rows")
    row_weight = col("customer_rows") * col("product_rows")
    daily_sales = sales.groupBy("fecha").agg(
        money.total("monto_total", row_weight).alias("total"),
        F.sum(row_weight).alias("total_registros"),
    )
    date_spine = _build_date_spine(star.sales).withColumn("total_registros", lit(0))
    daily = roll_up_totals(
        daily_sales.unionByName(date_spine, allowMissingColumns=True), "fecha"
    )

    in_partition_year = year("fecha") == col("year")
    year_window = Window.partitionBy("year").orderBy("fecha")
    return (
        daily.withColumn(
            "year", explode(sequence(year("fecha"), year(date_add("fecha", 6))))
        )
        .withColumn("total_7d", F.sum("total").over(year_window.rowsBetween(-6, 0)))
        .withColumn(
            "year_to_date",
            F.sum(when(in_partition_year, col("total"))).over(year_window),
        )
        .filter(in_partition_year)
        .drop("year")
    )


def category_revenue(
    sales: DataFrame, products: DataFrame, period_col: Column | str
) -> DataFrame:
    """Sum dated sales into `total` by category and `period_col`. Null categories form their own group."""
    joined = with_categories(sales.filter(ALL_DATES.contains()), products)
    return joined.groupBy("categoria", period_col).agg(
        money.total("monto_total", col("product_rows")).alias("total")
    )


def category_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth."""
    month_window = Window.partitionBy("categoria").orderBy(
        year("month_start") * 12 + month("month_start")
    )

    def get_lagged_total(months_back: int) -> Column:
        return first("total").over(
            month_window.rangeBetween(-months_back, -months_back)
        )

    def growth_rate(baseline_col: str) -> Column:
        return money.ratio(col("total") - col(baseline_col), F.abs(baseline_col))

    return (
        category_revenue(sales, products, month_start())
        .withColumns(
            {
                "previous_month": get_lagged_total(1),
                "previous_year": get_lagged_total(12),
            }
        )
        .withColumns(
            {
                "month_growth": growth_rate("previous_month"),
                "year_growth": growth_rate("previous_year"),
            }
        )
    )


def top_products_by_category(star: Star, count: int = 5) -> DataFrame:
    """Return the top `count` product names by revenue for each month and category.

    Spark applies the per-group limit in each task before the shuffle, so large categories do not cause skew.
    """
    monthly = product_totals(
        star.with_sales(star.sales.select("*", month_start())), ["month_start"]
    )
    rank_window = Window.partitionBy("month_start", "categoria").orderBy(
        desc("total"), "producto"
    )
    return (
        monthly.dropna(subset="producto")
        .groupBy("month_start", "categoria", "producto")
        .agg(money.total("total").alias("total"), F.sum("units").alias("units"))
        .withColumn("revenue_rank", row_number().over(rank_window))
        .filter(col("revenue_rank") <= count)
        .select(
            "month_start", "categoria", "revenue_rank", "producto", "total", "units"
        )
    )


def classify_abc(
    revenue: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to products with a positive `total`, based on the revenue share of higher-ranked products."""
    positive_revenue = revenue.filter(col("total") > 0).select("producto", "total")
    ranked, grand_total = with_exclusive_prefix_sum(
        positive_revenue, [desc("total"), "producto"], "total", "before"
    )
    grand_total_col = lit(str(grand_total)).cast(TOTAL)
    cumulative = (col("before") + col("total")).cast(TOTAL)
    abc_class = (
        when(col("before") * 100 < grand_total_col * a_percent, "A")
        .when(col("before") * 100 < grand_total_col * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "producto",
        "total",
        cumulative.alias("cumulative_total"),
        money.ratio(cumulative, grand_total_col).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
