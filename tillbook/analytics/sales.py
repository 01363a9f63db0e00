"""Sales report: detail rows, KPIs and category summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    desc_nulls_first,
    lit,
    rank,
    when,
)

from tillbook.frames import create_small_df
from tillbook.functions import money
from tillbook.functions.dates import ALL_DATES, Period
from tillbook.operators import periods
from tillbook.operators.headline import (
    KPI_COLUMNS,
    roll_up_totals,
    compute_kpis_with_period,
    headline,
    name_totals,
)
from tillbook.operators.joins import join_aggregate, repartition_by_keys
from tillbook.operators.ordering import (
    row_salt,
    with_row_number,
    with_exclusive_prefix_sum,
)
from tillbook.operators.star import (
    Star,
    customer_totals,
    product_totals,
    build_report_rows,
    with_products,
)
from tillbook.scratch import materialize

BRIEF_COLUMNS = ["fecha", "cliente", "producto", "monto_total"]
DETAIL_COLUMNS = ["venta_id", "fecha", "cliente", "producto", "cantidad", "monto_total"]


def sort_by_date_desc(df: DataFrame) -> DataFrame:
    """Sort report rows by date descending. The sale id and a salt spread hot dates or ids across partitions."""
    salt = row_salt(*df.columns)
    return (
        df.withColumn("spread", salt)
        .orderBy(desc("fecha"), "venta_id", "spread")
        .drop("spread")
    )


def brief_rows(star: Star, period: Period = ALL_DATES) -> DataFrame:
    """Return the date, customer, product and amount of each report row."""
    return build_report_rows(star, period).select(BRIEF_COLUMNS)


def detail_rows(star: Star, period: Period = ALL_DATES) -> DataFrame:
    """Return the `brief_rows` columns plus the sale id and quantity."""
    return build_report_rows(star, period).select(DETAIL_COLUMNS)


def numbered_detail_rows(star: Star, period: Period = ALL_DATES) -> DataFrame:
    """Return the detail rows with `row_no` assigned from newest to oldest."""
    numbered = with_row_number(
        detail_rows(star, period), [desc("fecha"), "venta_id"], "row_no"
    )
    return numbered.select("row_no", *DETAIL_COLUMNS)


def priced_rows(star: Star, period: Period = ALL_DATES) -> DataFrame:
    """Return report rows with both billed and list-price amounts."""
    return build_report_rows(star, period).select(
        "venta_id",
        "cliente",
        "producto",
        "categoria",
        "fecha",
        "cantidad",
        col("precio").alias("precio_unitario"),
        "monto_total",
        money.list_amount(col("cantidad"), col("precio")).alias("total_calculado"),
    )


def compute_kpis(star: Star, period: Period = ALL_DATES) -> DataFrame:
    """Return the period's KPIs and its first and last sale dates. The result is empty if there are no report rows."""
    return compute_kpis_with_period(
        star.with_sales(star.sales.filter(period.contains()))
    )


def compute_kpis_by_request(star: Star, requests: DataFrame) -> DataFrame:
    """Return the KPIs for each request whose period has report rows.

    Sales are pre-aggregated once per date segment (`stretch`), a group of days covered by the same periods.
    Only these partial sums are replicated for overlapping periods, and requests for the same period
    share one result.
    """
    period_cols = ["fecha_inicio", "fecha_fin"]
    sale_dates = materialize(star.sales.select("fecha").dropna().distinct())
    clamped_requests = periods.clamp_periods(requests, sale_dates)
    covered_days = periods.join_covered_days(
        clamped_requests.select(period_cols).distinct(), sale_dates
    )
    calendar = materialize(
        covered_days.join(periods.group_days_by_coverage(covered_days), "fecha")
    )

    # Safe to broadcast: the lookup has at most one row per calendar day.
    sales = star.sales.join(
        broadcast(calendar.select("fecha", "stretch").distinct()), "fecha"
    )
    # Partition by name so the partial sums replicated for each period are aggregated without another shuffle.
    totals = repartition_by_keys(
        name_totals(star.with_sales(sales), ["stretch"], partial=True), "side", "name"
    )
    per_period = join_aggregate(
        totals, calendar.select("stretch", *period_cols).distinct(), "stretch"
    )
    kpis = headline(
        roll_up_totals(per_period, *period_cols, "side", "name"), period_cols
    )
    return join_aggregate(clamped_requests, kpis, period_cols).select(
        "solicitud_id", "destinatario", *KPI_COLUMNS
    )


def revenue_by_name(star: Star, name_col: str) -> DataFrame:
    """Return revenue and report row count per non-null value of `name_col` ('producto' or 'cliente')."""
    totals = {"producto": product_totals, "cliente": customer_totals}[name_col](star)
    return roll_up_totals(totals.dropna(subset=name_col), name_col)


def rank_names_by_revenue(star: Star, name_col: str) -> DataFrame:
    """Rank the output of `revenue_by_name` by revenue descending, breaking ties by name ascending."""
    return with_row_number(
        revenue_by_name(star, name_col), [desc("total"), name_col], "revenue_rank"
    )


def top_names_by_revenue(star: Star, name_col: str, count: int = 1) -> DataFrame:
    """Return the top `count` names in `rank_names_by_revenue` order without a full sort."""
    return revenue_by_name(star, name_col).orderBy(desc("total"), name_col).limit(count)


def aggregate_by_category(
    sales: DataFrame, products: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return the total amount, sale count and non-null amount count per category.

    Customers and dates are ignored. `weight` optionally names a column holding each sale's multiplicity.
    """
    amount = col("monto_total")
    row_weight = col(weight) if weight else lit(1)
    per_product = sales.groupBy("producto_id").agg(
        money.total(amount, row_weight).alias("total_ventas"),
        F.sum(row_weight).alias("total_transacciones"),
        F.sum(when(amount.isNotNull(), row_weight).otherwise(0)).alias("amounts"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in per_product.columns[1:]]
    return with_products(per_product, products).groupBy("categoria").agg(*sum_exprs)


def with_mean_sale(category_totals: DataFrame) -> DataFrame:
    """Add `promedio_venta` to `aggregate_by_category` output. Categories with no amounts get a null mean and total."""
    total = col("total_ventas")
    amount_count = col("amounts")
    return category_totals.withColumns(
        {
            "total_ventas": when(amount_count > 0, total),
            "promedio_venta": money.divide_to_cents(total, amount_count),
        }
    )


def rank_categories(
    sales: DataFrame, products: DataFrame, max_local_rows: int = 10_000
) -> DataFrame:
    """Rank the category summary by total descending, nulls first. Equal totals share a rank.

    Up to `max_local_rows` categories are ranked in a single task. Larger summaries use a distributed sort.
    """
    summary = with_mean_sale(aggregate_by_category(sales, products)).drop("amounts")
    order = desc_nulls_first("total_ventas")
    if len(rows := summary.take(max_local_rows + 1)) <= max_local_rows:
        local_summary = create_small_df(
            sales.sparkSession, rows, summary.schema
        ).coalesce(1)
        ranked = local_summary.withColumn(
            "revenue_rank", rank().over(Window.orderBy(order)).cast("long")
        )
    else:
        prefix_counts, _ = with_exclusive_prefix_sum(
            summary.withColumn("one", lit(1).cast("long")), [order], "one", "ahead"
        )
        ranked = prefix_counts.select(
            *summary.columns, (col("ahead") + 1).alias("revenue_rank")
        )
    return ranked.orderBy("revenue_rank", "categoria")
