"""Customer analytics: statements, RFM scores, cohort retention and inactivity.

Sales are always pre-aggregated to one row per customer and day or month. This limits skew in windows
and joins, because hot keys such as the walk-in account and wholesalers have at most one row per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    months_between,
    posexplode,
    when,
)

from tillbook.frames import union_all
from tillbook.functions import money
from tillbook.functions.dates import Period, month_start
from tillbook.operators.ordering import with_exclusive_prefix_sum
from tillbook.operators.star import Star
from tillbook.schema import CUSTOMERS, PRODUCTS, TOTAL, TableSpec
from tillbook.scratch import materialize


def filter_attributed_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a non-null customer id and date."""
    return sales.filter(col("cliente_id").isNotNull() & col("fecha").isNotNull())


def days_to_last_sale(date_col: Column | str, sales: DataFrame) -> Column:
    """Return the number of days from `date_col` to the latest date in `sales`."""
    return datediff(sales.agg(F.max("fecha")).scalar(), date_col)


def _names_by_id(dimension: DataFrame, key: str) -> DataFrame:
    """Deduplicate to one row per non-null id, keeping the name that sorts first."""
    return (
        dimension.dropna(subset=key).groupBy(key).agg(F.min("nombre").alias("nombre"))
    )


def build_monthly_statements(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each known customer's purchases, refunds and running total for each month with sales."""
    amount = col("monto_total")
    monthly = (
        filter_attributed_sales(sales)
        .groupBy("cliente_id", month_start())
        .agg(
            count("*").alias("sale_count"),
            money.total(when(amount > 0, amount)).alias("purchases"),
            money.total(when(amount < 0, amount)).alias("refunds"),
        )
    )
    running_window = Window.partitionBy("cliente_id").orderBy("month_start")
    return monthly.join(_names_by_id(customers, "cliente_id"), "cliente_id").select(
        "cliente_id",
        "month_start",
        col("nombre").alias("cliente"),
        "sale_count",
        "purchases",
        "refunds",
        F.sum(col("purchases") + col("refunds"))
        .over(running_window)
        .alias("running_total"),
    )


def rfm_scores(sales: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value by the share of buyers ranked strictly lower.

    The three distributions are ranked in one distributed pass over their distinct values. This yields
    a minimum threshold for each score, so customers can be scored without a join.
    """
    buyers = materialize(
        filter_attributed_sales(sales)
        .groupBy("cliente_id")
        .agg(
            F.max("fecha").alias("last"),
            count_distinct("fecha").alias("frequency"),
            money.total("monto_total").alias("monetary"),
        )
        .select(
            "cliente_id",
            days_to_last_sale("last", sales).alias("recency_days"),
            "frequency",
            "monetary",
        )
    )
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = posexplode(
        array([value.cast(TOTAL) for value in measures.values()])
    ).alias("measure", "value")
    counts = buyers.select(values).groupBy("measure", "value").count()
    ranked, total_count = with_exclusive_prefix_sum(
        counts, ["measure", "value"], "count", "before"
    )

    buyer_count = max(total_count // len(measures), 1)
    count_below = col("before") - col("measure").cast("long") * buyer_count
    bucket = call_function("div", count_below * num_buckets, lit(buyer_count)) + 1
    thresholds = (
        ranked.groupBy("measure", bucket.alias("score"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def score(measure_index: int, value: Column) -> Column:
        eligible_scores = [
            when(value >= row.least, row.score)
            for row in thresholds
            if row.measure == measure_index
        ]
        return array_max(array(lit(1), *eligible_scores))

    return buyers.withColumns(
        {name: score(i, value) for i, (name, value) in enumerate(measures.items())}
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Group customers by first purchase month and compute each cohort's monthly retention and revenue."""
    monthly = (
        filter_attributed_sales(sales)
        .groupBy("cliente_id", month_start())
        .agg(money.total("monto_total").alias("total"))
    )
    months_since = (
        months_between("month_start", "cohort_month").cast("int").alias("months_since")
    )
    return (
        monthly.withColumn(
            "cohort_month", F.min("month_start").over(Window.partitionBy("cliente_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), money.total("total").alias("total"))
        # Every customer is active in their first month, so the maximum active count is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "total",
        )
    )


def find_inactive_ids(star: Star, period: Period) -> DataFrame:
    """Return customers and products with no sales in `period`, with the nearest sale dates before and after it."""
    sale_date = col("fecha")

    def find_inactive(spec: TableSpec, dimension: DataFrame) -> DataFrame:
        activity = star.sales.groupBy(spec.key).agg(
            bool_or(period.contains()).alias("active"),
            F.max(when(sale_date < lit(period.first), sale_date)).alias(
                "last_sale_before"
            ),
            F.min(when(sale_date > lit(period.last), sale_date)).alias(
                "first_sale_after"
            ),
        )
        return (
            _names_by_id(dimension, spec.key)
            .join(activity, spec.key, "left")
            .filter(~col("active").eqNullSafe(True))
            .select(
                lit(spec.name).alias("table_name"),
                col(spec.key).alias("id"),
                "nombre",
                "last_sale_before",
                "first_sale_after",
            )
        )

    return union_all(
        [
            find_inactive(CUSTOMERS, star.customers),
            find_inactive(PRODUCTS, star.products),
        ]
    )
