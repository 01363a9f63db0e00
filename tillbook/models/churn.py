"""Predict each active customer's probability of making no purchase in the next quarter.

A logistic regression is trained on a customer snapshot from one quarter before the cutoff, for which the
churn labels are known, and then applied to the snapshot at the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    count,
    count_if,
    datediff,
    exp,
    least,
    lit,
    log1p,
    struct,
    when,
)

from tillbook.analytics.customers import filter_attributed_sales
from tillbook.models.linear import fit_linear
from tillbook.scratch import materialize

_LOOK_BACK_MONTHS = 12
_HORIZON_MONTHS = 3


def _customer_snapshot(cutoff: date, months_before_cutoff: int) -> Column:
    """Aggregate a customer's distinct purchase dates into point-in-time features and a churn label."""
    sale_date = F.col("fecha")

    def month_boundary(month_offset: int) -> Column:
        return add_months(
            lit(cutoff + timedelta(days=1)), month_offset - months_before_cutoff
        )

    def count_active_days(start_month: int, end_month: int) -> Column:
        return count_if(
            (sale_date >= month_boundary(start_month))
            & (sale_date < month_boundary(end_month))
        )

    days_since_sale = when(
        sale_date < month_boundary(0), datediff(month_boundary(0), sale_date) - 1
    )
    return struct(
        F.min(days_since_sale).alias("recency_days"),
        F.max(days_since_sale).alias("tenure_days"),
        count_active_days(-_LOOK_BACK_MONTHS, 0).alias("active_days"),
        count_active_days(-_HORIZON_MONTHS, 0).alias("recent_days"),
        (count_active_days(0, _HORIZON_MONTHS) == 0).alias("churned"),
    )


def _fit_churn_probability(training_data: DataFrame) -> Column:
    num_rows, num_churned = training_data.agg(count("*"), count_if("churned")).first()
    if num_churned in (0, num_rows):
        return lit((num_churned + 1) / (num_rows + 2))
    # Expected number of visits since the last purchase, given the customer's purchase frequency.
    missed_visits = (
        F.col("recency_days")
        * F.col("active_days")
        / (least("tenure_days", lit(365)) + 30)
    )
    features = [
        log1p(col)
        for col in (
            "recency_days",
            "tenure_days",
            "active_days",
            "recent_days",
            missed_visits,
        )
    ]
    estimator = LogisticRegression(regParam=1e-3, tol=1e-5)
    return 1 / (
        1 + exp(-fit_linear(estimator, training_data, features, F.col("churned")))
    )


def predict_churn(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return `churn_probability` and the actual `churned` label for customers active in the year up to the cutoff."""
    snapshots = materialize(
        filter_attributed_sales(sales)
        .select("cliente_id", "fecha")
        .distinct()
        .groupBy("cliente_id")
        .agg(
            _customer_snapshot(cutoff, _HORIZON_MONTHS).alias("earlier"),
            _customer_snapshot(cutoff, 0).alias("present"),
        )
    )

    def get_active_customers(snapshot_column: str) -> DataFrame:
        return snapshots.select("cliente_id", f"{snapshot_column}.*").filter(
            F.col("active_days") > 0
        )

    churn_prob = _fit_churn_probability(get_active_customers("earlier")).alias(
        "churn_probability"
    )
    return get_active_customers("present").select(
        "cliente_id", "recency_days", "active_days", "churned", churn_prob
    )
