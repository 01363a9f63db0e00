"""Forecast daily revenue per category.

Most categories are too sparse to estimate their own seasonality, so it is learned from all sales combined.
One ridge regression fits the daily level from the month, the days after payday and a trend, and a second
fits a multiplier for each weekday. The forecast is then allocated by each category's historical revenue share.
Training uses every day through the cutoff, even those with negative net revenue, and weights recent days higher.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from tillbook.analytics.revenue import category_revenue
from tillbook.frames import union_all
from tillbook.functions import money
from tillbook.functions.dates import Period
from tillbook.models.linear import fit_linear
from tillbook.schema import TOTAL
from tillbook.scratch import materialize

# The age in days at which an observation gets half weight, for seasonality and for category shares.
_SEASONALITY_DECAY_DAYS = 1095
_SHARE_DECAY_DAYS = 365
_DAYS_AFTER_PAYDAY = 4


def _season_features(cutoff: date) -> list[Column]:
    return [
        *[F.month("fecha") == month for month in range(1, 13)],
        dayofmonth("fecha") <= _DAYS_AFTER_PAYDAY,
        datediff("fecha", lit(cutoff)) / 365,
    ]


def _recency_weight(cutoff: date, decay_days: int) -> Column:
    return 1 / (1 + F.pow(datediff(lit(cutoff), "fecha") / decay_days, 2))


def _overall_forecast(history: DataFrame, cutoff: date) -> Column:
    """Return the revenue forecast for all categories combined, as an expression over `fecha`.

    The shorter the history, the more regularization shrinks the forecast towards the mean.
    """
    calendar = history.select(
        explode(sequence(F.min("fecha"), lit(cutoff))).alias("fecha")
    )
    series = materialize(
        union_all([history, calendar])
        .groupBy("fecha")
        .agg(money.total("total").alias("total"))
    )
    num_days, scale = series.agg(count("*"), avg(F.abs("total")).cast("double")).first()
    if not scale:
        return lit(0.0)
    ridge = LinearRegression(
        regParam=1 / num_days, standardization=False, solver="normal"
    )
    fit = partial(
        fit_linear,
        ridge,
        series,
        label=col("total") / scale,
        importance=_recency_weight(cutoff, _SEASONALITY_DECAY_DAYS),
    )
    level = fit(_season_features(cutoff))
    prediction = fit(
        [
            when(dayofweek("fecha") == weekday, level).otherwise(0.0)
            for weekday in range(1, 8)
        ]
    )
    return greatest(prediction * scale, lit(0.0))


def forecast_revenue(sales: DataFrame, products: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the month after the cutoff, with actuals and a seasonal naive baseline that repeats the last week."""
    daily_revenue = materialize(category_revenue(sales, products, "fecha"))
    history = daily_revenue.filter(col("fecha") <= cutoff)
    weighted_revenue = (col("total") * _recency_weight(cutoff, _SHARE_DECAY_DAYS)).cast(
        TOTAL
    )
    weights = history.groupBy("categoria").agg(
        greatest(money.total(weighted_revenue), lit(0)).alias("weight")
    )
    share = coalesce(
        money.ratio(col("weight"), weights.agg(F.sum("weight")).scalar()), lit(0.0)
    )
    start = lit(cutoff + timedelta(days=1))
    forecast_dates = sequence(start, date_sub(add_months(start, 1), 1))
    forecast_grid = weights.select(
        "categoria", share.alias("share"), explode(forecast_dates).alias("fecha")
    )
    actual = daily_revenue.filter(col("fecha") > cutoff).withColumnRenamed(
        "total", "actual"
    )
    baseline = (
        daily_revenue.filter(Period(cutoff - timedelta(days=6), cutoff).contains())
        .withColumn("later", explode(forecast_dates))
        .filter(dayofweek("later") == dayofweek("fecha"))
        .select(
            "categoria", col("later").alias("fecha"), col("total").alias("baseline")
        )
    )
    return (
        union_all([forecast_grid, actual, baseline])
        .groupBy("categoria", "fecha")
        .agg(
            *[money.total(name).alias(name) for name in ("actual", "baseline")],
            F.max("share").alias("share"),
        )
        .dropna(subset="share")
        .withColumn("forecast", col("share") * _overall_forecast(history, cutoff))
        .drop("share")
    )
