"""Slowly changing dimension (SCD Type 2) versioning and as-of joins.

No window here spans all rows of a key. Each covers either a single day of a key or one row per day for that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    unix_date,
    when,
)

from tillbook.frames import union_all
from tillbook.operators.joins import join_aggregate

_MIN_DAY_SENTINEL = -(2**31)


def versions(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Convert observations into numbered versions with `valid_from` and `valid_to`.

    Expects at most one observation per key and timestamp; null timestamps sort first. A version
    starts whenever the value differs from the previous one and ends when the next version starts.
    """
    intraday_window = Window.partitionBy(key, "day").orderBy(time_col)
    intraday_changes = (
        observations.withColumn(
            "day",
            coalesce(unix_date(col(time_col).cast("date")), lit(_MIN_DAY_SENTINEL)),
        )
        .withColumn(
            "repeats", lag(value_col).over(intraday_window).eqNullSafe(col(value_col))
        )
        .filter(~col("repeats"))
        .withColumns(
            {
                "step": row_number().over(intraday_window),
                "next_step": lead(time_col).over(intraday_window),
            }
        )
    )

    # A day's first observation does not start a new version if it matches the previous day's last value.
    daily_window = Window.partitionBy(key).orderBy("day")
    later_days_window = (
        Window.partitionBy(key)
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_change = when(col("continued") == 1, col("second_time")).otherwise(
        col("first_time")
    )
    daily_summary = (
        intraday_changes.groupBy(key, "day")
        .agg(
            count("*").alias("steps"),
            min_by(value_col, "step").alias("opening"),
            max_by(value_col, "step").alias("closing"),
            F.min(time_col).alias("first_time"),
            F.min("next_step").alias("second_time"),
        )
        .withColumn(
            "continued",
            lag("closing").over(daily_window).eqNullSafe(col("opening")).cast("int"),
        )
        .select(
            key,
            "day",
            "continued",
            (
                F.sum(col("steps") - col("continued")).over(daily_window) - col("steps")
            ).alias("shift"),
            F.min(first_change).over(later_days_window).alias("next_change"),
        )
    )
    return (
        intraday_changes.join(daily_summary, [key, "day"])
        .filter(col("step") > col("continued"))
        .select(
            key,
            (col("step") + col("shift")).cast("int").alias("version_no"),
            value_col,
            col(time_col).alias("valid_from"),
            coalesce("next_step", "next_change").alias("valid_to"),
        )
    )


def join_as_of(
    df: DataFrame, changes: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add to each row its key's latest value on or before the row's date, or null if there is none.

    `changes` must have one row per key and date. Values are forward-filled over the distinct
    lookup dates before being joined back to `df`.
    """
    lookup_dates = df.select(key, date_col).dropna()
    timeline = (
        union_all([changes, lookup_dates])
        .groupBy(key, date_col)
        .agg(F.max(value_col).alias(value_col))
    )
    effective_value = last(value_col, ignorenulls=True).over(
        Window.partitionBy(key).orderBy(date_col)
    )
    return join_aggregate(
        df, timeline.withColumn(value_col, effective_value), [key, date_col], "left"
    )
