"""Range joins between requested periods and the days they cover, using only equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    least,
    sequence,
    shiftleft,
    unix_date,
    year,
)

from tillbook.operators.headline import with_period


def clamp_periods(periods: DataFrame, days: DataFrame) -> DataFrame:
    """Clamp each period to the range of `fecha` in `days`, and drop periods that end up empty.

    A period runs from `fecha_inicio` to `fecha_fin`, inclusive. A null bound is open-ended, and a period
    that starts after it ends is empty.
    """
    clamped_bounds = {
        "fecha_inicio": greatest("fecha_inicio", "fecha_min"),
        "fecha_fin": least("fecha_fin", "fecha_max"),
    }
    return (
        with_period(periods, days)
        .withColumns(clamped_bounds)
        .filter(col("fecha_inicio") <= col("fecha_fin"))
        .select(periods.columns)
    )


def join_covered_days(bounded_periods: DataFrame, days: DataFrame) -> DataFrame:
    """Join each bounded period to the rows it covers in `days`, which has one row per `fecha`.

    The year is the join key, so a period is compared only with days in the years it overlaps.
    """
    years = explode(sequence(year("fecha_inicio"), year("fecha_fin")))
    return (
        bounded_periods.withColumn("year", years)
        .join(days.withColumn("year", year("fecha")), "year")
        .filter(col("fecha").between(col("fecha_inicio"), col("fecha_fin")))
        .drop("year")
    )


def group_days_by_coverage(covered_days: DataFrame) -> DataFrame:
    """Give each `fecha` from `join_covered_days` a group id (`stretch`) shared by days covered by the same periods.

    The periods that cover a day are exactly those that contain their common intersection, so the bounds
    of that intersection are encoded as the id.
    """
    start = F.max("fecha_inicio")
    end = F.min("fecha_fin")
    group_id = shiftleft(unix_date(start).cast("long"), 32) + datediff(end, start)
    return covered_days.groupBy("fecha").agg(group_id.alias("stretch"))
