"""Date ranges and date truncation, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, timestamp_add, trunc


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`. None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    def contains(self, column: str = "fecha") -> Column:
        """Build a range predicate that can be pushed down to Parquet and JDBC scans. Null dates never match."""
        date_col = col(column)
        predicate = date_col.isNotNull()
        if self.first:
            predicate &= date_col >= self.first
        if self.last:
            predicate &= date_col <= self.last
        return predicate


# Filtering sales on their own min and max dates only drops null dates, so the bounds need not be computed.
ALL_DATES = Period()

# The period used by built-in queries that filter by date.
REPORT_YEAR = Period.year(2023)


def month_start(date_col: Column | str = "fecha") -> Column:
    return trunc(date_col, "month").alias("month_start")


def hour_start(timestamp_col: Column) -> Column:
    """Truncate a timestamp without time zone to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp_col), timestamp_col.cast("date").cast("timestamp_ntz")
    )
