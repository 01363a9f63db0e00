"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillbook.operators.joins import prevent_broadcast
from tillbook.scratch import materialize


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def broadcast_if_small(
    narrow_df: DataFrame, max_broadcast_rows: int = 100_000
) -> DataFrame:
    """Prepare a narrow DataFrame (a few numeric columns) for a join with a wide one.

    It is materialized and counted, then broadcast only if it is small, which avoids shuffling the wide side.
    """
    materialized = materialize(narrow_df)
    return (
        broadcast(materialized)
        if materialized.count() <= max_broadcast_rows
        else prevent_broadcast(materialized)
    )
