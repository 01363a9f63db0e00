"""Helpers for validating query results against equivalent SQL run in DuckDB."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import duckdb
from pyspark.sql import DataFrame

from tests.support.rows import SCHEMAS
from tillbook.plain_sql import get_equivalent_sql


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL against the tables in a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            ).fetchall()
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def _normalize_rows(rows) -> Counter:
    return Counter(
        tuple(f"{v + 0:.11g}" if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_matches_sql(result_df: DataFrame, query: Callable, data_dir: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, get_equivalent_sql(query))
    assert result_df.columns == expected_columns
    assert _normalize_rows(result_df.collect()) == _normalize_rows(expected_rows)
