"""Test that every query with a SQL equivalent matches its result and has a scalable plan."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.plans import assert_scalable_plan
from tests.support.sql import assert_matches_sql
from tillbook.catalog import discover_queries
from tillbook.plain_sql import get_equivalent_sql
from tillbook.scratch import materialize

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}


@pytest.fixture(autouse=True)
def checked_writes(monkeypatch):
    """Assert that every Parquet write has a scalable plan, so intermediate and stored tables are checked too."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


def test_plan_check_covers_materialized_intermediate_tables(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    result = QUERIES_WITH_SQL[name](spark, data_dir)
    assert_scalable_plan(result)
    assert_matches_sql(result, QUERIES_WITH_SQL[name], data_dir)
