"""Tests for the state of the store after merges and loads that enforce constraints."""

import re

import pytest
from pyspark.sql.functions import col
from tests.support.rows import make_df
from tillbook.plans import incremental, queries
from tillbook.schema import CUSTOMERS, SALES
from tillbook.session import configured
from tillbook.sources.dataset import Dataset
from tillbook.sources.tables import LoadId


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


SPARSE_IDS = [-5, 5, 5 + 2**28, 5 + 2**40]


def make_sale_update(spark, sale_id):
    return make_df(
        spark,
        "ventas_entrantes",
        [(2, 1, "2025-01-02", sale_id, 1, 1, "2024-01-01", 2, "9.00")],
    )


def test_incremental_load_rewrites_only_affected_partition_and_appends_name_totals(
    spark, store, monkeypatch
):
    records = [
        (1, row_number, "2025-01-01", sale_id, 1, 1, "2024-01-01", 1, 1)
        for row_number, sale_id in enumerate(SPARSE_IDS)
    ]
    initial_df = make_df(spark, "ventas_entrantes", records)
    dimensions = make_df(spark, "clientes", [(1, "Ana", None, None)]), make_df(
        spark, "productos", [(1, "Yerba", 1, None)]
    )
    kpi_summary = incremental.KpiSummary(store, *dimensions)
    totals_table = store.table("name_totals")
    live_sales = incremental.LiveSales(store, summaries=[kpi_summary])
    live_sales.apply(initial_df, LoadId("a", 1))
    initial_partitions, (initial_deltas,) = (
        live_sales.versions.partitions(),
        totals_table.partitions().values(),
    )
    live_sales.apply(make_sale_update(spark, 5), LoadId("a", 2))
    assert {
        partition
        for partition in initial_partitions
        if live_sales.versions.partitions()[partition] != initial_partitions[partition]
    } == {"0"}
    assert (
        totals_table.partitions()["all"][:-1] == initial_deltas
        and kpi_summary.read().first().total == 12
    )

    monkeypatch.setattr(incremental, "_DELTAS_PER_FOLD", 2)
    live_sales.apply(make_sale_update(spark, -5), LoadId("a", 3))
    assert (
        len(totals_table.partitions()["all"]) == 1
        and kpi_summary.read().first().monto_cliente == 20
    )


def apply_batches(live_sales, data, *batch_ids):
    live_sales.apply(
        data.arriving(SALES).filter(col("lote_id").isin(*batch_ids)),
        LoadId(str(batch_ids)),
    )
