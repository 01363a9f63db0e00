"""Test the sales report's KPIs, detail rows, category rankings and query plans."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import by_hand
from tests.support.plans import explain_plan
from tests.support.rows import as_multiset, make_df, make_star
from tillbook.analytics import queries, sales
from tillbook.functions.dates import Period
from tillbook.sources.dataset import Dataset

GENERATED_AT = datetime(2025, 4, 1, 8, 0)

CUSTOMERS = [
    (1, "Ana", None, None),
    (2, "Zoe", None, None),
    (3, "Ana", None, None),
    (4, "Ángel", None, None),
]
PRODUCTS = [
    (10, "Yerba", 100, "a"),
    (11, "Termo", 250, "b"),
    (12, "Yerba", 50, "a"),
    (13, "Bombilla", 1, None),
]
SALES = [
    (1, 1, 10, "2023-01-01", 2, "200.00"),
    (2, 3, 12, "2023-06-15", 6, "300.00"),
    (3, 2, 11, "2023-12-31", 2, "450.00"),
    (4, 4, 13, "2023-06-15", 2, "0.50"),
    (5, None, 10, "2022-12-31", 1, "100.00"),
    (6, 2, None, "2024-01-02", 1, "70.00"),
    (7, 2, 11, "2024-01-01", 1, "50.00"),
]
EXPECTED_KPI_LINES = [
    "PERÍODO ANALIZADO: 31/12/2022 al 02/01/2024",
    "",
    "MÉTRICAS PRINCIPALES",
    "-" * 20,
    "* TOTAL FACTURADO: Gs. 1,000",
    "* PRODUCTO DESTACADO: Termo (Gs. 500)",
    "* CLIENTE DESTACADO: Ana (Gs. 500)",
    "",
]


@pytest.fixture
def star(spark):
    return make_star(spark, CUSTOMERS, PRODUCTS, SALES)


def test_kpis_group_and_break_ties_by_name_and_include_unmatched_sales_in_date_range(
    star,
):
    expected = (
        Decimal("1000.50"),
        "Termo",
        500,
        "Ana",
        500,
        5,
        date(2022, 12, 31),
        date(2024, 1, 2),
    )
    assert as_multiset(sales.compute_kpis(star)) == as_multiset([expected])


def test_period_bounds_are_inclusive(star):
    assert {
        row.venta_id for row in sales.detail_rows(star, Period.year(2023)).collect()
    } == {1, 2, 3, 4}
    assert (
        sales.compute_kpis(star, Period(first=date(2023, 12, 31)))
        .first()
        .total_registros
        == 2
    )


def test_period_filter_is_pushed_down_and_unused_columns_are_pruned(spark, small_dir):
    plan = explain_plan(queries.sales_priced(spark, small_dir), "formatted")
    assert (
        "GreaterThanOrEqual(fecha,2023-01-01), LessThanOrEqual(fecha,2023-12-31)"
        in plan
    )
    assert "direccion" not in plan


def test_kpis_scan_sales_once(spark, small_dir):
    assert (
        explain_plan(queries.sales_kpis(spark, small_dir), "formatted").count(
            "ventas.parquet"
        )
        == 1
    )


def test_average_sale_avoids_double_rounding(spark):
    sale_rows = [
        (1, 1, 10, None, 1, amount) for amount in ["0.01"] * 10_000 + ["0.00"] * 10_001
    ]
    summary = sales.rank_categories(
        make_df(spark, "ventas", sale_rows), make_df(spark, "productos", PRODUCTS)
    )
    assert summary.first().promedio_venta == 0


def test_single_task_and_distributed_category_rankings_match(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    single_task, distributed = (
        sales.rank_categories(data.sales, data.products, threshold)
        for threshold in (100, 1)
    )
    assert (
        single_task.dtypes == distributed.dtypes
        and single_task.collect() == distributed.collect()
    )


def test_detail_rows_are_numbered_by_date_descending(spark, data_dir):
    rows = sorted(queries.sales_detail(spark, data_dir).collect())
    expected = [
        row
        for row in by_hand.report_rows(*by_hand.read_tables(data_dir))
        if row[1].year == 2023
    ]
    assert as_multiset(row[1:] for row in rows) == as_multiset(expected)
    assert [row.row_no for row in rows] == list(range(1, len(rows) + 1))
    assert [row.fecha for row in rows] == sorted(
        (row.fecha for row in rows), reverse=True
    )


def test_sales_brief_and_category_summary_are_sorted_descending(spark, awkward_dir):
    days = [row.fecha for row in queries.sales_brief(spark, awkward_dir).collect()]
    assert days == sorted(days, reverse=True)
    first, *totals = [
        row.total_ventas
        for row in queries.category_summary(spark, awkward_dir).collect()
    ]
    assert first is None and totals == sorted(totals, reverse=True)
