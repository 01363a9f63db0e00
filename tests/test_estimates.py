"""Tests that approximate results stay within their error bounds and that samples are unbiased."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from tests.support import by_hand
from tests.support.rows import as_multiset, read_records
from tests.support.sql import run_sql
from tillbook.analytics import estimates, queries
from tillbook.quality import queries as checks
from tillbook.schema import TABLES


def approx_distinct_count(values):
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_approx_distinct_customers_and_products_per_period(spark, archive_dir):
    actual = {
        row[0]: row[1:]
        for row in queries.approx_period_buyers(spark, archive_dir).collect()
    }
    sales = read_records(archive_dir, "ventas")
    expected = {}
    for request_id, start_date, end_date, _ in read_records(archive_dir, "solicitudes"):
        period_sales = [
            sale
            for sale in sales
            if sale[3] and (start_date or sale[3]) <= sale[3] <= (end_date or sale[3])
        ]
        distinct_counts = [
            (
                approx_distinct_count(sale[column_index] for sale in period_sales)
                if period_sales
                else 0
            )
            for column_index in (1, 2)
        ]
        expected[request_id] = (len(period_sales), *distinct_counts)
    assert actual == expected


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, archive_dir):
    sql = """SELECT categoria, list(monto_total ORDER BY monto_total)
        FROM ventas JOIN productos USING (producto_id) WHERE monto_total IS NOT NULL GROUP BY ALL"""
    amounts_by_category = dict(run_sql(archive_dir, sql)[1])
    actual = queries.approx_amount_quantiles(spark, archive_dir).collect()
    assert as_multiset(row[:4] for row in actual) == as_multiset(
        (name, len(v), v[0], v[-1]) for name, v in amounts_by_category.items()
    )
    for row in actual:
        amounts = amounts_by_category[row.categoria]
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = range(
                bisect_left(amounts, row[name]) + 1,
                bisect_right(amounts, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.001 * len(amounts) + 1
            )


def assert_heavy_hitters(actual, sales):
    for column_index, column in ((1, "cliente_id"), (2, "producto_id")):
        counts = Counter(
            sale[column_index] for sale in sales if sale[column_index] is not None
        )
        total, heavy_hitters = counts.total(), [
            row for row in actual if row.column_name == column
        ]
        assert {key for key, count in counts.items() if count > 0.002 * total} <= {
            row.id for row in heavy_hitters
        }
        for row in heavy_hitters:
            assert row.row_count == total and counts[row.id] >= 0.001 * total
            assert abs(row.estimated_rows - counts[row.id]) <= 0.001 * total


def test_heavy_hitters(spark, archive_dir):
    assert_heavy_hitters(
        queries.approx_heavy_hitters(spark, archive_dir).collect(),
        read_records(archive_dir, "ventas"),
    )


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    bucket = col("id") % 480
    id_columns = [
        when(bucket < num_hot_keys, bucket).otherwise(col("id"))
        for num_hot_keys in (5, 300)
    ]
    sales_df = (
        spark.range(0, 240_000, 1, 6)
        .select("id", *id_columns)
        .toDF("venta_id", "cliente_id", "producto_id")
    )
    assert_heavy_hitters(
        estimates.find_heavy_hitters(sales_df).collect(), sales_df.collect()
    )


def test_finds_all_near_duplicate_pairs(spark, archive_dir):
    customers_by_address, expected = {}, {}
    for customer_id, name, _, address in read_records(archive_dir, "clientes"):
        name, address = ((text or "").strip(" ").lower() for text in (name, address))
        if customer_id is not None and name and address:
            customers_by_address.setdefault(address, []).append((customer_id, name))
    for candidates in customers_by_address.values():
        for (left_id, left_name), (right_id, right_name) in combinations(
            sorted(candidates), 2
        ):
            if left_id != right_id and (
                distance := by_hand.edit_distance(left_name, right_name)
            ) <= expected.get((left_id, right_id), 2):
                expected[left_id, right_id] = distance
    actual_df = checks.customer_near_duplicates(spark, archive_dir)
    assert as_multiset(actual_df) == as_multiset(
        (*pair, distance) for pair, distance in expected.items()
    )
