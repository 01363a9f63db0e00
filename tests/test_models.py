"""Test model accuracy against baselines on holdout data, leakage past the cutoff, and handling of sparse data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support.rows import as_multiset, make_df, read_records
from tests.support.sql import run_sql
from tillbook.models import (
    amounts,
    categories,
    churn,
    forecast,
    queries,
    recommendations,
    segments,
)
from tillbook.models.queries import MONTH_CUTOFF, QUARTER_CUTOFF
from tillbook.sources.dataset import Dataset


@pytest.fixture
def data(spark, medium_dir):
    return Dataset(spark, medium_dir)


def replace_sales_after_cutoff(sales, cutoff):
    """Alter the customer ID and amount of sales after the cutoff, then repartition all rows."""
    is_after_cutoff = col("fecha") > cutoff
    altered_columns = {
        name: when(is_after_cutoff, col(name) + 1).otherwise(col(name))
        for name in ("cliente_id", "monto_total")
    }
    return sales.withColumns(altered_columns).repartition(3)


def test_categories_are_predicted_from_product_names(spark, archive_dir):
    rows = queries.product_category_model(spark, archive_dir).collect()
    expected = {
        (name, category)
        for _, name, _, category in read_records(archive_dir, "productos")
        if name is not None
    }
    assert as_multiset(row[:2] for row in rows) == as_multiset(expected)
    assert all((row.role == "unlabelled") == (not row.categoria) for row in rows)
    train, test = (
        [row for row in rows if row.role == role] for role in ("train", "test")
    )
    assert not {row.nombre for row in train} & {row.nombre for row in test}
    assert {row.predicted for row in rows} <= {row.categoria for row in train}
    if len(train + test) >= 500:
        assert 0.15 <= len(test) / len(train + test) <= 0.25
        assert sum(row.predicted == row.categoria for row in test) >= 0.65 * len(test)


def test_category_prediction_ignores_case_and_is_null_only_without_training_data(spark):
    examples = [("Té", "a"), ("Maß", "b"), ("Pan", "c"), ("Bollo", "c")]
    labelled = make_df(spark, "nombre string, categoria string", examples)
    names = make_df(spark, "nombre string", [("TÉ verde",), ("MASS",), ("???",)])
    assert dict(categories.predict_categories(labelled, names).collect()) == {
        "TÉ verde": "a",
        "MASS": "b",
        "???": "c",
    }
    assert {
        row.predicted
        for row in categories.predict_categories(
            labelled.where("false"), names
        ).collect()
    } == {None}


def test_forecast_beats_seasonal_naive_baseline(spark, archive_dir):
    sql = """SELECT categoria, fecha, coalesce(sum(monto_total), 0), count(*)
        FROM ventas JOIN productos USING (producto_id) WHERE fecha IS NOT NULL GROUP BY ALL"""
    daily_totals = run_sql(archive_dir, sql)[1]
    revenue = {(category, day): total for category, day, total, _ in daily_totals}
    known_categories = {category for category, day in revenue if day <= MONTH_CUTOFF}
    baseline_days = {
        date(2024, 12, 1 + n): date(2024, 11, 24) + timedelta(n % 7) for n in range(31)
    }
    rows = queries.revenue_forecast(spark, archive_dir).collect()
    assert as_multiset(row[:4] for row in rows) == as_multiset(
        (
            category,
            day,
            revenue.get((category, day), 0),
            revenue.get((category, baseline_day), 0),
        )
        for category in known_categories
        for day, baseline_day in baseline_days.items()
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    if sum(day[3] for day in daily_totals) >= 20_000:
        error = sum(abs(row.forecast - float(row.actual)) for row in rows)
        assert error < sum(abs(row.baseline - row.actual) for row in rows)


def test_forecast_beats_baseline_on_large_dataset(spark, large_dir):
    errors = [
        F.sum(F.abs(col(estimate) - col("actual")))
        for estimate in ("forecast", "baseline")
    ]
    error, baseline_error = (
        queries.revenue_forecast(spark, large_dir).agg(*errors).first()
    )
    assert error < 0.8 * float(baseline_error)


def test_churn_model_meets_auc_threshold(spark, archive_dir):
    sql = """SELECT cliente_id, DATE '2024-09-30' - max(fecha) FILTER (fecha <= '2024-09-30'),
        count(DISTINCT fecha) FILTER (fecha <= '2024-09-30') AS days, max(fecha) <= '2024-09-30'
        FROM ventas WHERE cliente_id IS NOT NULL AND fecha BETWEEN '2023-10-01' AND '2024-12-31'
        GROUP BY ALL HAVING days > 0"""
    rows = queries.customer_churn_model(spark, archive_dir).collect()
    assert as_multiset(row[:4] for row in rows) == as_multiset(
        run_sql(archive_dir, sql)[1]
    )
    assert all(0 <= row.churn_probability <= 1 for row in rows)
    if len(rows) >= 500:
        churned_scores, retained_scores = (
            [row.churn_probability for row in rows if row.churned == label]
            for label in (True, False)
        )
        assert (
            np.sign(np.subtract.outer(churned_scores, retained_scores)).mean() + 1
        ) / 2 >= 0.70


def test_segments_have_low_within_cluster_variance(spark, archive_dir):
    sql = """SELECT cliente_id, (SELECT max(fecha) FROM ventas) - max(fecha), count(*), coalesce(sum(monto_total), 0)
        FROM ventas WHERE cliente_id IS NOT NULL AND fecha IS NOT NULL GROUP BY cliente_id"""
    rows = queries.customer_segments(spark, archive_dir).collect()
    assert as_multiset(row[:4] for row in rows) == as_multiset(
        run_sql(archive_dir, sql)[1]
    )
    labels = np.array([row.segment for row in rows])
    assert set(labels) <= set(range(5))
    if len(rows) >= 100:
        log_features = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
        points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
        centroids = pd.DataFrame(points).groupby(labels).mean().to_numpy()
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (
            len(centroids) == 5 and (distances.argmin(axis=1) == labels).mean() >= 0.9
        )
        assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 3])
def test_customers_with_identical_features_share_a_segment(spark, kinds):
    sales = make_df(
        spark,
        "ventas",
        [(n, n, 1, f"2024-01-0{1 + n % kinds}", 1, 5 + n % kinds) for n in range(6)],
    )
    actual = segments.segment_customers(sales).select("cliente_id", "segment")
    assert as_multiset(actual) == as_multiset((n, n % kinds) for n in range(6))


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, archive_dir
):
    past_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommended = defaultdict(list)
    for _, customer, product, day, *_ in read_records(archive_dir, "ventas"):
        if None not in (customer, product, day):
            (past_purchases if day <= QUARTER_CUTOFF else holdout_purchases)[
                customer
            ].add(product)
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for row in sorted(queries.product_recommendations(spark, archive_dir).collect()):
        recommended[row.cliente_id].append(row)

    assert recommended.keys() <= past_purchases.keys()
    hits = baseline_hits = 0
    for customer, products in past_purchases.items():
        eligible, rows = [
            product for product in popular if product not in products
        ], recommended[customer]
        assert [row.rank_no for row in rows] == list(
            range(1, min(10, len(eligible)) + 1)
        )
        assert len({row.producto_id for row in rows} & set(eligible)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert all(
            row.bought_later == (row.producto_id in holdout_purchases[customer])
            for row in rows
        )
        hits += sum(row.bought_later for row in rows)
        baseline_hits += len(holdout_purchases[customer].intersection(eligible[:10]))
    if len(past_purchases) >= 1_000:
        assert hits > 1.3 * baseline_hits


def test_estimated_amounts_beat_list_price_baseline(spark, archive_dir):
    sql = """SELECT v.*, cantidad * precio::DECIMAL(21, 2), if(monto_total IS NULL, 'missing', 'test')
        FROM ventas v JOIN (SELECT producto_id, max(precio) AS precio FROM productos GROUP BY 1) USING (producto_id)
        WHERE fecha IS NOT NULL AND cantidad IS NOT NULL AND precio IS NOT NULL
            AND (monto_total IS NULL OR fecha > '2024-09-30')"""
    rows = queries.missing_amount_model(spark, archive_dir).collect()
    assert as_multiset(row[:8] for row in rows) == as_multiset(
        run_sql(archive_dir, sql)[1]
    )
    assert all(math.isfinite(row.estimated_amount) for row in rows)
    if len(test := [row for row in rows if row.role == "test"]) >= 1_000:
        error = sum(abs(row.estimated_amount - float(row.monto_total)) for row in test)
        assert error <= 0.8 * float(
            sum(abs(row.list_amount - row.monto_total) for row in test)
        )


def test_sales_after_cutoff_do_not_leak_into_forecast(data):
    original_forecast, altered_forecast = (
        as_multiset(
            forecast.forecast_revenue(sales, data.products, MONTH_CUTOFF).drop("actual")
        )
        for sales in (data.sales, replace_sales_after_cutoff(data.sales, MONTH_CUTOFF))
    )
    assert original_forecast == altered_forecast


@pytest.mark.parametrize(
    "model",
    [
        lambda sales, _: churn.predict_churn(sales, QUARTER_CUTOFF).drop("churned"),
        lambda sales, _: recommendations.recommend(sales, QUARTER_CUTOFF).drop(
            "bought_later"
        ),
        lambda *tables: amounts.estimate_amounts(*tables, QUARTER_CUTOFF).select(
            "venta_id", "estimated_amount"
        ),
    ],
    ids=["churn", "recommendations", "amounts"],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(data, model):
    altered_sales = replace_sales_after_cutoff(data.sales, QUARTER_CUTOFF)
    assert as_multiset(model(data.sales, data.products)) == as_multiset(
        model(altered_sales, data.products)
    )


def test_segments_do_not_depend_on_partitioning(data):
    assert as_multiset(segments.segment_customers(data.sales)) == as_multiset(
        segments.segment_customers(data.sales.repartition(3))
    )


def test_amount_estimate_uses_old_sales(spark):
    old_sales = [(n, 1, 1, "2015-06-01", 1, "300.00") for n in range(5)]
    sales = make_df(spark, "ventas", [*old_sales, (9, 1, 1, "2024-10-07", 1, None)])
    estimated = amounts.estimate_amounts(
        sales, make_df(spark, "productos", [(1, "a", 100, None)]), QUARTER_CUTOFF
    )
    assert estimated.first().estimated_amount == 300


def test_forecast_handles_single_day_history_refunds_and_old_sales(spark):
    products = make_df(spark, "productos", [(1, "a", 1, "new"), (2, "b", 1, "old")])

    def forecast_december_totals(*sales):
        sales_df = make_df(
            spark,
            "ventas",
            [(1, 1, product, day, 1, amount) for product, day, amount in sales],
        )
        forecast_df = forecast.forecast_revenue(sales_df, products, MONTH_CUTOFF)
        return dict(forecast_df.groupBy("categoria").sum("forecast").collect())

    recent_sale = (1, "2024-11-30", 100)
    old_sale = (2, "2015-12-05", 900)
    assert forecast_december_totals(recent_sale) == {
        "new": pytest.approx(3100, rel=0.01)
    }
    assert forecast_december_totals(recent_sale, (2, "2024-11-30", -40)) == {
        "new": pytest.approx(1860, rel=0.01),
        "old": 0,
    }
    assert forecast_december_totals(recent_sale, old_sale)["old"] > 0


def test_long_tail_purchases_alone_personalize_recommendations(spark):
    common_purchases = [
        (customer, product) for customer in range(40) for product in range(600)
    ]
    niche_purchases = [
        (base + buyer, base + product)
        for base in (1000, 2000)
        for buyer in range(8)
        for product in range(6)
    ]
    new_customer_purchases = [(1100, 1000), (1100, 1001), (2100, 2000), (2100, 2001)]
    sales = make_df(
        spark,
        "ventas",
        [
            (1, *pair, "2024-01-01", 1, 1)
            for pair in common_purchases + niche_purchases + new_customer_purchases
        ],
    )
    recommended = recommendations.recommend(
        sales, QUARTER_CUTOFF, count=700, factors=4, tastes=3
    )
    scores = {
        (row.cliente_id, row.producto_id): row.score for row in recommended.collect()
    }
    assert (
        scores[1100, 1005] > scores[1100, 2005]
        and scores[2100, 2005] > scores[2100, 1005]
    )


def test_shortlist_recommendations_match_full_ranking(spark, monkeypatch):
    purchases = [
        (customer, (customer * 7 + n * n) % 41)
        for customer in range(40)
        for n in range(customer % 20 + 1)
    ]
    days = ["2024-01-05", "2024-02-05", "2024-11-05"]
    sales = make_df(
        spark,
        "ventas",
        [(n, *pair, days[n % 3], 1, "1.00") for n, pair in enumerate(purchases)],
    )
    original_repeat_rows = recommendations.repeat_rows
    fallback_counts = []

    def count_and_repeat(customers, *args):
        fallback_counts.append(customers.count())
        return original_repeat_rows(customers, *args)

    def assign_three_clusters(interactions, users, *_):
        return users.selectExpr(
            "cliente_id", "count AS owns", "int(cliente_id % 3) AS taste"
        )

    monkeypatch.setattr(recommendations, "repeat_rows", count_and_repeat)
    monkeypatch.setattr(recommendations, "_with_tastes", assign_three_clusters)
    expected = as_multiset(recommendations.recommend(sales, QUARTER_CUTOFF))
    assert fallback_counts == [0]
    for shortlist_size in (15, 0):
        monkeypatch.setattr(recommendations, "_SHORTLIST", shortlist_size)
        assert as_multiset(recommendations.recommend(sales, QUARTER_CUTOFF)) == expected
    assert 0 < fallback_counts[1] < fallback_counts[2] == len(expected) / 10
