"""Test multi-period KPIs for shuffle volume and handling of duplicate names and edge-case rows."""

import pytest

from tests.support.costs import collect_stage_metrics
from tests.support.rows import as_multiset, write_dataset
from tests.support.sql import assert_matches_sql
from tillbook.analytics.queries import requested_period_kpis
from tillbook.operators.headline import name_totals
from tillbook.session import configured
from tillbook.sources.dataset import Dataset

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Large enough to broadcast the calendar and products, but not the customers.
SMALL_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "4k"}
NUM_CUSTOMERS = 4_000


def write_shop_dataset(dataset_dir, get_customer_name, days=("2023-01-01",)):
    """Write a synthetic dataset with one product and, for each day, one request and one sale per customer."""
    return write_dataset(
        dataset_dir,
        clientes=[
            (customer_id, get_customer_name(customer_id), None, None)
            for customer_id in range(NUM_CUSTOMERS)
        ],
        productos=[(1, "Yerba", "1.00", None)],
        ventas=[
            (customer_id, customer_id, 1, day, 1, "2.00")
            for day in days
            for customer_id in range(NUM_CUSTOMERS)
        ],
        solicitudes=[
            (request_id, day, day, None) for request_id, day in enumerate(days)
        ],
    )


@pytest.mark.parametrize("rare", [NUM_CUSTOMERS, NUM_CUSTOMERS // 2])
def test_totals_for_additional_interval_are_shuffled_by_name_once(
    spark, tmp_path_factory, rare
):
    def count_shuffled_rows(*days):
        dataset_dir = write_shop_dataset(
            tmp_path_factory.mktemp("shop"),
            lambda customer_id: str(customer_id) if customer_id < rare else "Ana",
            days,
        )
        with configured(spark, SMALL_BROADCAST):
            return collect_stage_metrics(
                spark, lambda: requested_period_kpis(spark, dataset_dir).collect()
            ).rows_shuffled

    extra_shuffled_rows = count_shuffled_rows(
        "2023-01-01", "2023-01-02"
    ) - count_shuffled_rows("2023-01-01")
    # Each sale is shuffled by ID three times: for the customer join, the aggregation and the name lookup.
    assert 0 < extra_shuffled_rows < 3 * NUM_CUSTOMERS + 1.1 * rare


@pytest.mark.parametrize("common", ["Ana", "", None])
def test_partial_totals_aggregate_skewed_name_to_one_row(spark, tmp_path, common):
    star = Dataset(
        spark,
        write_shop_dataset(
            tmp_path,
            lambda customer_id: str(customer_id) if customer_id % 2 else common,
        ),
    ).star
    totals = name_totals(star, partial=True)
    actual = totals.filter(totals.name.eqNullSafe(common))
    assert as_multiset(actual) == {
        ("cliente", common, NUM_CUSTOMERS, NUM_CUSTOMERS // 2): 1
    }


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_edge_case_kpis_match_sql_regardless_of_name_skew(spark, tmp_path, partitions):
    # Synthetic rows that rank first only when grouped by name, plus null names and duplicate, null and unknown IDs.
    customers = [
        (1, "Ana"),
        (2, "Ana"),
        (3, "Ana"),
        (3, "Beto"),
        (4, "Zoe"),
        (4, "Zoe"),
        (5, None),
        (None, "Eva"),
    ]
    products = [(1, "Yerba"), (2, "Yerba"), (3, "Termo"), (4, None)]
    sales = [
        (1, 1, 40),
        (2, 2, 40),
        (3, 1, 10),
        (4, 3, 44),
        (5, 4, 500),
        (None, 1, 9),
        (9, 3, 9),
        (1, 1, None),
    ]
    dataset_dir = write_dataset(
        tmp_path,
        clientes=[(*customer, None, None) for customer in customers],
        productos=[(*product, None, None) for product in products],
        ventas=[
            (None, customer, product, day, 1, amount)
            for customer, product, amount in sales
            for day in ("2023-01-01", "2023-02-01", None)
        ],
        solicitudes=[
            (1, None, None, None),
            (2, "2023-02-01", None, None),
            (3, "2023-02-01", "2023-01-01", None),
        ],
    )
    with configured(
        spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": str(partitions)}
    ):
        assert_matches_sql(
            requested_period_kpis(spark, dataset_dir),
            requested_period_kpis,
            dataset_dir,
        )
