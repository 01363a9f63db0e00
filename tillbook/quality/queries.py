"""Predefined data quality checks. Each takes a session and a data folder, and returns its findings."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.frames import union_all
from tillbook.quality import anomalies, identities
from tillbook.schema import TABLES, TableSpec
from tillbook.session import run_concurrently
from tillbook.sources.dataset import Dataset


def _check_each_table(
    data: Dataset, check: Callable[[DataFrame, TableSpec], DataFrame]
) -> DataFrame:
    return union_all(
        run_concurrently(
            data.spark, *[partial(check, df, spec) for spec, df in data.star.tables()]
        )
    )


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate sales entered under different ids."""
    return anomalies.find_duplicate_sales(Dataset(spark, data_dir).sales)


def sale_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the sale id sequence, which may indicate lost or voided sales."""
    return anomalies.find_id_gaps(Dataset(spark, data_dir).sales)


def amount_outliers(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """Find sales whose unit amount is far from their product's median, e.g. because of a data entry error."""
    return anomalies.find_amount_outliers(Dataset(spark, data_dir).sales, factor)


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the report's total against the sales table, by month and reason."""
    return anomalies.reconcile_report(Dataset(spark, data_dir).star)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that belong to the same buyer, and compute each cluster's revenue."""
    data = Dataset(spark, data_dir)
    return identities.cluster_identities(data.customers, data.sales)


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with the same address whose names are at most two edits apart."""
    return identities.near_duplicates(Dataset(spark, data_dir).customers)
