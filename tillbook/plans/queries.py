"""Predefined jobs over a data folder. Each writes to a new store in the cluster's shared folder.

To persist tables between runs, call the underlying functions with your own `Store`.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics import sales
from tillbook.frames import create_small_df, union_all
from tillbook.functions import money, wording
from tillbook.functions.dates import REPORT_YEAR, Period
from tillbook.operators.headline import KPI_COLUMNS, with_period
from tillbook.operators.star import Star
from tillbook.plans import delivery, incremental
from tillbook.plans.csv_load import load_csv
from tillbook.schema import ARRIVAL_KEY, CUSTOMERS, PRODUCTS, SALES, TABLES, TableSpec
from tillbook.scratch import create_run_folder
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import CsvExport
from tillbook.sources.database import Database
from tillbook.sources.dataset import Dataset
from tillbook.sources.mail import PickupFolderMailer
from tillbook.sources.tables import Store, partition_by_id_range, choose_range_bits

# Default timestamp and addresses for the predefined reports.
REPORT_TIME = datetime(2025, 4, 1, 8, 0)


def _create_seeded_store(data: Dataset, label: str, *specs: TableSpec) -> Store:
    """Create a store seeded with the given tables from the data folder, partitioned by id range."""
    store = Store.scratch(data.spark, label)

    def seed_table(spec: TableSpec) -> None:
        df = data.stored(spec)
        store.table(
            spec.name,
            partition_by=partition_by_id_range(spec.key, choose_range_bits(df.count())),
        ).replace(df)

    run_concurrently(data.spark, *[partial(seed_table, spec) for spec in specs])
    return store


def csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detailed report as CSV files, newest first, and return the exported rows."""
    detail_df = sales.detail_rows(Dataset(spark, data_dir).star)
    export = CsvExport(spark, create_run_folder(spark, "report"))
    export.write(sales.sort_by_date_desc(detail_df))
    return export.read(detail_df.schema)
