"""Predefined streaming queries over a data folder. Each processes all available input and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.incremental import DailyRevenue, KpiSummary, LiveSales
from tillbook.schema import ARRIVAL_SCHEMA, CUSTOMERS, SALES
from tillbook.sources.dataset import Dataset
from tillbook.sources.tables import Store
from tillbook.streaming import customer_match, sales, workbooks


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming workbook to the three base tables and return the file ingestion ledger."""
    store = Store.scratch(spark, "stream")
    workbooks.ingest_available_workbooks(
        store, Dataset(spark, data_dir).restore_workbooks()
    )
    return workbooks.get_ledger_table(store).read().drop("archivo")


def stream_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sales feed and return the latest version of each sale."""
    live_sales = LiveSales(Store.scratch(spark, "stream"))
    sales.upsert_sales_feed(
        Dataset(spark, data_dir).feed(SALES), live_sales
    ).awaitTermination()
    return live_sales.versions.read().select(*SALES.columns, *ARRIVAL_SCHEMA.names)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's revenue by sale date and category, restated for late and corrected sales."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "stream")
    revenue = DailyRevenue(store, dataset.products)
    sales.upsert_sales_feed(
        dataset.feed(SALES), LiveSales(store, summaries=[revenue])
    ).awaitTermination()
    return revenue.read()


def stream_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI summary row after upserting the feed into the stored sales."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "stream")
    kpi_summary = KpiSummary(store, dataset.customers, dataset.products)
    sales.upsert_sales_feed(
        dataset.feed(SALES), LiveSales(store, dataset.sales, [kpi_summary])
    ).awaitTermination()
    return kpi_summary.read()


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's volume, amount, and late and future-dated sales per hour of receipt."""
    store = Store.scratch(spark, "stream")
    sales.monitor_arrivals(
        Dataset(spark, data_dir).feed(SALES), store
    ).awaitTermination()
    return sales.get_hourly_arrivals_table(store).read()


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming sales and return the quarantined rows."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "stream")
    sales.validate_sales_feed(
        dataset.feed(SALES), store, dataset.customers, dataset.products
    ).awaitTermination()
    return sales.get_quarantine_table(store).read().drop("recibido")


def stream_sale_customer_match(
    spark: SparkSession, data_dir: str, wait_hours: int = 72
) -> DataFrame:
    """Return each sale with an unknown customer id and whether that customer arrived within `wait_hours`."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark, "stream")
    feeds = dataset.feed(SALES), dataset.feed(CUSTOMERS)
    customer_match.match_customers(
        *feeds, store, dataset.customers, wait_hours
    ).awaitTermination()
    return customer_match.get_outcomes_table(store).read()
