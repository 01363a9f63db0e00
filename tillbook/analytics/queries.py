"""Predefined report queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import baskets, customers, estimates, pricing, revenue, sales
from tillbook.functions.dates import ALL_DATES, REPORT_YEAR, Period
from tillbook.operators import star
from tillbook.schema import PRODUCTS, SALES
from tillbook.scratch import create_run_folder
from tillbook.sources.dataset import Dataset
from tillbook.sources.tables import Table


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales KPIs: total billed, top product, top customer, report row count and date range."""
    return sales.compute_kpis(Dataset(spark, data_dir).star)


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest sale dates."""
    return star.date_bounds(Dataset(spark, data_dir).sales)


def sales_brief(
    spark: SparkSession, data_dir: str, period: Period = ALL_DATES
) -> DataFrame:
    """Return the date, customer, product and amount of each reported sale, newest first."""
    return sales.sort_by_date_desc(
        sales.detail_rows(Dataset(spark, data_dir).star, period)
    ).select(sales.BRIEF_COLUMNS)


def sales_detail(
    spark: SparkSession, data_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Return a period's sales with customer and product names, numbered from newest to oldest."""
    return sales.numbered_detail_rows(Dataset(spark, data_dir).star, period)


def sales_priced(
    spark: SparkSession, data_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Return a period's sales with both billed and list-price amounts."""
    return sales.priced_rows(Dataset(spark, data_dir).star, period)


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, sale count and mean sale amount per category, highest revenue first."""
    data = Dataset(spark, data_dir)
    return sales.rank_categories(data.sales, data.products)


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product names by revenue."""
    return sales.rank_names_by_revenue(Dataset(spark, data_dir).star, "producto")


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer names by revenue."""
    return sales.rank_names_by_revenue(Dataset(spark, data_dir).star, "cliente")


def top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product name with the highest revenue."""
    return sales.top_names_by_revenue(Dataset(spark, data_dir).star, "producto")


def top_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer name with the highest revenue."""
    return sales.top_names_by_revenue(Dataset(spark, data_dir).star, "cliente")


def requested_period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each requested period."""
    data = Dataset(spark, data_dir)
    return sales.compute_kpis_by_request(data.star, data.requests)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, units, sales and buyers by month, year and all time, per category and overall."""
    return revenue.rollup_revenue(Dataset(spark, data_dir).star)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every day in the sales date range, with rolling 7-day and year-to-date totals."""
    return revenue.daily_trend(Dataset(spark, data_dir).star)


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth."""
    data = Dataset(spark, data_dir)
    return revenue.category_growth(data.sales, data.products)


def top_products_by_category(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top products by revenue for each month and category."""
    return revenue.top_products_by_category(Dataset(spark, data_dir).star, count)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A (first 80%), B (next 15%) and C (the rest)."""
    return revenue.classify_abc(
        sales.revenue_by_name(Dataset(spark, data_dir).star, "producto")
    )


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly purchases, refunds and running total."""
    data = Dataset(spark, data_dir)
    return customers.build_monthly_statements(data.sales, data.customers)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(Dataset(spark, data_dir).sales)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first purchase month."""
    return customers.cohort_retention(Dataset(spark, data_dir).sales)


def idle_customers_products(
    spark: SparkSession, data_dir: str, period: Period = REPORT_YEAR
) -> DataFrame:
    """Return customers and products with no sales in a period."""
    return customers.find_inactive_ids(Dataset(spark, data_dir).star, period)


def billed_vs_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounts and overcharges by month and category."""
    return pricing.billed_vs_list(Dataset(spark, data_dir).star)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's list price history to a table and return its contents."""
    data = Dataset(spark, data_dir)
    history = Table(spark, create_run_folder(spark, "price-history"))
    history.replace(pricing.build_price_history(data.products, data.arriving(PRODUCTS)))
    return history.read()


def products_bought_together(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 3,
    support_divisor: int = 50_000,
    walk_in_name: str = baskets.WALK_IN_CUSTOMER,
) -> DataFrame:
    """Return product pairs that customers frequently buy on the same day."""
    data = Dataset(spark, data_dir)
    return baskets.find_frequent_pairs(
        baskets.build_baskets(
            data.sales, data.customers, min_count, support_divisor, walk_in_name
        )
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 5,
    support_divisor: int = 2_000,
    walk_in_name: str = baskets.WALK_IN_CUSTOMER,
) -> DataFrame:
    """Return itemsets of any size that customers frequently buy on the same day."""
    data = Dataset(spark, data_dir)
    return baskets.find_frequent_itemsets(
        baskets.build_baskets(
            data.sales, data.customers, min_count, support_divisor, walk_in_name
        )
    )


def approx_period_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct buyers and products per requested period."""
    data = Dataset(spark, data_dir)
    sketches = Table(spark, create_run_folder(spark, "daily-sketches"))
    sketches.replace(estimates.build_daily_sketches(data.sales))
    return estimates.estimate_period_counts(sketches.read(), data.requests)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the sale amount per category."""
    data = Dataset(spark, data_dir)
    return estimates.amount_quantiles(data.sales, data.products)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers and products that account for a large share of all sales rows."""
    return estimates.find_heavy_hitters(Dataset(spark, data_dir).sales)
