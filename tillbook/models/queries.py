"""Entry points that run the models on a data directory. Each returns its predictions alongside the actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.models import (
    amounts,
    categories,
    churn,
    forecast,
    recommendations,
    segments,
)
from tillbook.sources.dataset import Dataset

# Default cutoffs, which hold out the last month or quarter of 2024 for testing.
MONTH_CUTOFF = date(2024, 11, 30)
QUARTER_CUTOFF = date(2024, 9, 30)


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product name, holding out a fifth of the labelled ones."""
    products = categories.with_train_test_split(Dataset(spark, data_dir).products)
    return categories.predict_categories(
        products.filter(col("role") == "train"), products
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = MONTH_CUTOFF
) -> DataFrame:
    """Forecast next month's daily revenue per category."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_revenue(dataset.sales, dataset.products, cutoff)


def customer_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_CUTOFF
) -> DataFrame:
    """Predict each recently active customer's probability of making no purchase in the next quarter."""
    return churn.predict_churn(Dataset(spark, data_dir).sales, cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return segments.segment_customers(Dataset(spark, data_dir).sales)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_CUTOFF
) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    return recommendations.recommend(Dataset(spark, data_dir).sales, cutoff)


def missing_amount_model(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_CUTOFF
) -> DataFrame:
    """Impute missing sale amounts, which the reports treat as zero."""
    dataset = Dataset(spark, data_dir)
    return amounts.estimate_amounts(dataset.sales, dataset.products, cutoff)
