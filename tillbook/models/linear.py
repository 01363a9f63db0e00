"""Fit an MLlib linear model and apply it as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

# Floating-point summation order across tasks is nondeterministic. Rounding the coefficients masks that noise.
COEFFICIENT_DIGITS = 4


def as_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(
        array([feature.cast("double") for feature in features])
    ).alias("features")


def fit_linear(
    estimator: Estimator,
    rows: DataFrame,
    features: Sequence[Column],
    label: Column,
    importance: Column | None = None,
) -> Column:
    """Fit a model and return its linear predictor, before the link function, over the same features."""
    columns = [as_vector(features), label.cast("double").alias("label")]
    if importance is not None:
        estimator = estimator.copy({estimator.weightCol: "weight"})
        columns.append(importance.alias("weight"))
    model = estimator.fit(rows.select(columns))
    coefficients = model.coefficients.toArray().round(COEFFICIENT_DIGITS).tolist()
    terms = (
        feature.cast("double") * coefficient
        for feature, coefficient in zip(features, coefficients, strict=True)
    )
    return sum(terms, lit(round(model.intercept, COEFFICIENT_DIGITS)))
