"""Predict each product's category from the words in its name.

The model is a decision list: each word maps to its most frequent category, and a name takes the category of
its highest-confidence word. The rules are a table joined to the names, so neither the vocabulary nor the
set of categories has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    upper,
    when,
    xxhash64,
)

from tillbook.operators.joins import join_aggregate

# Pseudocount of counterexamples added to every word to avoid overconfidence in rare words.
_SMOOTHING = 2


def _explode_words() -> Column:
    words = regexp_extract_all(upper("nombre"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return explode(array_distinct(words)).alias("word")


def _top_scoring_category(score_column: str) -> Column:
    """Return an aggregate expression for the highest-scoring category. Ties go to the one that sorts first."""
    return F.min(struct((-col(score_column)).alias("deficit"), "categoria"))[
        "categoria"
    ]


def with_train_test_split(products: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Assign distinct (name, category) pairs a `role` of 'train', 'test' or 'unlabelled', splitting by name hash."""
    held_out = shiftrightunsigned(xxhash64(upper("nombre")), 32) < test_fraction * 2**32
    role = (
        when(coalesce("categoria", lit("")) == "", "unlabelled")
        .when(held_out, "test")
        .otherwise("train")
    )
    return (
        products.select("nombre", "categoria")
        .dropna(subset="nombre")
        .distinct()
        .withColumn("role", role)
    )


def predict_categories(training_data: DataFrame, products: DataFrame) -> DataFrame:
    """Fit on labelled rows and add `predicted` to the products. Names with no known word get the majority class."""
    confidence = F.max("count") / (F.sum("count") + _SMOOTHING)
    rules = (
        training_data.select(_explode_words(), "categoria")
        .groupBy("word", "categoria")
        .count()
        .groupBy("word")
        .agg(
            _top_scoring_category("count").alias("categoria"),
            confidence.alias("reliability"),
        )
    )
    predictions = (
        join_aggregate(products.select("nombre", _explode_words()), rules, "word")
        .groupBy("nombre")
        .agg(_top_scoring_category("reliability").alias("predicted"))
    )
    majority_class = (
        training_data.groupBy("categoria")
        .count()
        .agg(_top_scoring_category("count"))
        .scalar()
    )
    return join_aggregate(products, predictions, "nombre", "left").withColumn(
        "predicted", coalesce("predicted", majority_class)
    )
