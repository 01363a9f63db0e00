"""Market basket analysis. A basket is the set of distinct products one customer bought on one day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_remove, col, explode, lit, size

from tillbook.functions.money import ratio
from tillbook.operators.itemsets import frequent_pairs, frequent_sets
from tillbook.operators.joins import mask_partitioning
from tillbook.scratch import materialize

# Shared account for anonymous walk-in sales. Excluded from baskets because it represents many customers.
WALK_IN_CUSTOMER = "CLIENTE OCASIONAL"

_BASKET_KEYS = ["cliente_id", "fecha"]


@dataclass(frozen=True)
class Baskets:
    """Baskets pruned to products that meet minimum support, since no others can be in a frequent itemset."""

    count: int
    minimum: int
    products: DataFrame
    items: DataFrame


def build_baskets(
    sales: DataFrame,
    customers: DataFrame,
    min_count: int,
    support_divisor: int,
    walk_in_name: str = WALK_IN_CUSTOMER,
) -> Baskets:
    """Build baskets, using a minimum support of `max(min_count, ceil(basket_count / support_divisor))`."""
    walk_in_ids = materialize(
        customers.filter(col("nombre") == walk_in_name).select("cliente_id").distinct()
    )
    purchases = sales.select(*_BASKET_KEYS, col("producto_id").alias("item")).dropna()
    items = materialize(
        mask_partitioning(
            purchases.join(walk_in_ids, "cliente_id", "left_anti"), "cliente_id"
        ).distinct()
    )
    basket_count = items.select(_BASKET_KEYS).distinct().count()
    min_support = max(min_count, -(-basket_count // support_divisor))
    products = (
        items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
    products = materialize(products)
    return Baskets(
        basket_count, min_support, products, items.join(products, "item", "left_semi")
    )


def find_frequent_pairs(baskets: Baskets) -> DataFrame:
    """Return frequent product pairs with their lift and their confidence in both directions."""
    pairs = frequent_pairs(
        baskets.items, _BASKET_KEYS, baskets.minimum
    ).withColumnRenamed("count", "baskets_both")
    for side in "ab":
        pairs = pairs.join(
            baskets.products.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    count_both, count_a, count_b = (
        col(f"baskets_{suffix}") for suffix in ("both", "a", "b")
    )
    return pairs.select(
        col("item_a").alias("producto_id_a"),
        col("item_b").alias("producto_id_b"),
        count_both,
        count_a,
        count_b,
        ratio(count_both, count_a).alias("confidence_a"),
        ratio(count_both, count_b).alias("confidence_b"),
        ratio(
            count_both.cast("double") * baskets.count, count_a.cast("double") * count_b
        ).alias("lift"),
    )


def find_frequent_itemsets(baskets: Baskets) -> DataFrame:
    """Return frequent itemsets of any size. `maximal` flags those with no frequent superset."""
    itemsets = frequent_sets(baskets.items, _BASKET_KEYS, baskets.minimum)
    # Every subset of a frequent itemset is frequent, so it is enough to check supersets with one more item.
    subsets = (
        itemsets.select("items", explode("items").alias("item"))
        .select(
            array_remove("items", col("item")).alias("items"),
            lit(True).alias("contained"),
        )
        .distinct()
    )
    return itemsets.join(subsets, "items", "left").select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("count").alias("baskets"),
        col("contained").isNull().alias("maximal"),
    )
