"""Products to offer each customer, learned from what customers of like taste have bought.

Implicit-feedback matrix factorisation over all purchases gives every customer a vector, and k-means on the
vectors' directions sorts the customers into tastes. Every product is then ranked within each taste by the
share of its members who bought it. A customer who owns n products finds their best k new ones among the
first n + k of that ranking, so the result is the model's exact top k without scoring every customer against
every product.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tillbook.operators.joins import hint_shuffle_hash_if_large, join_aggregate
from tillbook.operators.ordering import with_row_number
from tillbook.operators.repeat import repeat_rows
from tillbook.scratch import materialize
from tillbook.session import run_concurrently

# A taste's shares are blended with those of this many average customers, which steadies small tastes.
_PRIOR_CUSTOMERS = 20
_MIN_TASKS = 4
_PURCHASES_PER_TASK = 2_000_000
# Every pass of the factorisation sends each vector to each block that needs it, so blocks are as large as
# a task can hold, at twelve bytes a purchase.
_PURCHASES_PER_BLOCK = 32_000_000
# This many first places of each taste's ranking are sent to every task.
_SHORTLIST = 1_000
_CUSTOMER_PRODUCT_KEY = ["cliente_id", "producto_id"]


def _index_ids(owned: DataFrame, key: str, name: str) -> DataFrame:
    """Each id with its `count` of purchases and a 32-bit number, as the factorisation needs."""
    return with_row_number(owned.groupBy(key).count(), [key], name).withColumn(
        name, col(name).cast("int")
    )


def _with_tastes(
    owned: DataFrame, users: DataFrame, items: DataFrame, factors: int, tastes: int
) -> DataFrame:
    """Each customer with their `taste` and their number of products, `owns`."""
    customers = users.withColumnRenamed("count", "owns")
    if not (purchases := owned.count()):
        return customers.select("cliente_id", "owns", lit(0).alias("taste"))

    # Both fits start from values drawn by position, so their layout must follow from the data alone.
    tasks = max(_MIN_TASKS, purchases // _PURCHASES_PER_TASK)
    blocks = max(_MIN_TASKS, purchases // _PURCHASES_PER_BLOCK)
    ratings = materialize(
        owned.join(hint_shuffle_hash_if_large(users), "cliente_id")
        .join(hint_shuffle_hash_if_large(items), "producto_id")
        .select("user", "item", lit(1.0).alias("rating"))
    )
    als = ALS(
        rank=factors,
        implicitPrefs=True,
        alpha=10.0,
        seed=0,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )
    model = als.fit(
        ratings.repartition(tasks, "user", "item").sortWithinPartitions("user", "item")
    )
    vectors = (
        materialize(model.userFactors)
        .repartition(tasks, "id")
        .sortWithinPartitions("id")
    )
    directions = Normalizer(inputCol="factors", outputCol="features").transform(
        vectors.select(
            col("id").alias("user"), array_to_vector("features").alias("factors")
        )
    )
    clusters = KMeans(
        k=tastes, seed=0, tol=0.01, solver="row", predictionCol="taste"
    ).fit(directions)
    return customers.join(clusters.transform(directions), "user").select(
        "cliente_id", "owns", "taste"
    )


def _rank_products_by_cluster(
    owned: DataFrame, customers: DataFrame, products: int
) -> DataFrame:
    """Every product's `score` and `place` within each taste that has members."""
    members = dict(sorted(customers.groupBy("taste").count().collect())) or {0: 1}
    prior = F.count("*") * (_PRIOR_CUSTOMERS / sum(members.values()))
    scores = [
        struct(
            lit(taste).alias("taste"),
            lit(number * products).cast("long").alias("ahead"),
            (
                (count_if(col("taste") == taste) + prior) / (size + _PRIOR_CUSTOMERS)
            ).alias("score"),
        )
        for number, (taste, size) in enumerate(members.items())
    ]
    scored = (
        owned.join(hint_shuffle_hash_if_large(customers), "cliente_id")
        .groupBy("producto_id")
        .agg(array(scores).alias("scores"))
        .select("producto_id", inline("scores"))
    )
    ranked = with_row_number(scored, ["taste", desc("score"), "producto_id"], "row")
    return ranked.select(
        "taste", (col("row") - col("ahead")).alias("place"), "producto_id", "score"
    )


def _recommend_from_shortlist(
    customers: DataFrame, purchases: DataFrame, shortlist: DataFrame, count: int
) -> DataFrame:
    """The offers for customers who cannot own too much of their taste's shortlist. No candidate is shuffled."""
    product = col("producto_id")
    is_owned = col("owned")
    in_order = sort_array(collect_list(struct("place", product)))["producto_id"]
    bought = (
        purchases.join(broadcast(shortlist), "producto_id", "left_semi")
        .groupBy("cliente_id")
        .agg(
            collect_list(when(is_owned, product)).alias("had"),
            collect_list(when(~is_owned, product)).alias("later"),
        )
    )
    had, later = (coalesce(name, array()) for name in ("had", "later"))
    offers = F.slice(
        array_except(F.slice("best", 1, F.size(had) + count), had), 1, count
    )
    return (
        customers.join(bought, "cliente_id", "left")
        .join(
            broadcast(shortlist.groupBy("taste").agg(in_order.alias("best"))), "taste"
        )
        .select(
            "cliente_id",
            "taste",
            "later",
            posexplode(offers).alias("ahead", "producto_id"),
        )
        .join(broadcast(shortlist), ["taste", "producto_id"])
        .withColumns(
            {
                "rank_no": col("ahead") + 1,
                "bought_later": array_contains(later, product),
            }
        )
        .select("cliente_id", "rank_no", "producto_id", "score", "bought_later")
    )


def _recommend_from_rankings(
    customers: DataFrame, purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """The offers for customers with any number of products, from the places within their `reach`."""
    places = repeat_rows(customers, col("reach"), "place")
    # Every place has a product. The join is outer only so that these many rows are never the side broadcast.
    return (
        join_aggregate(places, rankings, ["taste", "place"], "left")
        .join(
            purchases.join(
                hint_shuffle_hash_if_large(customers), "cliente_id", "left_semi"
            ),
            _CUSTOMER_PRODUCT_KEY,
            "left",
        )
        .filter(~col("owned").eqNullSafe(True))
        .withColumn(
            "rank_no",
            row_number().over(Window.partitionBy("cliente_id").orderBy("place")),
        )
        .filter(col("rank_no") <= count)
        .select(
            "cliente_id",
            "rank_no",
            "producto_id",
            "score",
            col("owned").isNotNull().alias("bought_later"),
        )
    )


def recommend(
    sales: DataFrame, cutoff: date, count: int = 10, factors: int = 16, tastes: int = 16
) -> DataFrame:
    """The best products that each customer had not bought by the cutoff, and whether they were `bought_later`."""
    purchases = materialize(
        sales.dropna(subset=[*_CUSTOMER_PRODUCT_KEY, "fecha"])
        .groupBy(_CUSTOMER_PRODUCT_KEY)
        .agg((F.min("fecha") <= cutoff).alias("owned"))
    )
    owned = purchases.filter("owned").select(_CUSTOMER_PRODUCT_KEY)
    users, items = run_concurrently(
        sales.sparkSession,
        lambda: _index_ids(owned, "cliente_id", "user"),
        lambda: _index_ids(owned, "producto_id", "item"),
    )
    products = items.count()
    customers = materialize(_with_tastes(owned, users, items, factors, tastes))
    rankings = _rank_products_by_cluster(owned, customers, products)

    customers = customers.withColumn("reach", least(col("owns") + count, lit(products)))
    is_near = col("reach") <= _SHORTLIST
    shortlist = materialize(rankings.filter(col("place") <= _SHORTLIST))
    return _recommend_from_shortlist(
        customers.filter(is_near), purchases, shortlist, count
    ).unionByName(
        _recommend_from_rankings(
            materialize(customers.filter(~is_near)), purchases, rankings, count
        )
    )
