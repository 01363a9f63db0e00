"""Frequent itemset mining with exact support counts, for baskets of any size.

The input has one row per basket and `item`. It is read several times, so it should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillbook.frames import union_all
from tillbook.operators.joins import join_aggregate, prevent_broadcast
from tillbook.scratch import materialize

PAIR_COLUMNS = ["item_a", "item_b"]


def _small_basket_pairs(items: DataFrame, basket_cols: Sequence[str]) -> DataFrame:
    """Generate all item pairs for baskets that are known to be small."""
    return (
        items.groupBy(*basket_cols)
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("place", "item_a"))
        .select(
            "item_a",
            explode(F.slice("items", col("place") + 2, size("items"))).alias("item_b"),
        )
    )


def _large_basket_pairs(
    items: DataFrame, basket_cols: Sequence[str], width: int
) -> DataFrame:
    """Generate item pairs for large baskets with a salted self-join, using one salt value per `width` items."""
    salt_counts = items.groupBy(*basket_cols).agg(
        ceil(count("*") / width).alias("slices")
    )
    items_with_salt_count = join_aggregate(items, salt_counts, basket_cols)
    salt = pmod(xxhash64("item"), col("slices"))
    all_salts = explode(sequence(lit(0), col("slices") - 1))
    join_keys = [*basket_cols, "slice"]
    left = items_with_salt_count.select(
        *basket_cols, salt.alias("slice"), col("item").alias("item_a")
    )
    right = items_with_salt_count.select(
        *basket_cols, all_salts.alias("slice"), col("item").alias("item_b")
    )
    return (
        left.join(prevent_broadcast(right), join_keys)
        .filter(col("item_a") < col("item_b"))
        .select(PAIR_COLUMNS)
    )


def _find_shared_large_baskets(
    pair_counts: DataFrame,
    large_basket_items: DataFrame,
    large_basket_support: DataFrame,
    min_support: int,
) -> DataFrame:
    """Return one row per large basket containing a counted pair, for pairs with an item infrequent in large baskets.

    Pairs that cannot reach `min_support` even with the large baskets are pruned before the lookup.
    """
    for side in "ab":
        pair_counts = join_aggregate(
            pair_counts,
            large_basket_support.toDF(f"item_{side}", f"visits_{side}"),
            f"item_{side}",
        )
    max_shared = least("visits_a", "visits_b")
    rarer_first = when(
        col("visits_a") <= col("visits_b"), array(*PAIR_COLUMNS)
    ).otherwise(array(*PAIR_COLUMNS[::-1]))
    return (
        pair_counts.filter(
            (max_shared < min_support) & (col("count") + max_shared >= min_support)
        )
        .select(
            *PAIR_COLUMNS, rarer_first[0].alias("item"), rarer_first[1].alias("partner")
        )
        .join(large_basket_items, "item")
        .withColumn("item", col("partner"))
        .join(large_basket_items, large_basket_items.columns, "left_semi")
        .select(PAIR_COLUMNS)
    )


def frequent_pairs(
    items: DataFrame, basket_cols: Sequence[str], min_support: int, width: int = 64
) -> DataFrame:
    """Return each pair `item_a` < `item_b` that occurs in at least `min_support` baskets, with its `count`.

    All pairs are enumerated for baskets of up to `width` items. Larger baskets pair only the items that
    occur in at least `min_support` large baskets. Any other frequent pair must also occur in a small basket,
    and its count is completed by looking it up in the few large baskets that contain its rarer item. This
    keeps the counts exact without a full quadratic expansion of very large baskets.
    """
    basket_sizes = items.groupBy(*basket_cols).count()
    large_baskets = materialize(
        basket_sizes.filter(col("count") > width).select(*basket_cols)
    )
    if large_baskets.isEmpty():
        return (
            _small_basket_pairs(items, basket_cols)
            .groupBy(PAIR_COLUMNS)
            .count()
            .filter(col("count") >= min_support)
        )

    small_basket_items = items.join(large_baskets, list(basket_cols), "left_anti")
    pair_counts = materialize(
        _small_basket_pairs(small_basket_items, basket_cols)
        .groupBy(PAIR_COLUMNS)
        .count()
    )
    large_basket_items = materialize(
        items.join(large_baskets, list(basket_cols), "left_semi")
    )
    large_basket_support = large_basket_items.groupBy("item").count()
    frequent_items = join_aggregate(
        large_basket_items,
        large_basket_support.filter(col("count") >= min_support),
        "item",
        "left_semi",
    )
    extra_pairs = _large_basket_pairs(frequent_items, basket_cols, width).unionByName(
        _find_shared_large_baskets(
            pair_counts, large_basket_items, large_basket_support, min_support
        )
    )
    return (
        pair_counts.unionByName(extra_pairs.withColumn("count", lit(1)))
        .groupBy(PAIR_COLUMNS)
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_support)
    )


def _orient_pairs_by_support(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Split each pair into a prefix (`stem`) holding its lower-support item, and the other `item`."""
    for side in "ab":
        pairs = join_aggregate(
            pairs, item_counts.toDF(f"item_{side}", f"count_{side}"), f"item_{side}"
        )
    ordered = when(col("count_a") <= col("count_b"), array(*PAIR_COLUMNS)).otherwise(
        array(*PAIR_COLUMNS[::-1])
    )
    return pairs.select(
        F.slice(ordered, 1, 1).alias("stem"), ordered[1].alias("item"), "count"
    )


def frequent_sets(
    items: DataFrame, basket_cols: Sequence[str], min_support: int, width: int = 64
) -> DataFrame:
    """Return each sorted itemset (`items`) of any size found in at least `min_support` baskets, with its `count`.

    Itemsets grow from the frequent pairs by one item per iteration, in ascending order of support, so that
    popular items appear in few prefixes. A candidate is generated only if removing either of its last two
    items leaves a frequent itemset, and those two form a frequent pair. Its support is counted by looking up
    its last item in the baskets that contain its prefix. A basket's subsets are never enumerated, which
    avoids a combinatorial explosion on large baskets.
    """
    itemset = array_append("stem", col("item"))
    item_counts = materialize(
        items.groupBy("item").count().filter(col("count") >= min_support)
    )
    itemsets = materialize(
        _orient_pairs_by_support(
            frequent_pairs(items, basket_cols, min_support, width), item_counts
        )
    )
    pairs = itemsets.select(col("stem")[0].alias("item"), col("item").alias("next"))
    results = [item_counts.select(array("item").alias("items"), "count")]
    basket_prefixes = items.select(*basket_cols, array("item").alias("stem"))

    def extend_prefixes(prefixes: DataFrame, extensions: DataFrame) -> DataFrame:
        return prefixes.join(extensions, "stem").join(
            items, [*basket_cols, "item"], "left_semi"
        )

    while not itemsets.isEmpty():
        results.append(itemsets.select(sort_array(itemset).alias("items"), "count"))
        siblings = itemsets.select("stem", col("item").alias("next"))
        candidates = materialize(
            itemsets.drop("count")
            .join(pairs, "item")
            .join(siblings, ["stem", "next"], "left_semi")
        )
        basket_prefixes = materialize(
            extend_prefixes(basket_prefixes, candidates.drop("next").distinct()).select(
                *basket_cols, itemset.alias("stem")
            )
        )
        occurrences = extend_prefixes(
            basket_prefixes,
            candidates.select(itemset.alias("stem"), col("next").alias("item")),
        )
        itemsets = materialize(
            occurrences.groupBy("stem", "item")
            .count()
            .filter(col("count") >= min_support)
        )
    return union_all(results)
