"""Test operators and column functions against brute-force results on edge-case inputs."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, groupby
from statistics import median_low

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when, xxhash64

from tests.support import by_hand
from tests.support.plans import assert_scalable_plan, explain_plan
from tests.support.rows import as_multiset, make_df
from tillbook.functions import money
from tillbook.functions.conversion import parse_as_type, is_invalid_for_type
from tillbook.operators import history
from tillbook.operators.components import connected_components
from tillbook.operators.itemsets import frequent_pairs, frequent_sets
from tillbook.operators.joins import join_aggregate
from tillbook.operators.ordering import (
    lower_median,
    with_row_number,
    with_exclusive_prefix_sum,
)
from tillbook.operators.repeat import repeat_rows
from tillbook.operators.spelling import find_similar_names
from tillbook.schema import COLUMN_TYPES
from tillbook.session import configured

hypothesis_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)
amounts = st.decimals("-9999999999.99", "9999999999.99", places=2)


@hypothesis_settings
@given(
    st.lists(
        st.tuples(amounts, st.integers(1, 8) | st.integers(1, 10**15)), min_size=20
    )
)
def test_division_is_exact_and_rounds_half_away_from_zero(spark, cases):
    def divide_exactly(amount, count):
        cents = int(abs(Fraction(amount)) * 100 / count + Fraction(1, 2))
        return Decimal(cents).scaleb(-2).copy_sign(amount)

    df = make_df(spark, "amount decimal(38,2), count bigint", cases)
    actual = df.select("*", money.divide_to_cents(col("amount"), col("count")))
    assert as_multiset(actual) == as_multiset(
        (*case, divide_exactly(*case)) for case in cases
    )


def test_format_currency_rounds_half_even_to_whole_units(spark):
    values = list(
        map(
            Decimal,
            ["0", "2.50", "3.50", "2.51", "-1234567.50", "123456789012345678901234.50"],
        )
    )
    df = make_df(spark, "amount decimal(38,2)", zip(values))
    assert as_multiset(df.select(money.format_currency(col("amount")))) == as_multiset(
        (f"Gs. {v:,.0f}",) for v in values
    )


@pytest.mark.parametrize("column", ["venta_id", "cantidad", "precio", "fecha"])
def test_text_parsing_matches_reference_parser(spark, column):
    rng = random.Random(column)
    fragments = [
        *"0159 +-.,e\n",
        "005",
        "99999999",
        "2023-02-28",
        "2100-02-29",
        " 23:59:59",
        " 24:00:00",
        " 00:00:60",
    ]
    texts = {"".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(5_000)}
    text = col("text")
    data_type = COLUMN_TYPES[column]
    actual = make_df(spark, "text string", zip(texts)).select(
        text, parse_as_type(text, data_type), is_invalid_for_type(text, data_type)
    )
    parsed_values = {raw: by_hand.parse_value("text", raw, column) for raw in texts}
    expected = [
        (*by_hand.nullify_invalid([raw, value]), value is by_hand.INVALID)
        for raw, value in parsed_values.items()
    ]
    assert as_multiset(actual) == as_multiset(expected)


def test_row_numbers_are_consecutive_across_ties(spark):
    values = [7] * 300 + list(range(200))
    numbered = with_row_number(
        make_df(spark, "n int", zip(values)), [desc("n")], "place"
    )
    assert as_multiset(numbered) == as_multiset(
        zip(sorted(values, reverse=True), range(1, 501), strict=True)
    )


def test_exclusive_prefix_sum_excludes_tied_rows(spark):
    pairs = [(i // 3, Decimal(i - 50) / 4) for i in range(200)]
    actual, total = with_exclusive_prefix_sum(
        make_df(spark, "n int, w decimal(38,2)", pairs), ["n"], "w", "before"
    )
    assert_scalable_plan(actual)
    assert total == sum(weight for _, weight in pairs)
    assert as_multiset(actual) == as_multiset(
        (n, weight, sum(w for m, w in pairs if m < n)) for n, weight in pairs
    )


def test_lower_median_is_exact_across_bands(spark):
    rng = random.Random(1)
    groups = {key: [rng.randrange(-40, 40) for _ in range(key)] for key in range(1, 40)}
    df = make_df(
        spark,
        "key int, value int",
        [(key, value) for key in groups for value in groups[key]],
    )
    actual = lower_median(df, "key", "value", "median", band_width=7)
    assert as_multiset(actual) == as_multiset(
        (key, median_low(values)) for key, values in groups.items()
    )


def test_rows_are_repeated_across_chunks(spark):
    actual = repeat_rows(
        make_df(spark, "n int", zip(range(-1, 11))), col("n"), "copy", chunk=3
    )
    assert as_multiset(actual) == as_multiset(
        (n, copy + 1) for n in range(11) for copy in range(n)
    )


def test_version_intervals_span_day_boundaries(spark):
    rng = random.Random(2)
    times = [None] + [
        f"2025-01-0{day} 0{hour}:00:00" for day in range(1, 6) for hour in range(3)
    ]
    records = [
        (key, time, rng.randrange(2))
        for key in range(60)
        for time in times
        if rng.random() < 0.5
    ]
    expected = []
    for key, observations in groupby(records, lambda row: row[0]):
        runs = [
            (value, next(run)[1])
            for value, run in groupby(observations, lambda row: row[2])
        ]
        end_times = [start for _, start in runs[1:]] + [None]
        expected += [(key, i + 1, *runs[i], end_times[i]) for i in range(len(runs))]
    actual = history.versions(
        make_df(spark, "key int, time timestamp_ntz, value int", records),
        "key",
        "time",
        "value",
    )
    string_casts = {
        column: col(column).cast("string") for column in ("valid_from", "valid_to")
    }
    assert as_multiset(actual.withColumns(string_casts)) == as_multiset(expected)


def test_connected_components_handles_long_chain_hub_and_self_loop(spark):
    chain = random.Random(3).sample(range(-500, 1500), 2000)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(9000, spoke) for spoke in range(5000, 5500)] + [
        (2**62, 2**62 + 1),
        (7777, 7777),
    ]
    expected = [(node, -500) for node in range(-499, 1500)] + [(2**62 + 1, 2**62)]
    expected += [(node, 5000) for node in [*range(5001, 5500), 9000]]
    assert as_multiset(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == as_multiset(expected)


def test_similar_names_are_found_in_large_and_small_blocks(spark):
    rng = random.Random(4)
    names = {
        (block, "".join(rng.choices("abñ🙂", k=rng.randint(1, max_length))))
        for block, size, max_length in [
            ("crowded", 250, 8),
            ("mixed", 40, 9),
            ("quiet", 4, 3),
        ]
        for _ in range(size)
    }
    for _ in range(150):
        letters = list("maría de las nieves")
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(letters) + 1)
            letters[position : position + rng.randrange(2)] = rng.choice(["", "x"])
        names.add(("typos", "".join(letters)))
    expected = [
        (left_block, left_name, right_name, distance)
        for (left_block, left_name), (right_block, right_name) in combinations(
            sorted(names), 2
        )
        if left_block == right_block
        and (distance := by_hand.edit_distance(left_name, right_name)) <= 2
    ]
    assert as_multiset(
        find_similar_names(make_df(spark, "block string, name string", names))
    ) == as_multiset(expected)


@pytest.mark.parametrize(("minimum", "width"), [(3, 4), (5, 6), (1, 2), (3, 100)])
def test_frequent_pairs_are_counted_across_basket_sizes(spark, minimum, width):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(30), size)
        for size in [30, 12, 12, 9, 9, 7] + [1, 2, 3, 4] * 40
    ]
    items = make_df(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= minimum]
    assert as_multiset(
        frequent_pairs(items, ["basket"], minimum, width)
    ) == as_multiset(expected)


def test_large_basket_is_counted_without_quadratic_blowup(spark):
    large_basket = spark.range(200_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    small_baskets = make_df(
        spark,
        "basket int, item bigint",
        [(1, 5), (1, 6), (2, 5), (2, 6), (3, 6), (3, 7)],
    )
    assert as_multiset(
        frequent_pairs(large_basket.union(small_baskets), ["basket"], 3)
    ) == as_multiset([(5, 6, 3)])


@pytest.mark.parametrize(("minimum", "width"), [(4, 4), (8, 5), (1, 3), (3, 100)])
def test_frequent_itemsets_are_counted_across_basket_sizes(spark, minimum, width):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(10), size)) for size in [10, 9, 7] + [1, 2, 3, 5] * 12
    ]
    items = make_df(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 11)
        for itemset in combinations(basket, size)
    )
    actual = [
        (tuple(itemset), count)
        for itemset, count in frequent_sets(items, ["basket"], minimum, width).collect()
    ]
    assert as_multiset(actual) == as_multiset(
        entry for entry in counts.items() if entry[1] >= minimum
    )


@pytest.mark.parametrize("giants", [1, 10])
def test_large_baskets_of_frequent_items_are_not_truncated(spark, giants):
    num_items = 5_000 * giants
    large_baskets = spark.range(num_items).select(
        (-1 - col("id") % giants).alias("basket"), col("id").alias("item")
    )
    single_item_baskets = spark.range(4 * num_items).select("id", col("id") % num_items)
    assert as_multiset(
        frequent_sets(large_baskets.union(single_item_baskets), ["basket"], 5).select(
            F.size("items"), "count"
        )
    ) == {(1, 5): num_items}


def test_duplicate_baskets_below_min_support_skip_subset_enumeration(spark):
    baskets = [range(100, 230)] * 2 + [range(40)] * 3 + [[0, 1, 2]] * 2
    baskets += [[item] for item in range(3, 40)] * 2 + [
        [item] for item in range(100, 230)
    ] * 3
    items = make_df(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    actual = frequent_sets(items, ["basket"], 5).select(F.size("items"), "count")
    assert as_multiset(actual) == {(1, 5): 170, (2, 5): 3, (3, 5): 1}


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_aggregate_uses_skew_join_when_broadcast_is_disabled(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        key, xxhash64("id").alias("payload")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_conf):
        joined = join_aggregate(skewed_df, skewed_df.groupBy("key").count(), "key", how)
        joined.collect()
        assert "skew=true" in explain_plan(joined)
