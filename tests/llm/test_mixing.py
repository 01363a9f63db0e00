"""Tests that raking meets the target marginals and that sampling follows the fitted rates."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.by_hand import DOCS_SCHEMA, replace_words, random_text
from tests.support.rows import as_multiset, make_df
from tillbook.llm import queries
from tillbook.llm.mixing import (
    Margin,
    RakingConfig,
    with_sample_counts,
    fit_mixture,
    sample_mixture,
)
from tillbook.llm.topics import vocabulary_profile

MARGINS = [
    Margin("source", weights={"web": 2, "books": 1, None: 1}),
    Margin("lang", weights={"en": 0.5, "es": 0.5}),
    Margin("topic", exponent=0),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Skewed documents with a dominant, an excluded and a null source. Language is correlated with source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' WHEN id % 10 = 8 THEN 'ads' END AS source",
        "if(id % 7 < if(id % 10 < 6, 6, 3), 'en', 'es') AS lang",
        "least(id % 11, 6) div 3 AS topic",
        "1 + id % 13 AS tokens",
    )


def token_shares(df, column):
    totals = dict(df.groupBy(column).sum("tokens").collect())
    return {value: tokens / sum(totals.values()) for value, tokens in totals.items()}


@pytest.mark.parametrize(
    "raking",
    [RakingConfig(token_share=0.25), RakingConfig(token_share=1.5, max_copies=20)],
)
def test_sample_meets_target_marginals_and_token_budget(docs, raking):
    mixture = fit_mixture(docs, MARGINS, col("tokens"), raking)
    assert all(
        row.expected == pytest.approx(row.target, rel=1e-5)
        for row in mixture.report().collect()
    )
    sample = sample_mixture(docs, mixture)
    assert sample.columns == docs.columns
    assert token_shares(sample, "source") == pytest.approx(
        {"web": 0.5, "books": 0.25, None: 0.25}, abs=0.015
    )
    assert token_shares(sample, "lang") == pytest.approx(
        {"en": 0.5, "es": 0.5}, abs=0.015
    )
    assert token_shares(sample, "topic") == pytest.approx(
        dict.fromkeys(range(3), 1 / 3), abs=0.015
    )
    assert sample.agg(F.sum("tokens")).first()[0] == pytest.approx(
        raking.token_share * 420_000, rel=0.02
    )


def test_raking_preserves_odds_ratio(spark):
    cells = [("a", "x", 400), ("a", "y", 100), ("b", "x", 100), ("b", "y", 100)]
    margins = [Margin("source", exponent=0), Margin("lang", exponent=0)]
    docs = make_df(spark, "source string, lang string, tokens int", cells)
    mixture = fit_mixture(docs, margins, col("tokens"), RakingConfig(0.3))
    assert [row.rate for row in sorted(mixture.cells.collect())] == pytest.approx(
        [0.175, 0.35, 0.35, 0.7], abs=1e-6
    )


def test_sample_depends_on_seed_but_not_on_fit_mode_or_partitioning(docs):
    subset = docs.filter("doc_id < 3000")
    configs = [
        RakingConfig(max_passes=2, local_cells=cell_limit) for cell_limit in (100, 1)
    ]
    local_fit, distributed_fit = (
        fit_mixture(subset, MARGINS, col("tokens"), config) for config in configs
    )
    assert local_fit.small and not distributed_fit.small
    assert as_multiset(sample_mixture(subset, local_fit)) == as_multiset(
        sample_mixture(subset.repartition(3), distributed_fit)
    )
    assert as_multiset(sample_mixture(subset, local_fit)) != as_multiset(
        sample_mixture(subset, local_fit, seed=1)
    )


def test_rare_source_is_fully_sampled_and_shortfall_is_reported(docs):
    mixture = fit_mixture(
        docs, [Margin("source", weights={"web": 1, "ads": 1})], col("tokens")
    )
    report = {row.value: row for row in mixture.report().collect()}
    assert (
        report["ads"].expected == report["ads"].available < report["ads"].target
        and report[None].expected == 0
    )


def test_handles_edge_cases_column_collisions_and_empty_input(odd_docs):
    docs = odd_docs("source", "lang", "cell", "draw", "rate", "tokens")
    word_count = vocabulary_profile()["words"]
    full_mixture = fit_mixture(
        docs,
        [Margin("source"), Margin("lang")],
        word_count,
        RakingConfig(token_share=1),
    )
    assert as_multiset(sample_mixture(docs, full_mixture)) == as_multiset(docs)
    assert as_multiset(
        with_sample_counts(docs, full_mixture).select("rate", "copies", "cell")
    ) == {(1, 1, "theirs"): docs.count()}
    assert sample_mixture(
        docs, fit_mixture(docs, [Margin("source")], lit(None))
    ).isEmpty()
    empty_df = docs.filter("false")
    assert sample_mixture(
        empty_df, queries.tempered_mixture(empty_df, vocabulary_profile())
    ).isEmpty()


def test_texts_with_similar_vocabulary_usually_share_a_topic(spark):
    rows = [
        (doc_id, replace_words(random_text(doc_id, 300), 0, num_edits))
        for doc_id in range(100)
        for num_edits in (0, 3)
    ]
    topics = (
        make_df(spark, DOCS_SCHEMA, rows)
        .select("doc_id", vocabulary_profile()["topic"])
        .distinct()
        .collect()
    )
    assert len(topics) < 130 and {topic for _, topic in topics} == set(range(8))


def test_query_applies_temperature_sampling_to_languages(spark, medium_dir, documents):
    rows = queries.mixture_draws(spark, medium_dir).collect()
    available, expected = Counter(), Counter()
    for row in rows:
        available[row.lang] += row.words
        expected[row.lang] += row.words * row.probability
    scale = available.total() / 2 / sum(words**0.5 for words in available.values())
    assert len(rows) == len(documents) and all(0 < row.probability <= 1 for row in rows)
    assert dict(expected) == pytest.approx(
        {lang: scale * words**0.5 for lang, words in available.items()}, rel=1e-3
    )
