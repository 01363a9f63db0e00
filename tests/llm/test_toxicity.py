"""Tests for the toxicity classifier chain on held-out documents. The offensive words are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.by_hand import DOCS_SCHEMA, random_text
from tests.support.rows import as_multiset, make_df
from tillbook.llm import queries
from tillbook.llm.corpus import Corpus
from tillbook.llm.toxicity import drop_toxic, fit_classifier_chain, score_toxicity

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, severe int"


def example(number):
    """Generate a labeled document. It is severe if it contains both an insult and a threat."""
    rng = random.Random(number)
    insult = rng.random() < 0.3
    threat = rng.random() < 0.3
    toxic_words = rng.choices(["zounderkite", "quibberwomp"], k=2 * insult)
    toxic_words += rng.choices(["xyzzy", "whomp"], k=2 * threat)
    return (
        number,
        " ".join([random_text(number, 40), *toxic_words]),
        int(insult),
        int(threat),
        int(insult and threat),
    )


def tables(spark, examples):
    labels = [row[:1] + row[2:] for row in examples]
    return make_df(spark, DOCS_SCHEMA, [row[:2] for row in examples]), make_df(
        spark, LABELS_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def chain(spark):
    edge_cases = [
        (900, None, 1, 1, 1),
        (901, "", 1, 1, 1),
        (None, "whomp", 0, 0, 0),
        (902, random_text(0, 9), None, None, 0),
    ]
    return fit_classifier_chain(
        *tables(
            spark, [*map(example, range(400)), *map(example, range(20)), *edge_cases]
        ),
        CATEGORIES,
    )


def test_predicts_every_category_on_held_out_texts(spark, chain):
    held_out = [example(number) for number in range(1000, 1200)]
    scored_df = score_toxicity(tables(spark, held_out)[0], chain)
    predictions = [(col(f"p_{category}") >= 0.5).cast("int") for category in CATEGORIES]
    assert as_multiset(
        scored_df.select("doc_id", "text", *predictions, "rejected")
    ) == as_multiset((*row, bool(row[-1])) for row in held_out)


def test_downstream_models_use_upstream_probabilities(chain):
    assert [len(link.earlier_weights) for link in chain.links.values()] == [0, 1, 2]
    assert (chain.links["severe"].earlier_weights > 0).all()


def test_overfit_upstream_model_gets_low_weight(spark):
    rng = random.Random(1)
    examples = [
        (number, random_text(number, 300), *[rng.randrange(2)] * 3)
        for number in range(300)
    ]
    assert (
        fit_classifier_chain(*tables(spark, examples), CATEGORIES[:2])
        .links["threat"]
        .earlier_weights[0]
        < 1
    )


def test_learns_categories_from_style_features_alone(spark):
    def make_styled_example(number):
        text, style = random_text(number, 40), number % 4
        variants = [text.upper(), text.replace(" ", "?!? "), " ".join([text] * 5), text]
        return (
            number,
            variants[style],
            *(int(style == category_index) for category_index in range(3)),
        )

    chain = fit_classifier_chain(
        *tables(spark, [make_styled_example(number) for number in range(400)]),
        CATEGORIES,
    )
    held_out = [make_styled_example(number) for number in range(1000, 1100)]
    predictions = [(col(f"p_{category}") >= 0.5).cast("int") for category in CATEGORIES]
    assert as_multiset(
        score_toxicity(tables(spark, held_out)[0], chain).select(
            "doc_id", "text", *predictions
        )
    ) == as_multiset(held_out)


def test_detects_toxic_passage_at_end_of_long_text(spark, chain):
    clean_text = random_text(7, 5000)
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [
            (1, clean_text),
            (2, f"{clean_text} Zounderkite, QUIBBERWOMP zounderkite quibberwomp!"),
        ],
    )
    assert as_multiset(
        drop_toxic(docs, chain, reject_on=["insult", "threat"])
    ) == as_multiset([(1, clean_text)])


def test_edge_case_rows_are_not_rejected_and_keep_their_columns(odd_docs, chain):
    docs = odd_docs("rejected", "p_insult")
    assert as_multiset(drop_toxic(docs, chain)) == as_multiset(docs)
    scored_df = score_toxicity(docs, chain)
    assert as_multiset(
        scored_df.filter("doc_id BETWEEN 1 AND 3").select(
            "p_insult", "p_severe", "rejected"
        )
    ) == {(0, 0, False): 3}


def test_untrained_chain_rejects_nothing_and_empty_input_returns_no_rows(
    spark, odd_docs
):
    docs, labels = tables(spark, [])
    untrained_chain = fit_classifier_chain(docs, labels, CATEGORIES)
    assert score_toxicity(docs, untrained_chain).isEmpty()
    assert (
        score_toxicity(odd_docs(), untrained_chain)
        .filter("rejected OR p_severe > 0")
        .isEmpty()
    )


def test_recall_and_false_positive_rate_on_held_out_corpus(spark, large_dir):
    corpus = Corpus(spark, large_dir)
    is_held_out = col("doc_id") % 4 == 0
    chain = fit_classifier_chain(
        corpus.documents,
        corpus.moderation_labels.filter(~is_held_out),
        queries.MODERATION_CHAIN,
    )
    scored_df = score_toxicity(corpus.documents.filter(is_held_out), chain).join(
        corpus.moderation_labels, "doc_id"
    )
    toxic, rejected = np.array(scored_df.select("toxic", "rejected").collect(), bool).T
    assert rejected[toxic].mean() >= 0.9 and rejected[~toxic].mean() <= 0.01


def test_toxicity_query_scores_every_document(spark, medium_dir, documents):
    rows = queries.toxicity_scores(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    assert all(
        0 <= row.p_spam <= 1 and row.rejected == (row.p_toxic >= 0.5) for row in rows
    )
