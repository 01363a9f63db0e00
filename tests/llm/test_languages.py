"""Tests for language identification on held-out text. The vocabularies are synthetic."""

import zlib

import pytest

from tests.llm.by_hand import random_text
from tests.support.rows import as_multiset, make_df
from tillbook.llm import queries
from tillbook.llm.languages import fit_language_model, identify_languages

LABELLED_SCHEMA = "text string, lang string"
# The three Romance languages differ by a single syllable.
SYLLABLES = {
    "es": "ra mo li ta ne ción",
    "pt": "ra mo li ta ne ção",
    "it": "ra mo li ta ne zione",
    "de": "sch ung keit ber ü",
    "xx": "ка ли мо ду 語",
}


def make_samples(seeds):
    return [
        (random_text(seed, 30, syllables), language)
        for language, syllables in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "fr"), ("", "fr"), ("1 2 3", "fr"), (random_text(0, 30), None)]
    return fit_language_model(
        make_df(
            spark,
            LABELLED_SCHEMA,
            make_samples(range(30)) + make_samples(range(3)) + edge_cases,
        )
    )


def test_fits_family_classifier_and_one_vs_one_classifiers_per_family(model):
    assert model.families.classes.tolist() == ["germanic", "romance", "xx"]
    classifier_counts = {
        family: len(classifier.normals)
        for family, classifier in model.languages.items()
    }
    assert classifier_counts == {"germanic": 0, "romance": 3, "xx": 0}


def test_distinguishes_similar_languages_on_held_out_text(spark, model):
    held_out = [
        (text.upper(), language) for text, language in make_samples(range(100, 120))
    ]
    predictions = identify_languages(make_df(spark, LABELLED_SCHEMA, held_out), model)
    assert predictions.filter(
        "lang_pred <> lang OR score NOT BETWEEN 0.25 AND 1"
    ).isEmpty()


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{random_text(1, 3000, SYLLABLES['de'])} {random_text(1, 60_000, SYLLABLES['pt'])}"
    assert (
        identify_languages(make_df(spark, LABELLED_SCHEMA, [(text, "de")]), model)
        .first()
        .lang_pred
        == "pt"
    )


def test_handles_edge_cases_and_column_collisions(odd_docs, odd_rows, model):
    rows = identify_languages(odd_docs("score", "lang_pred"), model).collect()
    assert as_multiset((row.doc_id, row.text) for row in rows) == as_multiset(odd_rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_handles_empty_training_set_single_class_and_ties(spark):
    def fit_and_predict(*training_rows):
        model = fit_language_model(make_df(spark, LABELLED_SCHEMA, training_rows))
        assert identify_languages(make_df(spark, LABELLED_SCHEMA, []), model).isEmpty()
        return (
            identify_languages(make_df(spark, LABELLED_SCHEMA, [("hola", None)]), model)
            .select("lang_pred", "score")
            .first()
        )

    assert fit_and_predict() == ("und", 0)
    assert fit_and_predict(("hallo", "de")) == ("de", 1)
    assert fit_and_predict(("hola", "gl"), ("hola", "es")) == ("es", 0.5)


def test_query_meets_accuracy_target_on_held_out_documents(
    spark, medium_dir, documents
):
    rows = queries.predicted_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in documents
    }
    correct = [
        row.lang_pred == documents[row.doc_id][1] for row in rows if row.held_out
    ]
    assert sum(correct) >= 0.97 * len(correct)
