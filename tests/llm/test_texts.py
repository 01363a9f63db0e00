"""Tests for the array helpers against pure Python reference results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tests.llm.by_hand import WORD_PATTERN
from tillbook.llm.texts import (
    Words,
    chunks,
    strings_from_buffers,
    strings_to_buffers,
    with_text_metrics,
)
from tillbook.llm.training import SampleLimit, balanced_sample, minimize, with_text_keys


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab\0é🙂 \n", max_size=40), min_size=2))
def test_word_ids_and_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(texts)[1:])
    expected = [WORD_PATTERN.findall(text) for text in texts[1:]]
    tokens = sum(expected, [])
    assert words.counts.tolist() == list(
        map(len, expected)
    ) and words.code_points().tolist() == list(map(len, tokens))
    for codes in (words.numbers(), words.hashes()):
        assert (
            len(set(zip(tokens, codes.tolist(), strict=True)))
            == len(set(tokens))
            == len(set(codes.tolist()))
        )


def test_chunks_cover_all_texts_and_round_trip_through_buffers():
    texts = ["é" * size for size in (0, 5000, 3, 0, 900, 900, 900, 1)]
    parts = [
        strings_from_buffers(*strings_to_buffers(pa.array(texts)[rows])).to_pylist()
        for rows in chunks(pa.array(texts), 4096)
    ]
    assert len(parts) > 3 and sum(parts, []) == [text.encode() for text in texts]


def test_text_metrics_treat_invalid_utf8_as_replacement_character(spark):
    # The bytes are synthetic test data.
    docs = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    assert (
        with_text_metrics(docs, lambda texts: {"seen": texts}, "seen string")
        .select("seen")
        .first()
        .seen
        == "a�b"
    )


def test_minimize_solves_least_squares():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50, 8)) * np.arange(1, 9)
    targets = rng.normal(size=50)
    weights = minimize(
        lambda x: (
            ((features @ x - targets) ** 2).sum(),
            2 * (features @ x - targets) @ features,
        ),
        8,
    )
    assert np.allclose(weights, np.linalg.lstsq(features, targets)[0], atol=1e-2)


def test_training_sample_is_bounded_balanced_weighted_and_deterministic(spark):
    docs = spark.range(3000).selectExpr(
        "format_string('%010d', id % 1000) AS text", "id % 1000 < 10 AS label"
    )

    def draw_sample(df, limit):
        return balanced_sample(df, with_text_keys(df, "label"), limit)

    sample_df = draw_sample(docs, SampleLimit(rows=100, text_bytes=10**6))
    assert sorted(sample_df.groupBy("label", "weight").count().collect()) == [
        (False, 11, 90),
        (True, 1, 10),
    ]
    assert sorted(sample_df.collect()) == sorted(
        draw_sample(docs.repartition(7), SampleLimit(100, 10**6)).collect()
    )
    assert draw_sample(docs, SampleLimit(rows=100, text_bytes=305)).count() == 30
