"""Predefined queries that apply each operator to a full table in a corpus directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillbook.llm import (
    languages,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    repetition,
    secrets,
    toxicity,
)
from tillbook.llm.corpus import Corpus
from tillbook.llm.tokens import default_tokenizer, tokenize_into_chunks
from tillbook.llm.topics import vocabulary_profile

# The categories of `Corpus.moderation_labels`, in the order the classifier chain predicts them.
MODERATION_CHAIN = ("spam", "toxic")
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    config = near_duplicates.SimilarityConfig(shingle_words, percent)
    return near_duplicates.near_duplicate_groups(
        Corpus(spark, data_dir).documents, config
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each document's spam and toxicity probabilities and whether it is rejected as toxic."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "text")
    chain = toxicity.fit_classifier_chain(
        docs, corpus.moderation_labels, MODERATION_CHAIN
    )
    return toxicity.score_toxicity(docs, chain, threshold=threshold).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from model training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = Corpus(spark, data_dir).documents.select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    model = languages.fit_language_model(docs.filter(~col("held_out")))
    return languages.identify_languages(docs.drop("lang"), model).drop("text")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices found in each document and their positions."""
    return licenses.scan_licenses(Corpus(spark, data_dir).documents)


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts and a digest of the pattern matches, and all spans as `kind:start:end`."""
    return secrets.find_secrets(Corpus(spark, data_dir).documents).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secrets.PATTERNS
        ),
        sha2(_format_spans(_filter_spans_by_kind(*secrets.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes the quality filters."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    return repetition.evaluate_repetition(docs).drop("text", "repeat_spans")


def tempered_mixture(
    docs: DataFrame, profile: Column, token_share: float = 0.5
) -> mixing.Mixture:
    """Fit a mixture that weights each source, language and topic by the square root of its word count.

    `profile` is a struct of each document's `topic` and `words`.
    """
    margins = [
        mixing.Margin("topic", profile["topic"]),
        mixing.Margin("lang"),
        mixing.Margin("source"),
    ]
    return mixing.fit_mixture(
        docs, margins, profile["words"], mixing.RakingConfig(token_share)
    )


def mixture_draws(
    spark: SparkSession, data_dir: str, token_share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return each document's calibrated sampling probability in the tempered mixture and whether it is sampled."""
    docs = Corpus(spark, data_dir).documents.withColumn("profile", vocabulary_profile())
    with_counts = mixing.with_sample_counts(
        docs, tempered_mixture(docs, col("profile"), token_share), seed
    )
    probability = col("rate").alias("probability")
    is_kept = (col("copies") > 0).alias("kept")
    return with_counts.select(
        "doc_id",
        "source",
        "lang",
        "profile.topic",
        "profile.words",
        probability,
        is_kept,
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 50, k: int = 5
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is divisible by `query_stride`."""
    vectors = Corpus(spark, data_dir).embeddings
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_stride == 0), k
    )


def checksummed_pieces(
    docs: DataFrame, tokenizer: str | os.PathLike | None = None
) -> DataFrame:
    """Tokenize the documents into pieces and add `ids_crc32`, a checksum of each piece's token ids."""
    pieces = tokenize_into_chunks(
        docs, tokenizer or default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | os.PathLike | None = None
) -> DataFrame:
    """Return the sequence and offset of every document piece, with a checksum in place of its token ids."""
    return packing.pack_pieces(
        checksummed_pieces(Corpus(spark, data_dir).documents, tokenizer).drop("ids"),
        SEQUENCE_TOKENS,
    )
