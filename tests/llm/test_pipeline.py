"""End-to-end tests that each stage feeds the next and the packed output contains exactly the retained documents."""

import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import by_hand
from tests.support.rows import as_multiset, make_df, read_records
from tillbook.llm.corpus import Corpus
from tillbook.llm.tokens import default_tokenizer
from tillbook.scratch import materialize


def texts_by_id(docs):
    return dict(docs.select("doc_id", "text").collect())


def stage_outputs(spark, docs, data_dir):
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir))
    return results


@pytest.fixture(scope="module")
def after(spark, medium_dir):
    return stage_outputs(spark, Corpus(spark, medium_dir).documents, medium_dir)


def test_stages_before_packing_preserve_schema(after):
    assert all(
        docs.dtypes == after["input"].dtypes for docs in list(after.values())[:-1]
    )


def test_drops_toxic_documents_and_keeps_clean_ones(after, medium_dir):
    retained = texts_by_id(after["toxicity"])
    retained_by_label = {0: [], 1: []}
    for doc_id, _, toxic in read_records(medium_dir, "labels"):
        retained_by_label[toxic].append(doc_id in retained)
    assert sum(retained_by_label[0]) >= 0.99 * len(retained_by_label[0]) and sum(
        retained_by_label[1]
    ) <= 0.3 * len(retained_by_label[1])


def test_keeps_one_document_per_near_duplicate_group(after):
    groups = by_hand.near_duplicate_groups(texts_by_id(after["toxicity"]).items(), 5)
    assert texts_by_id(after["near_duplicates"]).keys() == {
        doc_id for doc_id, _, _, is_canonical in groups if is_canonical
    }


def test_redacts_all_secrets_and_leaves_other_documents_unchanged(after):
    original = texts_by_id(after["near_duplicates"])
    redacted = texts_by_id(after["secrets"])
    changed_ids = {
        doc_id for doc_id in original if redacted[doc_id] != original[doc_id]
    }
    assert changed_ids and changed_ids == {
        doc_id
        for doc_id, text in original.items()
        if any(by_hand.summarize_pattern_secrets(text)[:3])
    }
    assert not any(
        any(by_hand.summarize_pattern_secrets(text)[:3]) for text in redacted.values()
    )
    assert after["secrets"].filter(col("n_chars") != length("text")).isEmpty()


def test_packed_token_ids_decode_to_sampled_documents(after):
    tokenizer = Tokenizer.from_file(str(default_tokenizer()))
    sampled_texts = texts_by_id(after["mixing"])
    token_ids_by_doc = {}
    for row in sorted(after["packing"].collect()):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            memoryview(row.ids).cast("I")
        )
    assert sampled_texts.items() < texts_by_id(after["secrets"]).items()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == sampled_texts


def test_pipeline_is_deterministic(spark, after, medium_dir):
    assert as_multiset(
        corpus_pipeline.run(spark, medium_dir).drop("ids")
    ) == as_multiset(after["packing"].drop("ids"))


def test_all_stages_handle_edge_cases_and_column_collisions(spark, odd_docs, small_dir):
    docs = odd_docs("lang", "kept", "rate", "length")
    docs = docs.selectExpr("*", "string(NULL) AS source", "bigint(NULL) AS n_chars")
    *upstream_dfs, packed = stage_outputs(spark, docs, small_dir).values()
    assert all(df.dtypes == docs.dtypes for df in upstream_dfs)
    assert as_multiset(packed.filter("piece = 0").select("doc_id")) == as_multiset(
        upstream_dfs[-1].select("doc_id")
    )


def test_all_stages_handle_empty_input(spark, small_dir):
    docs = make_df(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        [],
    )
    assert all(df.isEmpty() for df in stage_outputs(spark, docs, small_dir).values())
