"""Tests for license detection, using notices embedded in synthetic text."""

import pytest

from tests.llm.by_hand import DOCS_SCHEMA, random_text
from tests.support.plans import explain_plan
from tests.support.rows import as_multiset, make_df
from tillbook.llm import queries
from tillbook.llm.license_notices import LICENSE_TEMPLATES, LicenseTemplate
from tillbook.llm.licenses import MatchConfig, scan_licenses, build_template_plan

MIT_LICENSE_TEXT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "


def scan_texts(spark, texts, **options):
    return sorted(
        scan_licenses(
            make_df(spark, DOCS_SCHEMA, enumerate(texts)), **options
        ).collect()
    )


def test_detects_every_notice_regardless_of_window_alignment(spark):
    cases = [
        (template, offset)
        for template in LICENSE_TEMPLATES
        for offset in (0, 1, 7, 15, 31, 33, 62)
    ]
    rows = scan_texts(
        spark,
        [
            f"{random_text(offset, offset)}\n{template.text.upper()}."
            for template, offset in cases
        ],
    )
    for row, (template, offset) in zip(rows, cases, strict=True):
        (match,) = row.matches
        assert (match.license, match.first_word, match.containment) == (
            template.license,
            offset,
            1,
        )
        assert row.restricted == template.restricted


def test_handles_edited_fragmented_repeated_and_adjacent_notices(spark):
    edited = (
        MIT_LICENSE_TEXT.replace("person", "party") + "associated documentation files"
    )
    fragmented = f" {random_text(1, 200)} ".join(
        [
            MIT_LICENSE_TEXT[:45],
            MIT_LICENSE_TEXT[45:] + "associated documentation files",
        ]
    )
    repeated = f"All rights reserved. {random_text(2, 100_000)} All rights reserved."
    adjacent = "GNU General Public License, version 2; GNU General Public License, version 3; or under the MIT License"
    rows = scan_texts(
        spark,
        [
            edited,
            fragmented,
            repeated,
            adjacent,
            "The MIT campus has all rights of way reserved",
        ],
    )
    assert [row.licenses for row in rows] == [
        ["MIT"],
        [],
        ["LicenseRef-All-Rights-Reserved"],
        ["GPL-2.0", "GPL-3.0", "MIT"],
        [],
    ]
    assert rows[0].matches[0].containment == 15 / 18
    assert [match[:2] for match in rows[2].matches] == [(0, 3), (100_003, 100_006)]


def test_lsh_bands_meet_collision_probability_for_largest_window(spark):
    config = MatchConfig()
    for row in build_template_plan(spark, LICENSE_TEMPLATES, config).collect():
        similarity = row.needed / (2 * row.stride + len(row.shingles) - row.needed)
        assert row.stride >= config.stretch * row.length
        assert (
            1 - (1 - similarity**config.rows_per_band) ** row.bands
            >= config.collision_probability
        )


def test_detects_notice_surrounded_by_fragments_of_other_templates(spark):
    templates = [
        LicenseTemplate(str(i), str(i), False, random_text(i, 22)) for i in range(40)
    ]
    fragments = [" ".join(template.text.split()[:12]) for template in templates]
    texts = [
        " ".join([*fragments[:i][-3:], template.text, *fragments[i + 1 :][:3]])
        for i, template in enumerate(templates)
    ]
    assert [row.licenses for row in scan_texts(spark, texts, templates=templates)] == [
        [str(i)] for i in range(40)
    ]


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_texts(
            spark, [], templates=[LicenseTemplate("MIT", "MIT", False, "MIT License")]
        )


def test_handles_edge_cases_column_collisions_and_empty_input(
    spark, odd_docs, odd_rows
):
    docs = odd_docs("licenses", "shingle", "text_key")
    licensed_rows = [(None, "CC BY 4.0"), (8, "CC BY 4.0"), (8, "CC BY 4.0")]
    actual = scan_licenses(
        docs.unionByName(
            make_df(spark, DOCS_SCHEMA, licensed_rows), allowMissingColumns=True
        )
    ).collect()
    expected = [(doc_id,) for doc_id, _ in odd_rows] + [
        (doc_id, "CC-BY-4.0") for doc_id, _ in licensed_rows
    ]
    assert as_multiset((row.doc_id, *row.licenses) for row in actual) == as_multiset(
        expected
    )
    assert scan_texts(spark, []) == []


def test_query_matches_substring_search_without_python_udfs(
    spark, medium_dir, documents
):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    findings = queries.license_findings(spark, medium_dir)
    expected = {
        doc_id: [name for name, notice in notices.items() if notice in text]
        for doc_id, (text, *_) in documents.items()
    }
    assert {row.doc_id: row.licenses for row in findings.collect()} == expected
    assert "Python" not in explain_plan(findings) and "Arrow" not in explain_plan(
        findings
    )
