from __future__ import annotations

import pytest

from tests.llm.by_hand import random_text
from tests.support.rows import make_df, read_records


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Edge-case `(doc_id, text)` rows: nulls, blank text, duplicates, unusual characters and a text over 1 MB."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "Solo"),
        (5, "solo"),
        (6, "12 34 ... ---"),
        (7, "Ñandú 🙂 é İ \x00\x1c x"),
        (8, random_text(8, 40)),
        (8, random_text(8, 40)),
        (None, random_text(8, 40)),
        (None, None),
        (-(2**63), random_text(9, 150_000)),
        (2**63 - 1, "z" * 3_000),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """Factory for a DataFrame of `odd_rows` with the given extra string columns, plus one with a dot in its name."""

    def make_docs(*names: str):
        extra_columns = [*names, "a.b"]
        schema = ", ".join(
            [
                "doc_id bigint, text string",
                *(f"`{name}` string" for name in extra_columns),
            ]
        )
        return make_df(
            spark,
            schema,
            [(*row, *["theirs"] * len(extra_columns)) for row in odd_rows],
        )

    return make_docs


@pytest.fixture(scope="session")
def documents(medium_dir) -> dict[int, tuple]:
    """Text, language and source of each generated document, keyed by `doc_id`."""
    return {
        doc_id: fields[:3] for doc_id, *fields in read_records(medium_dir, "documents")
    }
