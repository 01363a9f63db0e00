"""Detect and redact credentials in text.

Three regex patterns catch the simple cases. In addition, every literal assigned to a sensitive name, directly
or through other variables, is scored by the name's sensitivity and by how much the value looks like a secret.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillbook.llm.assignments import parse_assignments
from tillbook.llm.texts import compute_text_metrics, with_text_metrics

# Secret kind -> (regex, minimum length of its `value` group).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, "literal", "propagated")

# Confidence that a word in a name, or two adjacent words concatenated, indicates a secret.
SENSITIVE_WORDS = {
    "accesskey": 1.0,
    "apikey": 1.0,
    "auth": 0.7,
    "authorization": 0.9,
    "bearer": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "key": 0.55,
    "pass": 0.7,
    "passphrase": 1.0,
    "passwd": 1.0,
    "password": 1.0,
    "privatekey": 1.0,
    "pwd": 0.8,
    "secret": 1.0,
    "signingkey": 1.0,
    "token": 0.9,
}
# Suffixes of names that hold metadata about a secret rather than the secret itself.
NON_SECRET_SUFFIXES = frozenset(
    "count dir field file hint label length name path policy prompt size type url".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DUMMY_VALUE_PATTERN = re.compile(
    r"(?i)none|null|true|false|changeme|example|todo|your[-_ ].*|[<\[].*[>\]]|(.)\1*"
)
_SPANS_SCHEMA = "spans array<struct<kind string, start int, value_start int, end int, score double>>"


class Span(NamedTuple):
    """A detected secret, covering code points `start` (inclusive) to `end` (exclusive).

    The value begins at `value_start`. This differs from `start` only for `assign`, whose match includes the name.
    """

    kind: str
    start: int
    value_start: int
    end: int
    score: float


def score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in NON_SECRET_SUFFIXES or "public" in words:
        return 0.0
    return max(
        SENSITIVE_WORDS.get(word, 0.0)
        for word in [*words, *map(str.__add__, words, words[1:])]
    )


def score_literal_secrecy(value: str, quoted: bool) -> float:
    """Score a literal from 0 (placeholders and unquoted plain words) to 1 (long, high-entropy strings)."""
    if (
        len(value) < 4
        or _DUMMY_VALUE_PATTERN.fullmatch(value)
        or not quoted
        and value.rstrip(".!?:").isalpha()
    ):
        return 0.0
    entropy = -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )
    return 0.4 + 0.4 * min(entropy / 3.5, 1) + 0.2 * any(map(str.isdigit, value))


def _find_assignment_spans(text: str, threshold: float) -> Iterator[Span]:
    """Yield spans of literals that flow into sensitive names, propagating sensitivity in one backward pass."""
    assignments = parse_assignments(text)
    propagated_weights = [0.0] * len(assignments)
    for name, annotation, literals, dependencies in reversed(assignments):
        direct_weight = max(
            score_name_sensitivity(name), score_name_sensitivity(annotation)
        )
        weight = max(direct_weight, propagated_weights.pop())
        for dependency in dependencies:
            propagated_weights[dependency] = max(propagated_weights[dependency], weight)
        for start, end, quoted in literals if weight else ():
            if (
                score := weight * score_literal_secrecy(text[start:end], quoted)
            ) >= threshold:
                yield Span(
                    "literal" if weight == direct_weight else "propagated",
                    start,
                    start,
                    end,
                    round(score, 3),
                )


def _find_secret_spans(
    texts: pa.Array, threshold: float
) -> Iterator[tuple[str, list[Span]]]:
    # Prefilter with Arrow's regex matcher, which is fast but does not return match positions.
    has_match = {
        kind: pc.match_substring_regex(texts, pattern).to_pylist()
        for kind, (pattern, _) in PATTERNS.items()
    }
    for row, text in enumerate(texts.to_pylist()):
        spans = [
            Span(kind, match.start(), *match.span("value"), 1.0)
            for kind, (pattern, min_length) in PATTERNS.items()
            if has_match[kind][row]
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match["value"]) >= min_length
        ]
        seen = {(span.value_start, span.end) for span in spans}
        spans += (
            span
            for span in _find_assignment_spans(text, threshold)
            if (span.start, span.end) not in seen
        )
        yield text, sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_secrets(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a `spans` column of detected secrets as `Span`s, sorted by start and then by `KINDS` order.

    Regex matches are always included, leftmost first and non-overlapping within a kind. Literals are included
    if they score at least `threshold` and no regex matched the same span. Each row's full text is scanned
    independently, regardless of its id. Null or empty texts have no spans.
    """
    return with_text_metrics(
        docs,
        lambda texts: {
            "spans": [spans for _, spans in _find_secret_spans(texts, threshold)]
        },
        _SPANS_SCHEMA,
    )


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            parts += text[cursor:start], placeholder
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame, threshold: float = 0.5, placeholder: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret that `find_secrets` detects in `text`. Overlapping secrets share one placeholder.

    Variable names are preserved. Texts without secrets, including null texts, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> dict:
        scanned = _find_secret_spans(texts, threshold)
        return {
            "text": [
                _redact_spans(text, spans, placeholder) if spans else None
                for text, spans in scanned
            ]
        }

    return docs.withColumn(
        "text",
        coalesce(compute_text_metrics(redact_batch, "text string")["text"], "text"),
    )
