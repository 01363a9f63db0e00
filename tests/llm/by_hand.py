"""Naive reference implementations of the operators, and synthetic text generators for testing them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
DOCS_SCHEMA = "doc_id bigint, text string"


def random_text(
    seed, num_words: int, syllables: str = "ba ko ri mu sel tan vo li pe dra nu gor"
) -> str:
    """Generate a text of random pseudo-words, nearly all of them distinct."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, seed, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def shingles(text: str | None, width: int) -> frozenset:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def near_duplicate_groups(docs, width: int, threshold_percent: int = 80) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in docs]
    group_ids = {doc_id: doc_id for doc_id, _ in doc_shingles}
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        if group_ids[left_id] != group_ids[right_id] and 100 * len(
            left & right
        ) >= threshold_percent * len(left | right):
            min_label, max_label = sorted([group_ids[left_id], group_ids[right_id]])
            group_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in group_ids.items()
            }
    return [
        (doc_id, len(shingle_set), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    ]


def summarize_pattern_secrets(text: str | None) -> tuple:
    """Return the match count for each of the three secret patterns, followed by a SHA-256 digest of the spans."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match.span()
            for match in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 20
        ],
        "hex": [
            match.span()
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 24
        ],
    }
    spans = [
        (start, order, f"{kind}:{start}:{end}")
        for order, kind in enumerate(matches)
        for start, end in matches[kind]
    ]
    return (
        *map(len, matches.values()),
        sha256(",".join(span for *_, span in sorted(spans)).encode()).hexdigest(),
    )


def repeated_word_positions(words: list[str], width: int) -> set[int]:
    """Return the indices of words covered by an n-gram of length `width` that occurs more than once."""
    starts_by_ngram = defaultdict(list)
    for i in range(len(words) - width + 1):
        starts_by_ngram[tuple(words[i : i + width])].append(i)
    return {
        i + offset
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for i in starts
        for offset in range(width)
    }


def base_metrics(text: str | None) -> tuple:
    words, text = WORD_PATTERN.findall(text or ""), text or ""
    line_counts = Counter(
        line for line in text.split("\n") if WORD_PATTERN.search(line)
    )
    num_repeated = len(repeated_word_positions(words, 8))
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        line_counts.total() - len(line_counts),
        num_repeated,
        failed,
    )


def chunk_token_ids(ids: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """Return the start offset and token ids of each chunk. Any partial chunk comes first."""
    ends = range(len(ids), 0, -capacity)
    return [
        (max(end - capacity, 0), ids[max(end - capacity, 0) : end])
        for end in reversed(ends)
    ]
