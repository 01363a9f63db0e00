"""Quality filters that reject short and repetitive texts, using a word-level suffix array to find repeats.

In a suffix array, the occurrences of a repeated passage are adjacent: they form an interval in which
neighbours share a prefix at least as long as the passage. The longest repeat starting at a word is therefore
the larger of its suffix's longest common prefixes (LCP) with its two neighbours. A repeat is maximal if no
earlier repeat contains it, and the union of the maximal repeats covers all repeated text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.llm.texts import (
    Words,
    strings_from_buffers,
    segment_sums,
    with_text_metrics,
)

_SYMBOL_MASK = np.array([byte in b"#*$%&|<>" for byte in range(256)])
_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    covered_fraction double, longest_repeat bigint, repeat_spans array<struct<first_word bigint, end_word bigint>>"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a text must meet to be kept.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in repeated
    n-grams of `window_words` words. In addition, repeats of at least `min_repeat_words` may cover at most
    `max_covered_fraction` of the word characters, and no repeat may be longer than `max_repeat_words`.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def build_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array (each suffix against its predecessor) by prefix doubling.

    The last token must be unique. Each pass sorts only the suffixes that are still tied.
    """
    suffix_array = np.arange(len(tokens))
    rank = np.zeros(len(tokens), np.int32)
    tied = np.arange(len(tokens))
    keys = tokens
    ranks_by_pass = []
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied], keys = suffix_array[tied][sort_order], keys[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffix_array[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        keys = (
            rank[suffix_array[tied]].astype(np.int64) << 32
            | rank[suffix_array[tied] + 2 ** len(ranks_by_pass)]
        )
        ranks_by_pass.append(rank.copy())
    # Two suffixes have the same rank after pass p if they begin with the same 2**p tokens.
    lcp = np.zeros(len(tokens), np.int64)
    match_idx = np.flatnonzero(np.diff(tokens[suffix_array]) == 0) + 1
    current_pos = suffix_array[match_idx]
    previous_pos = suffix_array[match_idx - 1]
    while ranks_by_pass:
        rank = ranks_by_pass.pop()
        step = (rank[current_pos] == rank[previous_pos]) * 2 ** len(ranks_by_pass)
        current_pos = current_pos + step
        previous_pos = previous_pos + step
    lcp[match_idx] = current_pos - suffix_array[match_idx]
    return suffix_array, lcp


def _repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest passage starting at each word that also occurs elsewhere in the same text."""
    # Tokens encode their text's index and each text ends with a unique terminator, so no repeat spans two texts.
    terminators = np.arange(len(words.counts)) << 32
    tokens = np.insert(
        words.text_of << 32 | words.numbers() + 1, words.bounds[1:], terminators
    )
    suffix_array, lcp = build_suffix_array(tokens)
    lengths = np.empty_like(lcp)
    lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    return lengths[tokens & 0xFFFFFFFF != 0]


def _merge_repeat_spans(
    lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping repeats of at least `min_length` words and return the spans' start and end word indices."""
    starts = np.flatnonzero(lengths >= min_length)
    ends = starts + lengths[starts]
    is_maximal = np.diff(ends, prepend=0) > 0
    starts = starts[is_maximal]
    ends = ends[is_maximal]
    is_disjoint = starts[1:] >= ends[:-1]
    return np.append(starts[:1], starts[1:][is_disjoint]), np.append(
        ends[:-1][is_disjoint], ends[-1:]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_metrics(texts: pa.Array, limits: QualityThresholds) -> dict:
    words = Words(texts)
    lengths = _repeat_lengths(words)
    cumulative_chars = np.append(0, np.cumsum(words.code_points()))
    word_chars = np.diff(cumulative_chars[words.bounds])
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.text_of, lengths)

    window_starts, window_ends = _merge_repeat_spans(lengths, limits.window_words)
    starts, ends = _merge_repeat_spans(lengths, limits.min_repeat_words)
    span_bounds = np.searchsorted(starts, words.bounds)
    text_starts = words.bounds[words.text_of[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["first_word", "end_word"]
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(_SYMBOL_MASK.take(words.data)), words.offsets
            )
        ),
        "n_dup_lines": [
            _count_duplicate_lines(text)
            for text in strings_from_buffers(words.data, words.offsets).to_pylist()
        ],
        "n_repeat_words": segment_sums(
            window_ends - window_starts, np.searchsorted(window_starts, words.bounds)
        ),
        "covered_fraction": segment_sums(
            cumulative_chars[ends] - cumulative_chars[starts], span_bounds
        )
        / word_chars.clip(1),
        "longest_repeat": longest_repeat,
        "repeat_spans": pa.ListArray.from_arrays(span_bounds, spans),
    }


def evaluate_repetition(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add each text's metrics and the `base_failed` and `kept` flags. Words are split on ASCII whitespace.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`,
    `covered_fraction`, `longest_repeat` (in words) and `repeat_spans` (word indices, end exclusive). First
    occurrences also count as repeats, and occurrences may overlap. Thresholds are inclusive. Each row is
    evaluated independently on its full text; a null or empty text has all-zero metrics and fails as too short.
    """
    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    within_coverage_limit = col("covered_fraction") <= limits.max_covered_fraction
    is_kept = (
        ~base_failed
        & within_coverage_limit
        & (col("longest_repeat") <= limits.max_repeat_words)
    )
    with_metrics = with_text_metrics(
        docs, partial(_compute_metrics, limits=limits), _METRICS_SCHEMA
    )
    return with_metrics.withColumns({"base_failed": base_failed, "kept": is_kept})
