"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains for Multi-label Classification").

Each category has a logistic regression over hashed words, word stems, style features such as uppercase ratio,
and the probabilities of all previous categories. During training those probabilities are predicted out of
fold, so later models weight them by how reliable they are on unseen text.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, col, lit

from tillbook.llm.texts import (
    ALPHANUMERIC,
    Words,
    mix64,
    compute_text_metrics,
    strings_to_buffers,
    with_text_metrics,
)
from tillbook.llm.training import (
    SampleLimit,
    balanced_sample,
    minimize,
    sigmoid,
    with_text_keys,
)
from tillbook.operators.joins import join_aggregate

_TERM_BITS = 21
_NUM_TERMS = 2**_TERM_BITS
# Prefix stems let an unseen word share features with its inflections in the training data.
_STEM_BYTES = (4, 6)
# About one term in a thousand is expected to be relevant to a category.
_PRIOR_LOG_ODDS = -7
_TERM_PENALTY = 0.03
_STYLE_BYTES = [
    np.array([chr(byte) in charset for byte in range(256)])
    for charset in (string.punctuation, string.ascii_uppercase, string.digits)
]
_STYLE_LEVELS = np.array([0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])


@dataclass(frozen=True)
class _SparseTermMatrix:
    """A sparse matrix in COO format with one row per text and one column per term."""

    rows: int
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def only(self, terms: np.ndarray) -> _SparseTermMatrix:
        """Select the columns for `terms`, reindexed in the given order."""
        term_to_column = np.full(_NUM_TERMS, -1, np.int32)
        term_to_column[terms] = np.arange(len(terms))
        mask = (term_to_column >= 0)[self.term]
        return _SparseTermMatrix(
            self.rows, self.row[mask], term_to_column[self.term[mask]], self.value[mask]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.term], self.rows)


def _repeated_trigram_ratio(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's words that start a trigram already seen in that text."""
    trigram_hashes = mix64(mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    in_same_text = words.text_of[:-2] == words.text_of[2:]
    keys = np.sort(
        (words.text_of[2:] << 40 | (trigram_hashes >> 24).astype(np.int64))[
            in_same_text
        ]
    )
    return np.bincount(
        keys[1:][np.diff(keys) == 0] >> 40, minlength=len(words.counts)
    ) / words.counts.clip(1)


def _extract_style_features(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> np.ndarray:
    """Return a term for each threshold reached by a text's punctuation, uppercase, digit and repetition ratios."""
    data, offsets = strings_to_buffers(texts)
    counts = [
        np.diff(np.searchsorted(np.flatnonzero(byte_mask.take(data)), offsets))
        for byte_mask in _STYLE_BYTES
    ]
    ratios = np.column_stack(
        [*(counts / np.diff(offsets).clip(1)), _repeated_trigram_ratio(words, hashes)]
    )
    row_idx, feature_idx, level_idx = np.nonzero(ratios[:, :, None] >= _STYLE_LEVELS)
    return row_idx << _TERM_BITS | feature_idx * len(_STYLE_LEVELS) + level_idx


def _build_term_matrix(
    texts: pa.Array, term_mask: np.ndarray | None = None
) -> _SparseTermMatrix:
    """Compute sublinear term frequencies. Length normalization is mild so long texts cannot hide toxic passages."""
    words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
    word_hashes = words.hashes()
    entries = [_extract_style_features(texts, words, word_hashes)]
    for stem_len in (0, *_STEM_BYTES):
        terms = (
            (words.hashes(stem_len) if stem_len else word_hashes) >> stem_len
            & _NUM_TERMS - 1
        ).astype(np.int64)
        is_included = words.ends - words.starts >= stem_len
        if term_mask is not None:
            is_included &= term_mask[terms]
        entries.append(words.text_of[is_included] << _TERM_BITS | terms[is_included])
    entries, counts = np.unique(np.concatenate(entries), return_counts=True)
    row_idx = entries >> _TERM_BITS
    values = np.sqrt(counts) * (1 + words.counts[row_idx] / 500) ** -0.25
    return _SparseTermMatrix(
        len(texts), row_idx, entries & _NUM_TERMS - 1, values.astype(np.float32)
    )


@dataclass(frozen=True)
class CategoryClassifier:
    """A logistic regression model for one category."""

    terms: np.ndarray
    term_weights: np.ndarray
    earlier_weights: np.ndarray
    intercept: float

    def predict(self, matrix: _SparseTermMatrix, prev_probs: np.ndarray) -> np.ndarray:
        term_scores = matrix.only(self.terms).times(self.term_weights)
        return sigmoid(term_scores + prev_probs @ self.earlier_weights + self.intercept)


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier for each category, in prediction order."""

    links: dict[str, CategoryClassifier]

    def probabilities(self, texts: pa.Array) -> dict[str, np.ndarray]:
        term_mask = np.zeros(_NUM_TERMS, bool)
        for classifier in self.links.values():
            term_mask[classifier.terms] = True
        matrix = _build_term_matrix(texts, term_mask)
        probs = np.empty((len(texts), 0))
        for classifier in self.links.values():
            probs = np.column_stack([probs, classifier.predict(matrix, probs)])
        has_words = pc.match_substring_regex(texts, r"[\pL\pN]").to_numpy(
            zero_copy_only=False
        )
        return dict(zip(self.links, probs.T * has_words, strict=True))

    def column(self) -> Column:
        """Return a struct column with each category's probability for the row's text."""
        return compute_text_metrics(
            self.probabilities,
            ", ".join(f"`{category}` double" for category in self.links),
        )


def _association_strength(
    pos_counts: np.ndarray, neg_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score each term's association with the positive class from 0 to 1, given its row counts per class.

    The score is the squared normalized excess of the term's positive rate over `base_rate`, times the posterior
    probability that the excess is real, based on the likelihood ratio and a term's prior odds.
    """
    pos_counts = pos_counts + base_rate
    neg_counts = neg_counts + 1 - base_rate
    rate = pos_counts / (pos_counts + neg_counts)
    log_likelihood_ratio = pos_counts * np.log(rate / base_rate) + neg_counts * np.log(
        (1 - rate) / (1 - base_rate)
    )
    return (np.maximum(rate - base_rate, 0) / (1 - base_rate)) ** 2 * sigmoid(
        log_likelihood_ratio + _PRIOR_LOG_ODDS
    )


def _fit_category_classifier(
    matrix: _SparseTermMatrix,
    prev_probs: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    max_terms: int,
) -> CategoryClassifier:
    """Fit a logistic regression on the top terms, using rows with a positive weight and a known label.

    A term's weight is its association strength times the sum of a shared factor and a regularized per-term
    factor, so rare terms benefit from common ones. Training uses leave-one-out strengths to avoid target leakage.
    """
    sample_weight = sample_weight * (labels >= 0)
    is_pos = (sample_weight > 0) & (labels == 1)
    is_neg = (sample_weight > 0) & (labels == 0)
    if not (is_pos.any() and is_neg.any()):
        return CategoryClassifier(
            np.empty(0, np.int64), np.empty(0), np.zeros(prev_probs.shape[1]), -np.inf
        )
    pos_counts, neg_counts = (
        np.bincount(matrix.term[mask[matrix.row]], minlength=_NUM_TERMS)
        for mask in (is_pos, is_neg)
    )
    base_rate, terms = (pos_counts.sum() + 1) / (
        pos_counts.sum() + neg_counts.sum() + 2
    ), np.flatnonzero(pos_counts)
    terms = terms[
        np.argsort(
            -_association_strength(pos_counts[terms], neg_counts[terms], base_rate),
            kind="stable",
        )[:max_terms]
    ]
    pos_counts = pos_counts[terms]
    neg_counts = neg_counts[terms]
    selected = matrix.only(terms)
    loo_strength = _association_strength(
        pos_counts[selected.term] - is_pos[selected.row],
        neg_counts[selected.term] - is_neg[selected.row],
        base_rate,
    )
    sparse = replace(selected, value=selected.value * loo_strength)
    dense = np.column_stack(
        [sparse.times(np.ones(len(terms))), prev_probs, np.ones(matrix.rows)]
    )
    l2_penalty = np.concatenate(
        [np.full(len(terms) + 1, _TERM_PENALTY), np.ones(prev_probs.shape[1]), [0]]
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margin = sparse.times(params) + dense @ params[len(terms) :]
        error = sample_weight * (sigmoid(margin) - is_pos)
        term_gradient = np.bincount(
            sparse.term, sparse.value * error[sparse.row], len(terms)
        )
        loss = sample_weight @ (np.logaddexp(0, margin) - is_pos * margin)
        return (
            loss + l2_penalty @ params**2 / 2,
            np.append(term_gradient, error @ dense) + l2_penalty * params,
        )

    term_factors, (shared_factor, *prev_weights, intercept) = np.split(
        minimize(objective, len(l2_penalty)), [len(terms)]
    )
    return CategoryClassifier(
        terms,
        (term_factors + shared_factor)
        * _association_strength(pos_counts, neg_counts, base_rate),
        np.array(prev_weights),
        intercept,
    )


def _extract_term_lists(texts: pa.Array) -> dict:
    matrix = _build_term_matrix(texts)
    offsets = np.searchsorted(matrix.row, np.arange(len(texts) + 1))
    return {
        name: pa.ListArray.from_arrays(offsets, getattr(matrix, name))
        for name in ("term", "value")
    }


def _fit_category_classifiers(
    sample: pa.Table, categories: Sequence[str], num_folds: int, max_terms: int
) -> dict[str, CategoryClassifier]:
    terms, values, flat_labels = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("term", "value", "label")
    )
    row_idx = np.repeat(
        np.arange(len(sample), dtype=np.int32),
        pc.list_value_length(sample["term"]).to_numpy(),
    )
    matrix = _SparseTermMatrix(len(sample), row_idx, terms, values)
    fold_ids = sample["text_key"].to_numpy() % num_folds
    sample_weight = sample["weight"].to_numpy()
    sample_weight = sample_weight * len(sample_weight) / max(sample_weight.sum(), 1)
    classifiers = {}
    prev_probs = np.empty((len(sample), 0))
    for category, labels in zip(
        categories, flat_labels.reshape(-1, len(categories)).T, strict=True
    ):
        classifiers[category] = _fit_category_classifier(
            matrix, prev_probs, labels, sample_weight, max_terms
        )
        if len(classifiers) < len(categories):
            out_of_fold_probs = np.zeros(len(sample))
            for held_out in (fold_ids == fold for fold in range(num_folds)):
                classifier = _fit_category_classifier(
                    matrix, prev_probs, labels, sample_weight * ~held_out, max_terms
                )
                out_of_fold_probs[held_out] = classifier.predict(matrix, prev_probs)[
                    held_out
                ]
            prev_probs = np.column_stack([prev_probs, out_of_fold_probs])
    return classifiers


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limit: SampleLimit = SampleLimit(rows=9000, text_bytes=32 * 2**20),
    num_folds: int = 5,
    terms_per_category: int = 1000,
) -> ClassifierChain:
    """Fit a classifier chain on a sample of the labelled documents, capped by `limit`.

    `labels` holds `doc_id` and a 0/1 column for each category. A null label excludes the document from that
    category's training only, and duplicate labels resolve to the maximum. Null ids and null or empty texts
    are ignored. A category lacking positive or negative examples, as with empty tables, always predicts 0.
    """
    label_columns = [
        coalesce(F.max((col(name).cast("int") > 0).cast("int")), lit(-1))
        for name in categories
    ]
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(array(label_columns).alias("label"))
        .filter(array_max("label") >= 0)
    )
    sample = balanced_sample(
        docs,
        join_aggregate(with_text_keys(docs, "doc_id"), doc_labels, "doc_id"),
        limit,
    )
    features = with_text_metrics(
        sample.orderBy("text_key", "label"),
        _extract_term_lists,
        "term array<int>, value array<float>",
    )
    return ClassifierChain(
        _fit_category_classifiers(
            features.drop("text").toArrow(), categories, num_folds, terms_per_category
        )
    )


def _is_rejected(
    chain: ClassifierChain,
    scores: Column,
    reject_on: Sequence[str] | None,
    threshold: float,
) -> Column:
    return (
        array_max(array([scores[name] for name in reject_on or list(chain.links)[-1:]]))
        >= threshold
    )


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_on: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a `p_<category>` probability column for each category, and a `rejected` flag.

    A document is rejected if any category in `reject_on` (default: the chain's last) scores at least `threshold`.
    Each row's full text is scored independently. Texts with no letters or digits score 0 in every category.
    """
    scores = chain.column()
    columns = {f"p_{category}": scores[category] for category in chain.links}
    return docs.withColumns(
        {**columns, "rejected": _is_rejected(chain, scores, reject_on, threshold)}
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject_on: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows that `score_toxicity` rejects, leaving the rest unchanged."""
    return docs.filter(~_is_rejected(chain, chain.column(), reject_on, threshold))
