"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte trigrams. Each SVM within
a family is trained on only two languages, so its weights focus on the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.llm.texts import (
    strings_from_buffers,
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

UNDETERMINED = "und"

# ISO 639-1 codes grouped by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 12
_NUM_FEATURES = 2**_FEATURE_BITS
_LETTER_BYTE_TABLE = np.array(
    [byte if byte > 127 or bytes([byte]).isalpha() else 0 for byte in range(256)],
    np.uint32,
)
# Sigmoid scale for converting an SVM decision value to a confidence: a text on the margin boundary scores 0.98.
_SCORE_SCALE = 4


def _trigram_features(texts: pa.Array) -> np.ndarray:
    """Return one unit vector per text: the square roots of the relative frequencies of letter-centred trigrams."""
    space, empty = pa.array([" ", ""], texts.type)
    data, offsets = strings_to_buffers(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    letters = _LETTER_BYTE_TABLE.take(data)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    feature_idx = trigrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
    flat_idx = (
        np.repeat(
            np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
        )[1:-1]
        | feature_idx
    )
    counts = np.bincount(
        flat_idx[letters[1:-1] != 0], minlength=len(texts) * _NUM_FEATURES
    )
    counts = counts.astype(np.float32).reshape(-1, _NUM_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss on rows labelled 1 or -1, ignoring rows labelled 0."""
    if not labels.all():
        features, labels = features[labels != 0], labels[labels != 0]
    inverse_class_counts = np.where(
        labels > 0, 1 / (labels > 0).sum(), 1 / (labels < 0).sum()
    )
    sample_weights = cost * inverse_class_counts * len(labels) / 2

    def objective(coef: np.ndarray) -> tuple[float, np.ndarray]:
        hinge_loss = np.maximum(1 - labels * (features @ coef.astype(np.float32)), 0)
        weighted_residuals = (2 * sample_weights * hinge_loss * labels).astype(
            np.float32
        )
        return (
            coef @ coef / 2 + sample_weights @ hinge_loss**2,
            coef - weighted_residuals @ features,
        )

    return minimize(objective, _NUM_FEATURES)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier with one linear SVM per pair of classes."""

    classes: np.ndarray
    normals: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, classes: np.ndarray, cost: float
    ) -> OneVsOneClassifier:
        pair_labels = (
            1.0 * (labels == positive) - (labels == negative)
            for positive, negative in combinations(classes, 2)
        )
        coefs = [
            _fit_linear_svm(features, binary_labels, cost)
            for binary_labels in pair_labels
        ]
        return cls(classes, np.array(coefs, np.float32).reshape(-1, _NUM_FEATURES))

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its lowest pairwise confidence, which also breaks ties."""
        num_classes = len(self.classes)
        i, j = np.triu_indices(num_classes, 1)
        pair_scores = np.ones((len(features), num_classes, num_classes))
        pair_scores[:, i, j] = sigmoid(
            _SCORE_SCALE * np.einsum("tf,mf->tm", features, self.normals).astype(float)
        )
        pair_scores[:, j, i] = 1 - pair_scores[:, i, j]
        min_scores = pair_scores.min(axis=2)
        predicted_idx = ((pair_scores > 0.5).sum(axis=2) + min_scores).argmax(axis=1)
        return (
            self.classes[predicted_idx],
            min_scores[np.arange(len(features)), predicted_idx],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> dict:
        family_pred, lang_pred = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        has_letter = _has_letter(texts)
        if self.languages:
            features = _trigram_features(texts)
            family_pred[has_letter], score[has_letter] = self.families.decide(
                features[has_letter]
            )
            for family, classifier in self.languages.items():
                in_family = has_letter & (family_pred == family)
                lang_pred[in_family], confidence = classifier.decide(
                    features[in_family]
                )
                score[in_family] *= confidence
        return {"lang_pred": lang_pred, "score": score, "family_pred": family_pred}


def _extract_packed_features(texts: pa.Array) -> dict:
    features = strings_from_buffers(
        _trigram_features(texts).astype("<f2"),
        np.arange(len(texts) + 1) * 2 * _NUM_FEATURES,
    )
    return {"profile": features, "readable": _has_letter(texts)}


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_limit: SampleLimit = SampleLimit(rows=4000, text_bytes=64 * 2**20),
    cost: float = 1.0,
) -> LanguageModel:
    """Fit the model on a language-balanced sample of `text` and `lang`, capped by `sample_limit`.

    Rows with a null `lang` or no letters are ignored, and duplicate texts count once.
    """
    labelled_df = (
        with_text_keys(docs, "lang")
        .filter(col("lang").isNotNull())
        .withColumnRenamed("lang", "label")
    )
    sampled_df = balanced_sample(docs, labelled_df, sample_limit).orderBy(
        "text_key", "label"
    )
    sample = (
        with_text_metrics(
            sampled_df, _extract_packed_features, "profile binary, readable boolean"
        )
        .drop("text")
        .toArrow()
    )
    sample = sample.filter(sample["readable"])
    features = (
        strings_to_buffers(sample["profile"].combine_chunks())[0]
        .view("<f2")
        .astype(np.float32)
        .reshape(-1, _NUM_FEATURES)
    )
    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    lang_labels = np.array(sample["label"].to_pylist(), object)
    family_labels = np.array(
        [family_by_lang.get(lang, lang) for lang in lang_labels], object
    )
    family_names = np.unique(family_labels)
    lang_classifiers = {
        name: OneVsOneClassifier.fit(
            features, lang_labels, np.unique(lang_labels[family_labels == name]), cost
        )
        for name in family_names
    }
    return LanguageModel(
        OneVsOneClassifier.fit(features, family_labels, family_names, cost),
        lang_classifiers,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its confidence `score` (0 to 1) and `family_pred`, based only on each row's full text.

    The prediction is `und` with score 0 if the text is null or has no letters, or if the model had no
    training data. Exact ties resolve to the first class in alphabetical order.
    """
    return with_text_metrics(
        docs, model.predict, "lang_pred string, score double, family_pred string"
    )
