"""Derive coarse topics and word counts for a corpus that lacks this metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillbook.llm.texts import ALPHANUMERIC, Words, compute_text_metrics

# Minimum length of a content word. Shorter words mostly indicate the language rather than the topic.
_CONTENT_WORD_BYTES = 7


def vocabulary_profile(topic_bits: int = 3) -> Column:
    """Return a struct of each row's word count (`words`) and `topic`, one of `2 ** topic_bits` buckets.

    The topic is the SimHash of the text's content words, so texts with similar vocabulary tend to share it.
    It needs no fitting and is independent of other rows. A text without content words has topic 0.
    """

    def compute_profile(texts: pa.Array) -> dict:
        words = Words(pc.ascii_lower(texts), ALPHANUMERIC)
        is_content_word = words.ends - words.starts >= _CONTENT_WORD_BYTES
        hashes = words.hashes()[is_content_word]
        row_idx = words.text_of[is_content_word]
        votes = (
            np.bincount(row_idx, (hashes >> bit & 1) - 0.5, len(texts))
            for bit in range(topic_bits)
        )
        return {
            "words": words.counts,
            "topic": sum((vote > 0) << bit for bit, vote in enumerate(votes)),
        }

    return compute_text_metrics(compute_profile, "words bigint, topic bigint")
