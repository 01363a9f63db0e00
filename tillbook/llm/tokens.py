"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillbook.llm.texts import (
    limit_arrow_batch_size,
    chunks,
    positions_within_runs,
    strings_from_buffers,
    strings_to_buffers,
    sanitize_text,
)

_ID_BYTES = 4


def default_tokenizer() -> Path:
    """Return the path of the byte-level BPE tokenizer file in TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _supports_word_splitting(description: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, with no token extending from a word into whitespace."""
    pre_tokenizer = description["pre_tokenizer"] or {}
    model = description["model"]
    added_tokens_are_plain = all(
        token["content"].isascii()
        and len(token["content"].split()) == 1
        and not (token["lstrip"] or token["rstrip"])
        for token in description["added_tokens"]
    )
    return (
        added_tokens_are_plain
        and (model["type"], model.get("dropout"), description["normalizer"])
        == ("BPE", None, None)
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of each space or newline after a known non-whitespace character."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # Include the second byte of characters from U+00C0 to U+07FF.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class CachingTokenizer:
    """A tokenizer that caches the token ids of up to `cached_words` words, since most words recur."""

    def __init__(self, description: str, cached_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _supports_word_splitting(json.loads(description))
        self.cached_words = cached_words
        self.cache = pa.table(
            dict.fromkeys(["word", "ids"], pa.array([], pa.large_binary()))
        )
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _tokenize(self, words: list[bytes]) -> pa.Array:
        """Return each word's token ids. Adjacent words that tokenize independently are concatenated for speed."""
        can_concat = [
            0x20 < left[-1] < 0x7F and right[0] in b" \n"
            for left, right in pairwise(words)
        ]
        splits = [
            0,
            *(
                i
                for i, is_safe in enumerate(can_concat, 1)
                if not is_safe or i % 256 == 0
            ),
            len(words),
        ]
        ids = np.concatenate(
            [self._ids(b"".join(words[start:end])) for start, end in pairwise(splits)]
        )
        offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]),
            np.cumsum([0, *map(len, words)]),
            side="right",
        )
        return strings_from_buffers(ids, offsets * _ID_BYTES)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids. Cache misses are tokenized, and cached until the cache is full."""
        positions = pc.index_in(self.cache["word"], distinct_words)
        hit_idx = positions.drop_null().to_numpy()
        is_miss = np.ones(len(distinct_words), bool)
        is_miss[hit_idx] = False
        misses = distinct_words.filter(is_miss)
        new_entries = pa.table(
            {
                "word": misses,
                "ids": self._tokenize(misses.to_numpy(zero_copy_only=False).tolist()),
            }
        )
        ids = pa.concat_arrays(
            self.cache["ids"].filter(positions.is_valid()).chunks
            + new_entries["ids"].chunks
        )
        if len(self.cache) < self.cached_words:
            self.cache = pa.concat_tables([self.cache, new_entries])
        return ids.take(np.argsort(np.append(hit_idx, np.flatnonzero(is_miss))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = strings_to_buffers(texts)
        if not self.by_word:
            ids = list(map(self._ids, strings_from_buffers(data, offsets).to_pylist()))
            return np.concatenate(ids), np.cumsum([0, *map(len, ids)])
        boundaries = _find_word_boundaries(data, offsets)
        words = strings_from_buffers(data, boundaries).dictionary_encode()
        ids, word_offsets = strings_to_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            word_offsets[np.searchsorted(boundaries, offsets)] // _ID_BYTES,
        )


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str | os.PathLike, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into chunks of at most `max_length` tokens.

    `tokenizer_path` is a `tokenizers` JSON file on the driver. Only documents over `max_length` are split, and
    only their first chunk may be shorter. Each chunk has a `doc_id`, an index `piece`, a `start` offset in the
    document, a `length` and its `ids` as little-endian uint32. A null or empty text yields only `eos_id`.
    Rows with null or duplicate ids are processed like any other; other columns are ignored.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"description": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def build_token_chunks(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = CachingTokenizer(
                broadcast_state.value["description"]
            )
        ids, offsets = broadcast_state.value["encoder"].encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // max_length)
        row_idx = np.repeat(np.arange(len(texts)), chunk_counts)
        chunk_idx = positions_within_runs(chunk_counts)
        ends = (
            doc_lengths[row_idx] - (chunk_counts[row_idx] - 1 - chunk_idx) * max_length
        )
        lengths = np.minimum(ends, max_length)
        packed_ids = strings_from_buffers(
            ids, np.append(0, np.cumsum(lengths)) * _ID_BYTES
        ).cast(pa.binary())
        columns = [
            doc_ids.take(row_idx),
            chunk_idx.astype(np.int32),
            ends - lengths,
            lengths,
            packed_ids,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            for rows in chunks(batch["text"], 8 * 2**20):
                yield build_token_chunks(batch["doc_id"][rows], batch["text"][rows])
            pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
