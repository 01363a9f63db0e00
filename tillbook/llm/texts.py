"""Vectorized text utilities for the steps that run in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Lookup tables of word bytes: everything except ASCII whitespace, or only letters, digits and non-ASCII bytes.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_BYTES_PER_ROW = 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless already configured, since the JVM and Python each hold several copies."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "4m")


def sanitize_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split the rows into slices of about `chunk_bytes` bytes. A longer text is never split."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW)
    splits = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *splits.tolist(), len(texts)])
    )


def compute_text_metrics(
    metrics_fn: Callable[[pa.Array], dict], schema_ddl: str, chunk_bytes: int = 2**20
) -> Column:
    """Return a struct column matching `schema_ddl`, computed from each row's full `text`.

    `metrics_fn` receives one chunk of `sanitize_text` output at a time, which bounds its memory use, and
    returns an array for each field.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(metrics_fn(texts[rows]), arrow_schema)
            for rows in chunks(texts, chunk_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return arrow_udf(compute_batch_metrics, spark_schema)(sanitize_text())


def with_text_metrics(
    docs: DataFrame, metrics_fn: Callable[[pa.Array], dict], schema_ddl: str
) -> DataFrame:
    """Add each field of `compute_text_metrics` to the documents as a column."""
    metrics = compute_text_metrics(metrics_fn, schema_ddl)
    return docs.withColumns(
        {name: metrics[name] for name in StructType.fromDDL(schema_ddl).names}
    )


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an array of non-null strings."""
    _, offsets, data = values.buffers()
    offset_type = np.int32 if values.type in (pa.string(), pa.binary()) else np.int64
    offsets = np.frombuffer(offsets, offset_type, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def positions_within_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, for consecutive runs of the given lengths."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


class Words:
    """The words in a batch of texts, in order. Text `i` covers word indices `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE):
        empty, newline = pa.array(["", "\n"], texts.type)
        self.data, self.offsets = strings_to_buffers(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        self.edges = np.flatnonzero(
            np.diff(is_word_byte.take(self.data), prepend=False)
        )
        self.starts, self.ends = self.edges[::2], self.edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words. Two words share an index if and only if they are equal."""
        words_and_gaps = strings_from_buffers(
            self.data, np.append(self.edges, len(self.data))
        )
        return (
            words_and_gaps.take(np.arange(0, len(self.edges), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def code_points(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return segment_sums(self.data & 0xC0 != 0x80, self.edges)[::2]

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes."""
        lengths = (self.ends - self.starts).clip(0, prefix_bytes)
        # Sliding window view that reads the eight bytes at each position as one uint64.
        windows = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        hashes = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offsets = 8 * positions_within_runs(extra_blocks) + 8
        blocks = (
            windows[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(blocks ^ mix64(offsets)))
        return mix64(hashes + lengths.astype(np.uint64))
