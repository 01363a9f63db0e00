"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

Each shingle is hashed into one of 256 buckets. Each bucket stores its minimum hash as a 16-bit register: six
bits for the leading-zero count, and the ten mantissa bits after the leading one. Zero marks an empty bucket.
"""

from __future__ import annotations

import math
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.texts import (
    Words,
    positions_within_runs,
    strings_from_buffers,
    mix64,
    strings_to_buffers,
)

BUCKET_BITS = 8
NUM_BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, registers binary"


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each distinct shingle, sorted by text index and then by hash."""
    words = Words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    first_word = words.bounds[text_idx] + positions_within_runs(shingle_counts)
    text_end = words.bounds[text_idx + 1]
    word_hashes = words.hashes()
    hashes = word_hashes[first_word]
    for offset in range(1, width):
        hashes = mix64(hashes) + word_hashes.take(first_word + offset, mode="clip") * (
            first_word + offset < text_end
        )
    for start, stop in pairwise([0, *np.cumsum(shingle_counts).tolist()]):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    return text_idx[is_first], hashes[is_first]


def shingle_sets(texts: pa.Array, width: int) -> dict:
    """Return each text's distinct shingle hashes as a `shingles` column."""
    text_idx, hashes = _shingle_hashes(texts, width)
    return {
        "shingles": pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), hashes.view("i8")
        )
    }


def _encode_registers(hashes: np.ndarray) -> np.ndarray:
    """Encode the bits after the bucket prefix as registers, using the float exponent to count leading zeros."""
    fraction, exponent = np.frexp((hashes << BUCKET_BITS >> 11 | 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (54 - exponent) << MANTISSA_BITS | mantissa


def sketch(texts: pa.Array, width: int) -> dict:
    """Compute the cardinality, 128-bit fingerprint and registers of each text's shingle set."""
    text_idx, hashes = _shingle_hashes(texts, width)
    register_idx = text_idx * NUM_BUCKETS + (hashes >> 64 - BUCKET_BITS).astype(
        np.int64
    )
    is_bucket_min = np.diff(register_idx, prepend=-1) != 0
    registers = np.zeros(len(texts) * NUM_BUCKETS, "<u2")
    registers[register_idx[is_bucket_min]] = _encode_registers(hashes[is_bucket_min])
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return {
        "n_shingles": np.diff(offsets),
        "fingerprint": [
            blake2b(hashes[start:stop], digest_size=16).digest()
            for start, stop in pairwise(offsets)
        ],
        "registers": strings_from_buffers(
            registers, np.arange(len(texts) + 1) * 2 * NUM_BUCKETS
        ),
    }


def unpack_registers(registers: pa.Array) -> np.ndarray:
    """Deserialize registers into a matrix with one row per sketch."""
    return strings_to_buffers(registers)[0].view("<u2").reshape(-1, NUM_BUCKETS)


def choose_band_width(threshold: float, max_false_negative_rate: float) -> int:
    """Return the largest LSH band width that meets the false negative limit at the similarity threshold."""
    for width in range(NUM_BUCKETS, 0, -1):
        if (1 - threshold**width) ** (NUM_BUCKETS // width) <= max_false_negative_rate:
            return width
    raise ValueError(
        f"{NUM_BUCKETS} registers cannot find sets of similarity {threshold} that reliably"
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty register from the first non-empty one in its probe sequence, tagged with the source bucket.

    The probability that two sets match in any register then equals their similarity, even for small sets.
    """
    probe_order = np.argsort(
        mix64(np.arange(NUM_BUCKETS**2)).reshape(NUM_BUCKETS, NUM_BUCKETS), axis=0
    )
    source_buckets = np.tile(np.arange(NUM_BUCKETS), (len(registers), 1))
    row, bucket = np.nonzero(registers == 0)
    for probe in probe_order:
        source_buckets[row, bucket] = probe[bucket]
        is_empty = registers[row, probe[bucket]] == 0
        row, bucket = row[is_empty], bucket[is_empty]
    return source_buckets << 16 | np.take_along_axis(registers, source_buckets, axis=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of `width` registers in each sketch."""
    num_bands = NUM_BUCKETS // width
    densified = _densify(registers).view(np.uint64)
    keys = mix64(np.arange(num_bands))
    for band_row in range(width):
        keys = mix64(
            keys + densified[:, band_row * num_bands : (band_row + 1) * num_bands]
        )
    return keys.view(np.int64)


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return, per set size, the probability that a bucket's minimum hash has 0, 1, 2, ... leading zeros."""
    survival_probs = np.exp(
        sizes[:, None] * np.log1p(-(0.5 ** np.arange(40)) / NUM_BUCKETS)
    )
    return np.diff(survival_probs, axis=1)


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and the number of buckets used for each left-right sketch pair.

    Different hashes can compress to the same register value. To correct for this, the expected number of
    collisions between disjoint sets of the same sizes is subtracted from the match count.
    """
    is_filled = left != 0
    matches = np.array(
        [
            (right == row).sum(axis=1, dtype=np.int16)
            for row in np.where(is_filled, left, 0xFFFF)
        ]
    )
    used_buckets = (
        NUM_BUCKETS
        - (~is_filled).astype(np.float32) @ (right == 0).astype(np.float32).T
    )
    expected_collisions = (
        _leading_zero_probabilities(left_sizes)
        @ _leading_zero_probabilities(right_sizes).T
        * NUM_BUCKETS
        / 2**MANTISSA_BITS
    )
    return (matches - expected_collisions) / used_buckets, used_buckets


def may_reach_threshold(
    threshold: float,
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Flag pairs whose sizes allow reaching `threshold` and whose estimate is at most five standard errors below it."""
    estimate, used_buckets = estimate_jaccard(left, left_sizes, right, right_sizes)
    n_left = left_sizes[:, None]
    n_right = right_sizes[None, :]
    # Finite population correction: the used buckets sample the union without replacement.
    correction = np.maximum(1 - used_buckets * (1 + threshold) / (n_left + n_right), 0)
    std_error = math.sqrt(threshold * (1 - threshold)) * np.sqrt(
        correction / used_buckets
    )
    passes_size_filter = np.minimum(n_left, n_right) + 0.5 >= threshold * np.maximum(
        n_left, n_right
    )
    return passes_size_filter & (
        estimate + 5 * std_error + 1 / used_buckets >= threshold
    )
