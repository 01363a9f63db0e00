"""Tests that sequence packing preserves tokens exactly and that bin packing matches brute-force baselines."""

import json
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import by_hand
from tests.llm.by_hand import DOCS_SCHEMA
from tests.support.rows import as_multiset, make_df
from tillbook.llm import queries
from tillbook.llm.bin_packing import (
    best_fit_decreasing,
    find_dominant_completion,
    reduce_by_dominance,
)
from tillbook.llm.packing import pack_pieces, build_sequences
from tillbook.llm.tokens import (
    CachingTokenizer,
    default_tokenizer,
    tokenize_into_chunks,
)

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
TEXT_FRAGMENTS = [
    *"aé語🙂1!  \n\r\t\x1c\x85\xa0\N{PARAGRAPH SEPARATOR}\N{IDEOGRAPHIC SPACE}",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(default_tokenizer()))


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def expand_bin_patterns(patterns):
    return [
        [*Counter(dict(contents)).elements()]
        for num_bins, contents in patterns
        for _ in range(num_bins)
    ]


def optimal_bin_count(items, capacity):
    @cache
    def search(item_index, loads):
        if item_index == len(items):
            return len(loads)
        candidates = [
            (*loads[:i], load + items[item_index], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            search(item_index + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return search(0, ())


def assert_contiguous(rows, capacity):
    chunks_by_sequence = defaultdict(list)
    for row in rows:
        chunks_by_sequence[row.sequence_id].append((row.offset, row.length))
    for chunks in chunks_by_sequence.values():
        offsets, lengths = zip(*sorted(chunks), strict=True)
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    assert sorted(chunks_by_sequence) == list(range(len(chunks_by_sequence)))
    return len(chunks_by_sequence)


@pytest.mark.parametrize("prefix_space", [False, True])
def test_caching_tokenizer_matches_full_text_encoding(prefix_space):
    config = json.loads(default_tokenizer().read_text())
    config["pre_tokenizer"]["add_prefix_space"] = prefix_space
    encoder = CachingTokenizer(json.dumps(config), cached_words=50)
    rng = random.Random(0)
    assert encoder.by_word != prefix_space
    for max_fragments in (0, 3, 12, 12, 40):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))
            for _ in range(1000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [
            ids[start:end].tolist()
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]
        assert actual == [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]


@hypothesis_settings
@given(st.lists(st.integers(1, 20), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_patterns, remaining = reduce_by_dominance(Counter(items), 20)
    bins = expand_bin_patterns(fixed_patterns)
    assert sorted(sum(bins, [*remaining.elements()])) == sorted(items) and all(
        sum(contents) <= 20 for contents in bins
    )
    assert len(bins) + optimal_bin_count(
        [*remaining.elements()], 20
    ) == optimal_bin_count(items, 20)


@pytest.mark.parametrize(
    ("items", "companions"),
    [
        ([11], ()),
        ([1, 2, 3, 10], (10,)),
        ([6, 7], (7,)),
        ([4, 4, 9], (9,)),
        ([3, 4, 4, 6], (6, 4)),
        ([5, 5, 8], None),
        ([2, 3, 4], None),
    ],
)
def test_applies_each_dominance_rule(items, companions):
    assert find_dominant_completion(items, 10) == companions


@hypothesis_settings
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_on_counts_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    bins = expand_bin_patterns(best_fit_decreasing(Counter(items), 20))
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        items
    )


def test_edge_case_rows_round_trip_through_packing(odd_docs, odd_rows, tokenizer):
    packed = pack_pieces(
        tokenize_into_chunks(odd_docs("ids", "length"), default_tokenizer(), 500, 2),
        500,
    )
    rows = packed.collect()
    sequences = {row.sequence_id: row.ids for row in build_sequences(packed).collect()}
    assert_contiguous(rows, 500)
    actual = [
        (
            *row[:3],
            bytes(
                sequences[row.sequence_id][
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            ),
        )
        for row in rows
    ]
    assert as_multiset(actual) == as_multiset(
        (doc_id, chunk_index, start, as_bytes(ids))
        for doc_id, text in odd_rows
        for chunk_index, (start, ids) in enumerate(
            by_hand.chunk_token_ids(tokenizer.encode(text or "").ids + [2], 500)
        )
    )


def test_handles_skew_invalid_lengths_and_column_collisions(spark):
    lengths = [3] * 3000 + [4] * 1500 + [None, 0, 11]
    schema = "length int, doc_id int, piece int, piece_row int, offset string"
    chunks = make_df(spark, schema, [(length, 1, 0, 7, "theirs") for length in lengths])
    packed = pack_pieces(chunks, 10)
    assert as_multiset(
        packed.filter("sequence_id IS NULL").select("length", "piece_row")
    ) == as_multiset([(None, 7), (0, 7), (11, 7)])
    assert assert_contiguous(packed.dropna(subset="sequence_id").collect(), 10) == 1750


def test_handles_empty_input(spark):
    assert build_sequences(
        pack_pieces(queries.checksummed_pieces(make_df(spark, DOCS_SCHEMA, [])), 1024)
    ).isEmpty()


def test_query_packs_within_one_percent_of_lower_bound(
    spark, medium_dir, documents, tokenizer
):
    rows = queries.packed_pieces(spark, medium_dir).collect()
    assert as_multiset(row[:5] for row in rows) == as_multiset(
        (doc_id, chunk_index, start, len(ids), zlib.crc32(as_bytes(ids)))
        for doc_id, (text, *_) in documents.items()
        for chunk_index, (start, ids) in enumerate(
            by_hand.chunk_token_ids(tokenizer.encode(text).ids + [2], 1024)
        )
    )
    assert (
        assert_contiguous(rows, 1024) <= 1.01 * sum(row.length for row in rows) / 1024
    )
