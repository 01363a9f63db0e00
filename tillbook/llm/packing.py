"""Pack document pieces into fixed-length training sequences, heuristically minimizing the sequence count.

Pieces of equal length are interchangeable, so the packing is planned from a histogram of lengths, which
has at most one row per token of capacity: dominant bins are fixed first, and best-fit decreasing packs the
rest. A distributed sort then numbers the pieces, and each placement is derived from the row number. The whole
corpus is thus a single bin-packing problem, with no space wasted at partition boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tillbook.frames import create_small_df
from tillbook.llm.bin_packing import best_fit_decreasing, reduce_by_dominance
from tillbook.llm.rows import broadcast_if_small, unique_column_name
from tillbook.operators.ordering import with_row_number
from tillbook.scratch import materialize

_SLOTS_SCHEMA = "length long, first long, last long, per_bin long, first_sequence long, base long, dominant boolean"
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "dominant")


def _allocate_slots(length_counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield a slot for each range `first` to `last` of pieces numbered by length. The capacity bounds the slot count."""
    dominant_bins, remaining_counts = reduce_by_dominance(length_counts, capacity)
    lengths = sorted(length_counts)
    next_row_number = dict(
        zip(
            lengths,
            accumulate(map(length_counts.get, lengths), initial=1),
            strict=False,
        )
    )
    sequence_id = 0
    for index, (n_bins, contents) in enumerate(
        dominant_bins + best_fit_decreasing(remaining_counts, capacity)
    ):
        base_offset = 0
        for length, per_bin in contents:
            first = next_row_number[length]
            next_row_number[length] += n_bins * per_bin
            yield length, first, next_row_number[
                length
            ] - 1, per_bin, sequence_id, base_offset, index < len(dominant_bins)
            base_offset += length * per_bin
        sequence_id += n_bins


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's `sequence_id`, its `offset` in that sequence, and whether the sequence is a `dominant` bin.

    `pieces` needs `doc_id`, `piece` and `length`, as returned by `tokenize_into_chunks`. Sequences are numbered
    from 0 and filled from offset 0 without gaps. Pieces of equal length are placed in order of `doc_id` and
    `piece`, nulls first, and duplicate rows are placed separately. Pieces whose length is null, below 1 or
    above the capacity get null placement columns.
    """
    row_id_col = unique_column_name(pieces, "piece_row")
    materialized = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id())
    )
    valid_pieces = materialized.filter(col("length").between(1, capacity))
    length_counts = dict(valid_pieces.groupBy("length").count().collect())
    slots = create_small_df(
        pieces.sparkSession, _allocate_slots(length_counts, capacity), _SLOTS_SCHEMA
    )
    sort_cols = ["length", "doc_id", "piece"]
    numbered = with_row_number(
        valid_pieces.select(row_id_col, *sort_cols), sort_cols, "number"
    )
    index_in_slot = col("number") - col("first")
    placements = (
        numbered.join(broadcast(slots), "length")
        .filter(col("number").between(col("first"), col("last")))
        .withColumn(
            "sequence_id",
            col("first_sequence") + call_function("div", index_in_slot, col("per_bin")),
        )
        .withColumn(
            "offset", col("base") + index_in_slot % col("per_bin") * col("length")
        )
    )
    return (
        materialized.drop(*_PLACEMENT_COLUMNS)
        .join(
            broadcast_if_small(placements.select(row_id_col, *_PLACEMENT_COLUMNS)),
            row_id_col,
            "left",
        )
        .drop(row_id_col)
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Group `pack_pieces` output by `sequence_id`, concatenating `ids` and collecting `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
