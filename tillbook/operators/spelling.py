"""Fuzzy matching of names within a Levenshtein distance of two, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from tillbook.operators.joins import join_aggregate, prevent_broadcast
from tillbook.scratch import materialize

MAX_EDITS = 2


def _with_candidate_counts(names: DataFrame) -> DataFrame:
    """Return names that share a segment within their block, with segments (`pieces`) and candidate counts (`rivals`).

    If the shorter of two similar names is split into thirds, two edits leave either its prefix or its
    suffix intact, or else its middle segment, shifted by at most one position. Each name is segmented
    once for every length the shorter name could have.
    """
    length, width = F.length("name"), col("width")
    widths = sequence(
        *[
            (greatest(size, lit(0)) / 3).cast("int")
            for size in (length - MAX_EDITS, length)
        ]
    )
    starts = [
        ("head", lit(1)),
        ("tail", length - width + 1),
        *[("middle", width + offset) for offset in range(3)],
    ]
    hashes = [
        xxhash64("block", width, lit(part), substring("name", start, width))
        for part, start in starts
    ]
    segment = explode(array_distinct(array(hashes)))
    segments_df = names.withColumn("width", explode(widths)).withColumn(
        "piece", segment
    )
    return (
        join_aggregate(
            prevent_broadcast(segments_df),
            segments_df.groupBy("piece").count().filter(col("count") > 1),
            "piece",
        )
        .groupBy("block", "name")
        .agg(
            collect_list("piece").alias("pieces"),
            F.sum(col("count") - 1).alias("rivals"),
        )
        .withColumns({"length": length, "number": monotonically_increasing_id()})
    )


def _candidates_by_segment(probe_names: DataFrame, all_names: DataFrame) -> DataFrame:
    """Pair each `name` in `probe_names` with every `other` name in its block that shares a segment."""
    segment = explode("pieces").alias("piece")
    others_df = all_names.select("block", segment, col("name").alias("other"))
    return probe_names.select("block", segment, "name").join(
        prevent_broadcast(others_df), ["piece", "block"]
    )


def _candidates_by_deletion_variant(names: DataFrame) -> DataFrame:
    """Pair each `name` with every `other` name in its block that matches after up to two deletions from each.

    Only the variant's hash and the name's id (`number`) are shuffled. Deleting past the end is a no-op.
    """
    empty_string = lit("")
    variants_df = (
        names.withColumn("first", explode(sequence(lit(1), col("length") + 1)))
        .repartition("number", "first")
        .withColumns(
            {
                "rest": overlay("name", empty_string, "first", 1),
                "block": xxhash64("block"),
            }
        )
        .withColumn("second", explode(sequence("first", greatest("first", "length"))))
        .select(
            xxhash64("block", overlay("rest", empty_string, "second", 1)).alias(
                "variant"
            ),
            "number",
        )
        .repartition("variant")
        .distinct()
    )
    id_pairs_df = (
        variants_df.join(
            prevent_broadcast(variants_df.withColumnRenamed("number", "partner")),
            "variant",
        )
        .filter(col("number") < col("partner"))
        .select("number", "partner")
        .distinct()
    )
    others_df = names.select(
        "block", col("number").alias("partner"), col("name").alias("other")
    )
    return id_pairs_df.join(names, "number").join(others_df, ["block", "partner"])


def find_similar_names(names: DataFrame) -> DataFrame:
    """Return all pairs `name_a` < `name_b` in the same block that are at most two edits apart.

    The input must be distinct on `block` and `name`. An edit inserts, deletes or replaces one code point.
    Each name uses the cheaper of two exact strategies: with few candidates it is compared with them
    directly; with many, it is compared only with names that share one of its deletion variants, as all
    true matches do. The cost per name is therefore bounded by its length and its near matches rather
    than by the size of its block.
    """
    candidates_df = materialize(_with_candidate_counts(names))
    has_many_candidates = col("rivals") > F.pow("length", 2)
    segment_pairs_df = _candidates_by_segment(
        candidates_df.filter(~has_many_candidates), candidates_df
    )
    pair_columns = [
        "block",
        least("name", "other").alias("name_a"),
        greatest("name", "other").alias("name_b"),
    ]
    return (
        segment_pairs_df.select(pair_columns)
        .unionByName(
            _candidates_by_deletion_variant(
                candidates_df.filter(has_many_candidates)
            ).select(pair_columns)
        )
        .withColumn("distance", levenshtein("name_a", "name_b", MAX_EDITS))
        .filter(col("distance") > 0)
        .distinct()
    )
