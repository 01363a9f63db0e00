"""Find groups of near-duplicate documents with HyperMinHash, then verify them on their full shingle sets.

1. Sketch every text once. Link documents with identical shingle sets and keep one as their representative.
2. Assign sketches that match in a band of registers to the same LSH bucket.
3. Compare each bucket's first document with the others. This connects most of a component, whatever its size.
4. In buckets that still span several components, compare the documents outside the largest one with the rest.
   Any two documents in a bucket are thus either compared or already connected, so no edge is lost.

Comparisons filter on sketches first and fetch texts only for documents that still have a candidate match.
Both steps run on tiles (pairs of bounded-size blocks), and a tile emits only edges that merge two components,
so the pairs in a large component are never enumerated and no task holds a whole bucket. When thousands of
documents remain to be compared, e.g. due to shared boilerplate, those with too many unique shingles are pruned first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    first,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm import hyperminhash
from tillbook.llm.rows import broadcast_if_small, unique_column_name
from tillbook.llm.texts import compute_text_metrics, with_text_metrics
from tillbook.operators.components import connected_components
from tillbook.operators.joins import (
    join_aggregate,
    mask_partitioning,
    prevent_broadcast,
)
from tillbook.scratch import materialize

Tile = dict[str, np.ndarray]

_TILE_KEYS = ("anchor", "left", "right")
# Per-row overhead in a block, excluding text: the sketch plus the row's share of the tile's similarity estimates.
_ROW_BYTES = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    A document's shingles are its distinct n-grams of `shingle_words` words, with A-Z lowercased; a shorter
    text is a single shingle. Two documents match if their Jaccard similarity is at least `percent` percent.
    LSH bands are sized so that a pair exactly at the threshold is missed with at most `miss_probability`.
    `block_bytes` bounds how much text a task compares at a time, and anchors with more than `crowd` probes
    have their members pruned before comparison. Neither setting affects recall.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-5
    block_bytes: int = 2**20
    crowd: int = 8192


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(
        col("doc_id").cast("bigint"), "text", octet_length("text").alias("text_bytes")
    )
    return with_text_metrics(
        texts,
        partial(hyperminhash.sketch, width=config.shingle_words),
        hyperminhash.SKETCH_SCHEMA,
    )


def _find_candidate_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the `doc_id`s in each LSH `bucket` with more than one member, with the smallest id as `anchor`."""
    band_width = hyperminhash.choose_band_width(
        config.percent / 100, config.miss_probability
    )

    @arrow_udf("array<bigint>")
    def compute_bucket_keys(registers: pa.Array) -> pa.Array:
        keys = hyperminhash.band_keys(
            hyperminhash.unpack_registers(registers), band_width
        )
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, keys.shape[1]), keys.ravel()
        )

    bucketed = sketches.select(
        "doc_id", explode_outer(compute_bucket_keys("registers")).alias("bucket")
    )
    bucket_stats = bucketed.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), count("*").alias("size")
    )
    return join_aggregate(
        prevent_broadcast(bucketed),
        bucket_stats.filter(col("size") > 1).drop("size"),
        "bucket",
    )


def _build_tiles(
    members: DataFrame, row_bytes: Column, payload: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Hash each anchor's probes and other members into blocks, and pair every probe block with every block."""
    is_probe = col("probe")
    doc_hash = xxhash64("doc_id")
    # Cap the row size so that an oversized text counts as only one block.
    row_bytes = least(row_bytes, lit(config.block_bytes))
    block_counts = members.groupBy("anchor").agg(
        ceil(F.sum(row_bytes * is_probe.cast("bigint")) / config.block_bytes).alias(
            "probing"
        ),
        ceil(F.sum(row_bytes * (~is_probe).cast("bigint")) / config.block_bytes).alias(
            "probed"
        ),
    )
    probe_blocks = col("probing")
    target_blocks = col("probed")
    return (
        join_aggregate(members, block_counts.filter(probe_blocks > 0), "anchor")
        .join(payload, "doc_id")
        .withColumn(
            "block",
            when(is_probe, pmod(doc_hash, probe_blocks)).otherwise(
                probe_blocks + pmod(doc_hash, target_blocks)
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0), probe_blocks + target_blocks * is_probe.cast("bigint") - 1
                )
            ),
        )
        .withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Tile]]:
    """Yield the tiles completed by each batch. Most are tiny, so NumPy slices are cheaper than separate Arrow tables."""
    pending: list[Tile] = []
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.column_names
            if name != "registers"
        }
        columns["registers"] = hyperminhash.unpack_registers(batch["registers"])
        columns = {
            name: np.concatenate([part[name] for part in [*pending, columns]])
            for name in columns
        }
        boundaries = (
            np.flatnonzero(
                np.any([np.diff(columns[name]) for name in _TILE_KEYS], axis=0)
            )
            + 1
        )
        tiles = [
            {name: columns[name][start:end] for name in columns}
            for start, end in pairwise([0, *boundaries, None])
        ]
        yield tiles[:-1]
        pending = tiles[-1:]
    yield pending


def _find_candidate_pairs(
    tile: Tile, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs across the tile's two blocks that are in different components and pass the sketch filter."""
    registers = tile["registers"]
    sizes = tile["n_shingles"]
    component_ids = tile["component_id"]
    left, right = (
        np.flatnonzero(tile["block"] == tile[side]) for side in ("left", "right")
    )
    if not (len(left) and len(right)):
        return left[:0], right[:0]
    is_candidate = hyperminhash.may_reach_threshold(
        config.percent / 100,
        registers[left],
        sizes[left],
        registers[right],
        sizes[right],
    )
    is_candidate &= component_ids[left, None] != component_ids[right]
    left_idx, right_idx = np.nonzero(
        np.triu(is_candidate) if left[0] == right[0] else is_candidate
    )
    return left[left_idx], right[right_idx]


def _find_verified_edges(tile: Tile, config: SimilarityConfig) -> dict[int, int]:
    """Verify the tile's candidate pairs by exact Jaccard similarity and return only edges that merge components."""
    texts = tile["text"]
    component_ids = tile["component_id"].tolist()
    parents: dict[int, int] = {}

    @cache
    def get_shingles(row: int) -> set[tuple[bytes, ...]]:
        words = texts[row].encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(config.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    def find_root(row: int) -> int:
        while component_ids[row] in parents:
            component_ids[row] = parents[component_ids[row]]
        return component_ids[row]

    for left, right in zip(
        *map(np.ndarray.tolist, _find_candidate_pairs(tile, config)), strict=True
    ):
        if find_root(left) != find_root(right):
            n_shared = len(get_shingles(left) & get_shingles(right))
            if 100 * n_shared >= config.percent * (
                len(get_shingles(left)) + len(get_shingles(right)) - n_shared
            ):
                parents[max(component_ids[left], component_ids[right])] = min(
                    component_ids[left], component_ids[right]
                )
    return parents


def _links(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between components, found by comparing each anchor's probes with all of its members."""
    columns = [*members.columns, "text_bytes"]

    def filter_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in filter(None, _iter_complete_tiles(batches)):
            candidate_rows = [
                (tile, np.union1d(*_find_candidate_pairs(tile, config)))
                for tile in tiles
            ]
            yield pa.record_batch(
                {
                    name: np.concatenate(
                        [tile[name][rows] for tile, rows in candidate_rows]
                    )
                    for name in columns
                }
            )

    def verify_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_complete_tiles(batches):
            edges = [
                edge
                for tile in tiles
                for edge in _find_verified_edges(tile, config).items()
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
            )

    sketch_tiles = _build_tiles(
        members, lit(_ROW_BYTES), candidates.drop("text"), config
    )
    filtered_members = materialize(
        sketch_tiles.mapInArrow(
            filter_by_sketch, sketch_tiles.select(columns).schema
        ).distinct()
    )
    text_tiles = _build_tiles(
        filtered_members,
        col("text_bytes") + _ROW_BYTES,
        candidates.drop("text_bytes"),
        config,
    )
    return text_tiles.mapInArrow(verify_by_text, "one bigint, other bigint")


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each `component_id` with its root in `components`, if it has one."""
    roots = components.withColumnRenamed("node", "component_id")
    joined = df.join(roots, "component_id", "left")
    return joined.withColumn("component_id", coalesce("root", "component_id")).drop(
        "root"
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of buckets that span several components. The largest is the anchor; the rest are probes."""
    component_sizes = members.groupBy("bucket", "component_id").count()
    largest_component = min_by("component_id", struct(-col("count"), "component_id"))
    bucket_stats = component_sizes.groupBy("bucket").agg(
        largest_component.alias("anchor"), count("*").alias("groups")
    )
    return join_aggregate(
        members, bucket_stats.filter(col("groups") > 1), "bucket"
    ).select(
        "anchor",
        "doc_id",
        "component_id",
        (col("component_id") != col("anchor")).alias("probe"),
    )


def _prune_isolated_docs(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """For anchors with more than `config.crowd` probes, drop documents that cannot match any other member.

    Shingles unique to a document count towards the union of each of its pairs but never the intersection,
    which gives an upper bound on Jaccard similarity. The cost is linear in the text size.
    """
    hot_anchors = materialize(
        members.filter("probe")
        .groupBy("anchor")
        .count()
        .filter(col("count") > config.crowd)
    )
    if hot_anchors.isEmpty():
        return members
    texts = members.join(hot_anchors, "anchor", "left_semi").join(
        candidates.drop("registers", "text_bytes"), "doc_id"
    )
    texts = materialize(texts.withColumn("row", monotonically_increasing_id()))
    hashes = compute_text_metrics(
        partial(hyperminhash.shingle_sets, width=config.shingle_words),
        "shingles array<bigint>",
    )
    unique_counts = (
        texts.select(
            "anchor", "row", explode_outer(hashes["shingles"]).alias("shingle")
        )
        .groupBy("anchor", "shingle")
        .agg(when(count("*") == 1, F.min("row")).alias("row"))
        .groupBy("row")
        .count()
    )
    n_unique = zeroifnull("count")
    n_shared = col("n_shingles") - n_unique
    eligible = (
        texts.drop("text")
        .join(unique_counts, "row", "left")
        .filter(100 * n_shared >= config.percent * (n_unique + n_shared))
    )
    eligible = materialize(eligible)
    min_sizes = eligible.groupBy("anchor").agg(F.min("n_shingles").alias("smallest"))
    retained = join_aggregate(eligible, min_sizes, "anchor").filter(
        100 * n_shared >= config.percent * (n_unique + col("smallest"))
    )
    return members.join(hot_anchors, "anchor", "left_anti").unionByName(
        retained.select(members.columns)
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` for each row.

    A text that is null or has no words has no shingles and matches nothing. Rows that share an id are treated
    as one document with the matches of all its texts. Rows with a null id are kept and belong to no component.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    doc_id = col("doc_id")
    sketches = materialize(_compute_sketches(docs, config).drop("text", "text_bytes"))
    valid_sketches = sketches.filter(doc_id.isNotNull() & (col("n_shingles") > 0))
    representatives = materialize(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("registers").alias("registers"),
        )
    )
    duplicate_fingerprints = representatives.filter(col("copies") > 1).select(
        "fingerprint", doc_id.alias("other")
    )
    exact_edges = valid_sketches.join(duplicate_fingerprints, "fingerprint").select(
        doc_id.alias("one"), "other"
    )

    members = materialize(_find_candidate_buckets(representatives, config)).withColumn(
        "component_id", doc_id
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    candidates = materialize(
        _compute_sketches(mask_partitioning(texts, "doc_id").distinct(), config).drop(
            "fingerprint"
        )
    )

    anchor_members = materialize(members.drop("bucket").distinct()).withColumn(
        "probe", doc_id == col("anchor")
    )
    initial_components = connected_components(
        _links(anchor_members, candidates, config).union(exact_edges)
    )
    non_anchors = materialize(
        _relabel_components(
            members.filter(doc_id != col("anchor")).drop("anchor"), initial_components
        )
    )
    unresolved = _prune_isolated_docs(
        materialize(_find_unresolved_members(non_anchors).distinct()),
        candidates,
        config,
    )
    merged_components = connected_components(_links(unresolved, candidates, config))

    labeled = _relabel_components(
        _relabel_components(
            sketches.select("doc_id", "n_shingles", doc_id.alias("component_id")),
            initial_components,
        ),
        merged_components,
    )
    is_kept = doc_id.eqNullSafe(col("component_id"))
    return labeled.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` marks as kept, unchanged.

    Rows that share an id are deduplicated to the one with the smallest non-null text. All null-id rows are kept.
    """
    groups = near_duplicate_groups(docs, config).filter(col("doc_id").isNotNull())
    id_counts = mask_partitioning(groups, "doc_id").groupBy("doc_id", "kept").count()
    affected_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))

    def join_docs(ids: DataFrame, how: str) -> DataFrame:
        lookup = broadcast_if_small(ids.select("doc_id"))
        return docs.join(lookup, docs["doc_id"] == lookup["doc_id"], how)

    unaffected_docs = join_docs(affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    rank_col = unique_column_name(docs, "place")
    dedup_window = Window.partitionBy("doc_id").orderBy(
        asc_nulls_last("text"), to_json(struct("*"))
    )
    ranked = mask_partitioning(
        join_docs(duplicate_ids, "left_semi"), "doc_id"
    ).withColumn(rank_col, row_number().over(dedup_window))
    return unaffected_docs.union(ranked.filter(col(rank_col) == 1).drop(rank_col))
