"""License notice detection with MinHash LSH over sliding windows, using only built-in Spark functions.

Each template is matched against windows just over twice its length with 50% overlap, so every occurrence
falls entirely within a window. This gives a lower bound on the Jaccard similarity between a template and a
window that meets the containment threshold, which determines the number of bands. Shingles absent from all
templates are dropped: they do not affect containment, so this loses no matches and only raises similarity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    arrays_zip,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.frames import create_small_df
from tillbook.llm.license_notices import LICENSE_TEMPLATES, LicenseTemplate
from tillbook.operators.joins import mask_partitioning
from tillbook.scratch import materialize

# Caps the size of the broadcast template tables. The full texts of all common licenses are well below this limit.
MAX_TEMPLATE_CHARACTERS = 4_000_000

_DOCUMENT_KEYS = ("doc_id", "text_key")


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and LSH recall settings.

    A passage matches if it has at least a `containment` fraction of a template's distinct shingles. If it is at most
    `stretch` times the template's length, the two share a band with probability at least `collision_probability`.
    """

    shingle_words: int = 3
    containment: float = 0.8
    stretch: float = 1.25
    rows_per_band: int = 2
    collision_probability: float = 0.9999


def _extract_shingles(df: DataFrame, config: MatchConfig, *keep_cols: str) -> DataFrame:
    """Explode `text` into one row per hashed `shingle` with its word `position`, ignoring case and punctuation."""
    padded_text = concat(lit(" "), lower("text"), lit(" "))
    # Padding makes the first and last elements empty. Exploding avoids re-evaluating the split for each slice.
    words_df = df.select(
        *keep_cols, explode(array(split(padded_text, r"[^\p{L}\p{N}]+"))).alias("words")
    )
    num_shingles = greatest(size("words") - config.shingle_words - 1, lit(0))
    ngrams = arrays_zip(
        *(
            F.slice("words", offset + 2, num_shingles)
            for offset in range(config.shingle_words)
        )
    )
    ngrams_df = words_df.select(*keep_cols, posexplode(ngrams).alias("position", "run"))
    return ngrams_df.select(*keep_cols, "position", xxhash64("run").alias("shingle"))


def _band_keys(config: MatchConfig) -> Column:
    """Generate one LSH key for each of the row's `bands` from the MinHash values of its `shingles`."""

    def minhash(band: Column, band_row: int) -> Column:
        return array_min(
            transform(
                "shingles", lambda shingle: xxhash64(shingle, band, lit(band_row))
            )
        )

    def hash_band(band: Column) -> Column:
        return xxhash64(
            "stride",
            *(minhash(band, band_row) for band_row in range(config.rows_per_band)),
        )

    return explode(transform(sequence(lit(1), "bands"), hash_band)).alias("band_key")


def build_template_plan(
    spark: SparkSession, templates: Sequence[LicenseTemplate], config: MatchConfig
) -> DataFrame:
    """Compute each template's `shingles`, the count `needed` to match, and its window `stride` and LSH `bands`."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
        )
    metadata_cols = ("template", "license", "family", "restricted")
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    schema = (
        "template int, license string, family string, restricted boolean, text string"
    )
    templates_df = create_small_df(spark, template_rows, schema)
    num_shingles = size("shingles")
    min_overlap = col("needed")
    stride = col("stride")
    min_similarity = min_overlap / (2 * stride + num_shingles - min_overlap)
    num_bands = ceil(
        math.log1p(-config.collision_probability)
        / log1p(-(min_similarity**config.rows_per_band))
    )
    # Round strides up to powers of two so that templates of similar length share sliding windows.
    by_stride = Window.partitionBy("stride")
    plan_df = materialize(
        _extract_shingles(templates_df, config, *metadata_cols)
        .coalesce(1)
        .groupBy(*metadata_cols)
        .agg(collect_set("shingle").alias("shingles"), count("*").alias("length"))
        .withColumn("needed", ceil(num_shingles * config.containment - 1e-9))
        .withColumn(
            "stride", F.pow(2, ceil(log2(col("length") * config.stretch))).cast("int")
        )
        .withColumns(
            {
                "bands": F.max(num_bands).over(by_stride).cast("int"),
                "fewest": F.min(min_overlap).over(by_stride),
            }
        )
    )
    if plan_df.count() < len(templates):
        raise ValueError(f"every template needs at least {config.shingle_words} words")
    return plan_df


def _with_text_key(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", xxhash64("text").alias("text_key"))


def _find_candidate_windows(
    docs: DataFrame, plan_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Collect template shingles into `found` for each two-stride window, dropping windows with too few to match."""
    window_param_cols = ("stride", "bands", "fewest")
    template_shingles_df = plan_df.select(
        *window_param_cols, explode("shingles").alias("shingle")
    ).distinct()
    stride_idx = floor(col("position") / col("stride"))
    return (
        _extract_shingles(_with_text_key(docs), config, *_DOCUMENT_KEYS)
        .join(broadcast(template_shingles_df), "shingle")
        .withColumn("window", explode(array(stride_idx - 1, stride_idx)))
        .groupBy(*_DOCUMENT_KEYS, *window_param_cols, "window")
        .agg(collect_set(struct("position", "shingle")).alias("found"))
        .withColumn("shingles", array_distinct("found.shingle"))
        .filter(size("shingles") >= col("fewest"))
    )


def _verify_candidates(
    windows_df: DataFrame, plan_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join windows to templates on LSH band key, then keep the pairs that pass an exact containment check."""
    band_index_df = plan_df.select("template", _band_keys(config))
    templates_df = plan_df.select(
        "template", "license", "family", "restricted", "needed", "shingles"
    )
    positions = F.filter(
        "found", lambda entry: array_contains("shingles", entry["shingle"])
    )["position"]
    overlap = size(array_intersect("found.shingle", "shingles"))
    return (
        windows_df.select(*_DOCUMENT_KEYS, "found", _band_keys(config))
        .join(broadcast(band_index_df), "band_key")
        .drop("band_key")
        .distinct()
        .join(broadcast(templates_df), "template")
        .filter(overlap >= col("needed"))
        .select(
            *_DOCUMENT_KEYS,
            "license",
            "family",
            "restricted",
            array_min(positions).alias("first_word"),
            (array_max(positions) + config.shingle_words).alias("end_word"),
            (overlap / size("shingles")).alias("containment"),
        )
    )


def _best_matches_per_passage(matches_df: DataFrame) -> DataFrame:
    """Merge each family's overlapping matches into passages and keep the highest-containment licenses in each."""
    by_position = Window.partitionBy(*_DOCUMENT_KEYS, "family").orderBy("first_word")
    prev_max_end = F.max("end_word").over(
        by_position.rangeBetween(Window.unboundedPreceding, -1)
    )
    max_containment = F.max("containment").over(
        Window.partitionBy(*_DOCUMENT_KEYS, "family", "passage")
    )
    return (
        matches_df.repartition(*_DOCUMENT_KEYS)
        .withColumn(
            "opening",
            when(
                col("first_word") >= coalesce(prev_max_end, lit(0)), col("first_word")
            ),
        )
        .withColumn("passage", F.max("opening").over(by_position))
        .withColumn("best", max_containment)
        .filter(col("containment") == col("best"))
        .groupBy(*_DOCUMENT_KEYS, "passage", "license", "restricted", "containment")
        .agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, its sorted `licenses`, whether any is `restricted`, and its `matches`.

    Each match has a `first_word`, an exclusive `end_word`, a `license` and a `containment` score. Licenses
    tied for a passage are all included. Null, empty and unmatched texts get empty arrays. Each row's full
    text is scanned independently, even if its ID is null or duplicated. Other columns are ignored.
    """
    plan_df = build_template_plan(docs.sparkSession, templates, config)
    match_struct = struct("first_word", "end_word", "license", "containment")
    matches_df = (
        _best_matches_per_passage(
            _verify_candidates(
                _find_candidate_windows(docs, plan_df, config), plan_df, config
            )
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            bool_or("restricted").alias("restricted"),
            sort_array(collect_list(match_struct)).alias("matches"),
        )
    )
    keyed_df = _with_text_key(docs).alias("row")
    matches_df = mask_partitioning(matches_df, *_DOCUMENT_KEYS).alias("hit")
    join_conditions = [
        col(f"row.{key}").eqNullSafe(col(f"hit.{key}")) for key in _DOCUMENT_KEYS
    ]
    matches = coalesce("matches", array())
    return keyed_df.join(matches_df, join_conditions, "left").select(
        "row.doc_id",
        sort_array(array_distinct(matches["license"])).alias("licenses"),
        coalesce("restricted", lit(False)).alias("restricted"),
        matches.alias("matches"),
    )
