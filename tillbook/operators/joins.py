"""Join helpers for skewed data.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both sides come directly
from a shuffle and nothing downstream relies on the join's partitioning. Aggregating by the join key before or
after the join prevents this: Spark shares one shuffle between the two and a hot key stays in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    zeroifnull,
)

from tillbook.session import get_size_setting_bytes

# Approximate minimum stored size of a row with an id.
_ROW_BYTES = 10
# Approximate compression ratio of stored text.
_TEXT_COMPRESSION = 4


def mask_partitioning(df: DataFrame, *keys: str) -> DataFrame:
    """Wrap the keys in no-op expressions so that Spark cannot reuse an existing partitioning on them."""
    return df.withColumns({key: greatest(key, key) for key in keys})


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame that may have hot keys to one that was aggregated by the join keys.

    The aggregate gets its own shuffle, unless Spark finds it small enough to broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(mask_partitioning(aggregated_df, *join_keys), join_keys, how)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast. Spark's size estimate ignores rows added by an explode."""
    return df.hint("merge")


def _broadcast_threshold_bytes(df: DataFrame) -> int:
    return get_size_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def exceeds_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether `df` has too many rows for the session's broadcast threshold. Triggers a count."""
    return df.count() * _ROW_BYTES > _broadcast_threshold_bytes(df)


def hint_shuffle_hash_if_large(
    df: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Hint a shuffle hash join with `df` as the build side if it is too large to broadcast.

    Spark would otherwise sort both sides, and one task would buffer all of the other side's rows for a hot
    key. A hash join streams those rows instead. For an aggregate, pass its `source`, which is cheaper to count.
    """
    return (
        df.hint("shuffle_hash")
        if exceeds_broadcast_threshold(df if source is None else source)
        else df
    )


def hint_broadcast_or_shuffle_hash(
    df: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Hint a broadcast join if `df` (numeric and string columns) is small enough, or else a shuffle hash join.

    `hint_shuffle_hash_if_large` leaves inputs with few rows to Spark, which still sorts both sides if its own
    estimate exceeds the threshold. Here the other side is always streamed. For an aggregate, pass its `source`,
    which is cheaper to measure.
    """
    lengths = [
        zeroifnull(F.sum(octet_length(name)))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    num_rows, *text_bytes = (
        (df if source is None else source).agg(count("*"), *lengths).first()
    )
    estimated_bytes = max(num_rows * _ROW_BYTES, sum(text_bytes) // _TEXT_COMPRESSION)
    return df.hint(
        "shuffle_hash"
        if estimated_bytes > _broadcast_threshold_bytes(df)
        else "broadcast"
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all shuffle partitions, for a step that needs far more memory than its input size.

    AQE would otherwise coalesce partitions by compressed size, regardless of the downstream operation.
    """
    return df.repartition(_shuffle_partitions(df), *keys)


def is_hot_key(df: DataFrame, *keys: str) -> Column:
    """Return a predicate matching keys with more rows than the average shuffle partition. Counts rows eagerly.

    There are fewer such keys than partitions. Keys are matched by hash, so collisions can cause false positives.
    """
    counts = df.groupBy(F.hash(*keys)).count()
    hot_keys = counts.filter(
        col("count") * _shuffle_partitions(df) > counts.agg(F.sum("count")).scalar()
    )
    return F.hash(*keys).isin([key_hash for key_hash, _ in hot_keys.collect()])


def flag_unmatched_keys(
    df: DataFrame, reference_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column that is true where the key is non-null and has no match in `reference_df`."""
    reference_keys = (
        reference_df.select(key).distinct().withColumn(flag_col, lit(False))
    )
    return join_aggregate(
        df, hint_broadcast_or_shuffle_hash(reference_keys, reference_df), key, "left"
    ).select(*df.columns, coalesce(flag_col, col(key).isNotNull()).alias(flag_col))
