"""Row numbers, prefix sums and medians that avoid shuffling a whole table or a hot key to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    rank,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import DataType, LongType

from tillbook.scratch import materialize


def row_salt(*columns: str) -> Column:
    """Return a salt that distributes tied rows evenly across tasks.

    It hashes the row's values and partition id, so even heavily duplicated rows stay as distributed
    as they were in the input. Unlike a random salt, it is retry-safe: a retried task has the same
    partition id and rows, in any order, and therefore sends each row to the same output partition.
    """
    return xxhash64(*columns, spark_partition_id())


def _lookup_range_value(
    values: dict[int, int | Decimal], data_type: DataType
) -> Column:
    """Look up the value for each row's `_range`. There is at most one range per shuffle partition."""
    literals = [
        str(values.get(partition_id, 0))
        for partition_id in range(max(values, default=0) + 1)
    ]
    return get(lit(literals).cast(f"array<{data_type.simpleString()}>"), col("_range"))


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number, starting at 1, in the given order. Ties are broken arbitrarily.

    Each range partition of a distributed sort numbers its own rows, and those numbers are then offset
    by the row count of the preceding partitions.
    """
    sorted_df = materialize(
        df.withColumn("_tie", row_salt(*df.columns))
        .orderBy(*order_by, "_tie")
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_place"),
        )
    )
    offsets, running_count = {}, 0
    for partition_id, first_id, num_rows in sorted(
        sorted_df.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    ):
        offsets[partition_id] = running_count + 1 - first_id
        running_count += num_rows
    return sorted_df.select(
        *df.columns,
        (col("_place") + _lookup_range_value(offsets, LongType())).alias(output_col),
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> tuple[DataFrame, int | Decimal]:
    """Add the sum of a non-null column over all strictly preceding rows, and also return the grand total.

    Rows are range-partitioned by the sort keys, and each partition is offset by the subtotals of the
    preceding ones. Tied rows share a partition, so a column with many ties should be aggregated first.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offsets, total = {}, 0
    for partition_id, subtotal in sorted(
        partitioned_df.groupBy("_range").agg(F.sum(value_col)).collect()
    ):
        offsets[partition_id] = total
        total += subtotal
    partition_window = Window.partitionBy("_range")
    preceding_window = partition_window.orderBy("_rank").rangeBetween(
        Window.unboundedPreceding, -1
    )
    prefix_sum = coalesce(
        F.sum(value_col).over(preceding_window), lit(0)
    ) + _lookup_range_value(offsets, df.schema[value_col].dataType)
    ranked_df = partitioned_df.withColumn(
        "_rank", rank().over(partition_window.orderBy(*order_by))
    )
    return ranked_df.select(*df.columns, prefix_sum.alias(output_col)), total


def lower_median(
    df: DataFrame, key: str, value_col: str, output_col: str, band_width: int = 10**6
) -> DataFrame:
    """Compute the exact lower median of a non-null column per key: the value at position ceil(n / 2).

    Value counts are bucketed into bands. The band totals locate the median, and only the band that
    contains it is sorted. For twelve-digit integers, neither step processes more than a million
    rows per key, regardless of how many sales the key has.
    """
    value_counts = materialize(df.groupBy(key, value_col).count()).withColumn(
        "band", floor(col(value_col) / band_width)
    )
    key_window = Window.partitionBy(key)
    median_position = shiftright(F.sum("size").over(key_window) + 1, 1)
    preceding_count = F.sum("size").over(key_window.orderBy("band")) - col("size")
    median_bands = (
        value_counts.groupBy(key, "band")
        .agg(F.sum("count").alias("size"))
        .withColumn("position", median_position - preceding_count)
        .filter(col("position").between(1, col("size")))
    )
    return (
        value_counts.join(median_bands, [key, "band"])
        .withColumn(
            "reached",
            F.sum("count").over(Window.partitionBy(key, "band").orderBy(value_col)),
        )
        .filter(
            col("position").between(col("reached") - col("count") + 1, col("reached"))
        )
        .select(key, col(value_col).alias(output_col))
    )
