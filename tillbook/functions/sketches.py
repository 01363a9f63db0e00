"""Mergeable sketches: summaries of bounded size, such as HyperLogLog for distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14

_NUM_SALT_BUCKETS = 256


def merge_salt() -> Column:
    """Return a salt key for pre-merging sketches, so that no task receives one from every input partition."""
    return pmod(spark_partition_id(), lit(_NUM_SALT_BUCKETS))


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing them first to support all types and empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def distinct_estimate(sketch: Column) -> Column:
    return coalesce(hll_sketch_estimate(sketch), lit(0))
